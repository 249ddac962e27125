"""Authorship attribution for anonymous files using Burrows's Delta (2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.arithmetic import manhattan_distance, vector_literal
from lexitally.models.features import top_word_frequencies, mean_vectors
from lexitally.operators.joins import join_in_blocks
from lexitally.sources.scratch import materialize

# Distances are rounded to this many decimal places for comparison. Ties are broken by author name.
DELTA_DECIMALS = 12


def attribute_authors(
    file_counts: DataFrame, labels: DataFrame, num_features: int = 100
) -> DataFrame:
    """Return the nearest ``author`` and its distance ``delta`` for each file with no author in ``labels``.

    The counts should include stop words, because the most frequent words carry the stylistic signal.
    """
    file_vectors = _standardize(top_word_frequencies(file_counts, num_features))
    file_vectors = file_vectors.join(
        labels.select("file_name", "author"), "file_name", "left"
    )
    is_anonymous = F.col("author").isNull()
    author_profiles = materialize(
        mean_vectors(file_vectors.filter(~is_anonymous), "author")
    )

    delta = manhattan_distance(F.col("vector"), F.col("profile.vector")) / F.size(
        "vector"
    )
    nearest = F.min(F.struct(F.round("delta", DELTA_DECIMALS), "author", "delta"))
    return (
        join_in_blocks(
            file_vectors.filter(is_anonymous).select("file_name", "vector"),
            author_profiles,
            "author",
        )
        .withColumn("profile", F.explode("block"))
        .select("file_name", "profile.author", delta.alias("delta"))
        .groupBy("file_name")
        .agg(nearest.alias("nearest"))
        .select("file_name", "nearest.author", "nearest.delta")
    )


def _standardize(file_vectors: DataFrame) -> DataFrame:
    """Divide each feature by its standard deviation. The mean is not subtracted because it cancels in distances."""
    has_variance = F.min("value") < F.max("value")
    scales = (
        file_vectors.select(F.posexplode("vector").alias("index", "value"))
        .groupBy("index")
        .agg(F.when(has_variance, 1 / F.stddev_pop("value")).otherwise(0.0))
    )
    scale_factors = vector_literal(scale for _, scale in sorted(scales.collect()))
    return file_vectors.withColumn(
        "vector",
        F.zip_with("vector", scale_factors, lambda freq, factor: freq * factor),
    )

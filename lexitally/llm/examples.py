"""Label cleaning and bounded document sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.frames import write_table

_SAMPLING_HASH_RANGE = 2**40


def get_consistent_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``id, label`` row per labelled id, dropping nulls and ids with conflicting labels."""
    non_null_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    label_ranges = non_null_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_texts(
    texts: DataFrame, max_rows: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``id, text`` by id hash, so the result is independent of partitioning.

    If ``labels`` is given, only labelled ids are sampled and a ``label`` column is added. Null ids are
    excluded, duplicate ids keep their lexicographically greatest text, and null text becomes empty.
    """
    ids = texts.select("id").dropna()
    eligible = write_table(
        ids.distinct() if labels is None else labels.join(ids, "id", "left_semi")
    )
    id_hash = F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_HASH_RANGE))
    # Pre-filter by hash with a safety margin so that the exact limit never collects many more rows than it keeps.
    rate = min(1.0, (2 * max_rows + 100) / max(1, eligible.count()))
    return _join_texts(
        eligible.filter(id_hash < rate * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "id")
        .limit(max_rows),
        texts,
    )


def sample_by_probability(
    texts: DataFrame, max_rows: int, probabilities: DataFrame
) -> DataFrame:
    """Sample like ``sample_texts``, weighted by per-id probabilities.

    ``probabilities`` must have one ``id, chance`` row per id, with ``chance`` summing to at most ``max_rows``.
    """
    normalized_hash = (
        F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    sort_key = F.when(F.col("chance") >= 1, 0.0).otherwise(
        normalized_hash / F.col("chance")
    )
    sampled_ids = (
        probabilities.filter(sort_key * max_rows < 2 * max_rows + 100)
        .orderBy(sort_key, "id")
        .limit(max_rows)
    )
    return _join_texts(write_table(sampled_ids.select("id")), texts)


def _join_texts(sampled_ids: DataFrame, texts: DataFrame) -> DataFrame:
    text = F.coalesce(F.max("text"), F.lit("")).alias("text")
    return (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy(*sampled_ids.columns)
        .agg(text)
    )

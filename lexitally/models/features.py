"""Build per-file feature vectors from the corpus's most frequent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counts import merge_counts
from lexitally.operators.ranking import top_words
from lexitally.session import small_tasks
from lexitally.sources.scratch import materialize


def top_word_frequencies(file_counts: DataFrame, features: int) -> DataFrame:
    """Return each file's total ``words`` and a ``vector`` of relative frequencies of the top ``features`` words."""
    with small_tasks(file_counts):
        counts = materialize(file_counts)
        vocabulary = materialize(
            top_words(merge_counts(counts), features).select("word", "rank")
        )
        ranks = F.sequence(F.lit(1).cast("long"), F.lit(max(vocabulary.count(), 1)))
        feature_count = F.when(F.col("rank").isNotNull(), F.struct("rank", "cnt"))
        frequencies = F.transform(
            ranks,
            lambda rank: F.coalesce(F.col("found")[rank], F.lit(0)) / F.col("words"),
        )
        # collect_list sorts its input, so pre-aggregate each file's non-feature words into one row with a null rank.
        return materialize(
            counts.join(F.broadcast(vocabulary), "word", "left")
            .groupBy("file_name", "rank")
            .agg(F.sum("cnt").alias("cnt"))
            .groupBy("file_name")
            .agg(
                F.sum("cnt").alias("words"),
                F.map_from_entries(F.collect_list(feature_count)).alias("found"),
            )
            .select("file_name", "words", frequencies.alias("vector"))
        )


def mean_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the element-wise mean ``vector`` of each group."""
    return (
        df.select(key, F.posexplode("vector").alias("index", "value"))
        .groupBy(key, "index")
        .agg(F.avg("value").alias("value"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "value")))["value"].alias(
                "vector"
            )
        )
    )

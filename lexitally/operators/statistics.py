"""Word frequency distribution statistics, for the corpus and per file.

Most operators use the *frequency spectrum*, which has one row per distinct count. The distinct counts
sum to at most the total number of tokens N, so a spectrum has fewer than sqrt(2N) rows: a few million
for ten trillion tokens. This makes it safe to broadcast a spectrum or run a window over it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.joins import join_lookup
from lexitally.operators.ranking import (
    REPORT_LENGTH,
    frequency_order,
    rank_with_range_partitioning,
)
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import checkpoint, materialize

# The ranks of tied words are distributed across tasks in chunks of this size.
RANKS_PER_RUN = 10_000


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of ``words`` per count, with the cumulative ``words_kept`` and ``tokens_kept`` at that cutoff."""
    cumulative_window = Window.orderBy(F.desc("cnt"))
    return _count_words_by_frequency(counts).withColumns(
        {
            "words_kept": F.sum("words").over(cumulative_window),
            "tokens_kept": F.sum(F.col("words") * F.col("cnt")).over(cumulative_window),
        }
    )


def frequency_list(counts: DataFrame) -> DataFrame:
    """Return the full vocabulary in frequency order, with ``rank`` and ``coverage`` (cumulative share of tokens)."""
    ranked = rank_with_range_partitioning(
        counts, frequency_order(), total_of="cnt", store=checkpoint
    )
    remaining_tied_words = F.col("words_kept") - F.col("rank")
    cumulative_tokens = F.col("tokens_kept") - remaining_tied_words * F.col("cnt")
    return ranked.join(F.broadcast(frequency_spectrum(ranked)), "cnt").select(
        "rank", "word", "cnt", (cumulative_tokens / F.col("total")).alias("coverage")
    )


def vocabulary_profile(
    file_counts: DataFrame, files: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Compute the token count, vocabulary size, ``entropy`` in bits and ``top_share`` of each file in ``files``.

    ``top_share`` is the fraction of the file's tokens covered by its top ``k`` words. Files with no words
    have zero counts and null entropy and share.
    """
    count, num_words = F.col("cnt"), F.col("words")
    file_window = Window.partitionBy("file_name")
    higher_ranked_words = (
        F.sum(num_words).over(file_window.orderBy(count.desc())) - num_words
    )
    spectrum = _count_words_by_frequency(file_counts, "file_name").withColumns(
        {
            "total": F.sum(num_words * count).over(file_window),
            "listed": F.greatest(F.lit(0), F.least(num_words, k - higher_ranked_words)),
        }
    )
    total = F.col("total")
    profiles = spectrum.groupBy("file_name").agg(
        F.max(total).alias("words"),
        F.sum(num_words).alias("distinct_words"),
        F.sum(F.when(count == 1, num_words)).alias("once_words"),
        F.sum(num_words * count / total * F.log2(total / count)).alias("entropy"),
        (F.sum(F.col("listed") * count) / F.max(total)).alias("top_share"),
    )
    file_names = files.select("file_name").distinct()
    return file_names.join(profiles, "file_name", "left").fillna(
        0, ["words", "distinct_words", "once_words"]
    )


def zipf_fit(file_counts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(count) on ln(rank) for each file with at least two distinct counts.

    The order of tied words does not affect the fit, so ranks are derived from the frequency spectrum
    without sorting the words.
    """
    file_window = Window.partitionBy("file_name")
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    rank_chunks = (
        _count_words_by_frequency(file_counts, "file_name")
        .withColumn(
            "last_rank", F.sum("words").over(file_window.orderBy(F.desc("cnt")))
        )
        .withColumn("different_counts", F.count("*").over(file_window))
        .filter(F.col("different_counts") > 1)
        .withColumn(
            "first_rank",
            F.explode(
                F.sequence(
                    last_rank - F.col("words") + 1, last_rank, F.lit(RANKS_PER_RUN)
                )
            ),
        )
        .repartition(
            get_shuffle_partitions(file_counts.sparkSession), "file_name", "first_rank"
        )
    )
    points = rank_chunks.withColumn(
        "rank",
        F.explode(
            F.sequence(first_rank, F.least(last_rank, first_rank + RANKS_PER_RUN - 1))
        ),
    )
    y, x = F.log("cnt"), F.log("rank")
    return points.groupBy("file_name").agg(
        F.count("*").alias("distinct_words"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )


def word_dispersion(file_counts: DataFrame) -> DataFrame:
    """Compute each word's total count, number of ``files``, maximum per-file count and ``unevenness``.

    Unevenness is the deviation of proportions (Gries, 2008): 0 if the word is distributed in proportion
    to file size, near 1 if it is concentrated in one small file. Positive and negative deviations cancel
    out, so it equals the sum of the positive deviations, which occur only in files containing the word.
    """
    counts = materialize(file_counts)
    corpus_total = counts.agg(F.sum("cnt")).scalar()
    file_shares = counts.groupBy("file_name").agg(
        (F.sum("cnt") / corpus_total).alias("file_share")
    )
    word_totals = counts.groupBy("word").agg(F.sum("cnt").alias("word_total"))
    enriched_counts = join_lookup(
        join_lookup(counts, file_shares, ["file_name"]), word_totals, ["word"]
    )
    positive_deviation = F.greatest(
        F.col("cnt") / F.col("word_total") - F.col("file_share"), F.lit(0.0)
    )
    return enriched_counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("files"),
        F.max("cnt").alias("max_cnt"),
        F.sum(positive_deviation).alias("unevenness"),
    )


def _count_words_by_frequency(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy(*by, "cnt").agg(F.count("*").alias("words"))

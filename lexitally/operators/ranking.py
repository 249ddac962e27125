"""Sorting and ranking operators that avoid shuffling an entire table or group into a single task.

Words are ranked by count descending and then by code point, so ranks never depend on partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.joins import find_skewed_keys
from lexitally.sources.scratch import materialize

# Default number of words in a report.
REPORT_LENGTH = 100


def frequency_order() -> list[Column]:
    """Return the sort order for all word rankings: count descending, then word ascending."""
    return [F.desc("cnt"), F.asc("word")]


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort word counts in frequency order, using any key columns to break remaining ties."""
    key_cols = [name for name in counts.columns if name not in ("word", "cnt")]
    return counts.orderBy(*frequency_order(), *key_cols)


def top_words(
    counts: DataFrame, k: int = REPORT_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words overall or per group, with ``rank``. Ties are truncated at ``k``."""
    return top_k_per_group(counts, frequency_order(), k, by)


def top_words_by_document(
    counts: DataFrame, k: int = REPORT_LENGTH, key: str = "file_name"
) -> DataFrame:
    """Return the ``k`` most frequent words per document, with ``rank``."""
    return top_words(counts, k, by=[key])


def rank_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each word's frequency ``rank``, overall or per group."""
    return rank_rows(counts, frequency_order(), by)


def rank_words_by_document(counts: DataFrame, key: str = "file_name") -> DataFrame:
    """Add each word's ``rank`` within its document and its ``share`` of the document's tokens."""
    ranked = rank_rows(counts, frequency_order(), [key], total_of="cnt")
    return ranked.withColumn("share", F.col("cnt") / F.col("total")).drop("total")


def top_k_per_group(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group under a total order, as ``*by, rank`` and the remaining columns.

    Each task limits its part of a group to ``k`` rows before the shuffle. Spark only applies this window
    group limit optimization for small ``k``, so larger values fall back to filtering the full ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_rows(df, order, by).filter(F.col("rank") <= k)
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        top_k = df.withColumn("rank", row_number).filter(F.col("rank") <= k)
    else:
        sorted_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        top_k = sorted_df.withColumn("rank", F.monotonically_increasing_id() + 1)
    return top_k.select(*by, F.col("rank").cast("long"), *_other_columns(df, by))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    total_of: str | None = None,
) -> DataFrame:
    """Rank each group's rows from 1 under a total order, returning ``*by, rank`` and the remaining columns.

    Skewed groups use ``rank_with_range_partitioning``; every other group is ranked in a single task. Both
    paths shuffle each row once. If ``total_of`` is set, that column's sum per group is added as ``total``.
    """
    if not by:
        return rank_with_range_partitioning(df, order, total_of=total_of)
    df = materialize(df)
    keyed_df = df.withColumn("_group", F.struct(*by))
    skewed_keys = find_skewed_keys(keyed_df, ["_group"])
    if skewed_keys.isEmpty():
        return _rank_with_window(df, order, by, total_of)
    regular_df, skewed_df = (
        keyed_df.join(F.broadcast(skewed_keys), "_group", how).drop("_group")
        for how in ("anti", "semi")
    )
    return _rank_with_window(regular_df, order, by, total_of).union(
        rank_with_range_partitioning(skewed_df, order, by, total_of)
    )


def rank_with_range_partitioning(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    total_of: str | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Rank rows like ``rank_rows``, for a bounded number of groups of any size.

    Rows are sorted into balanced range partitions, so a large group spans many partitions. A row's rank
    is its position within its partition plus the group's row count in preceding partitions. These offsets,
    one per group and one per partition boundary, are broadcast. If ``store`` preserves partitioning, the
    result is in rank order.
    """
    indexed_df = store(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    sum_cols = [F.sum(total_of).alias("_sum")] if total_of else []
    partition_stats = indexed_df.groupBy(*by, "_slice").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"), *sum_cols
    )
    group_window = Window.partitionBy(*by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    # A struct makes the join null-safe, so a null key is treated as a regular group.
    join_key = F.struct(*by, "_slice").alias("_span")
    total_cols = [F.sum("_sum").over(group_window).alias("total")] if total_of else []
    offsets = partition_stats.select(
        join_key, (preceding_rows - F.col("_first") + 1).alias("_shift"), *total_cols
    )
    ranked = indexed_df.select("*", join_key).join(F.broadcast(offsets), "_span")
    return ranked.select(
        *by,
        (F.col("_place") + F.col("_shift")).alias("rank"),
        *_other_columns(df, by),
        *_other_columns(offsets, ["_span", "_shift"]),
    )


def _rank_with_window(
    df: DataFrame, order: Sequence[Column], by: Sequence[str], total_of: str | None
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    rank = F.row_number().over(group_window.orderBy(*order)).cast("long").alias("rank")
    total_cols = [F.sum(total_of).over(group_window).alias("total")] if total_of else []
    return df.select(*by, rank, *_other_columns(df, by), *total_cols)


def _other_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in exclude]

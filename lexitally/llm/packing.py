"""Build training batches using length buckets that minimise padding.

Every sequence is padded to the upper boundary of its bucket. Dynamic programming over the length
histogram finds the boundaries with the least padding, and each bucket is then split into batches
that fill a token budget.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.arrays import sizes_to_offsets
from lexitally.llm.expressions import WORD_PATTERN, null_to_empty
from lexitally.llm.frames import write_table

_RESULT_COLUMNS = ("bucket", "padded_length", "batch_id", "slot")


def split_texts(
    docs: DataFrame,
    max_length: int = 2048,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split texts into chunks of at most ``max_length`` words, returning the id, ``part``, ``n_tokens`` and ``text``.

    Concatenating the chunks in order restores the text. A null or blank text yields one chunk with zero tokens.
    Rows with a null or duplicate id are split like any other. Other columns are dropped.
    """
    df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("whole"))
    with_word_counts = df.withColumn(
        "words", F.regexp_count(null_to_empty(F.col("whole")), F.lit(WORD_PATTERN))
    )
    regex_chunks = F.regexp_extract_all(
        "whole", F.lit(rf"\s*+(?:\S++\s*+){{1,{max_length}}}+"), 0
    )
    chunks = F.when(F.col("words") > max_length, regex_chunks).otherwise(
        F.array("whole")
    )
    exploded = with_word_counts.select(
        "id", "words", F.posexplode_outer(chunks).alias("part", "text")
    )
    length = F.least(F.lit(max_length), F.col("words") - F.col("part") * max_length)
    return exploded.select(
        F.col("id").alias(id_col), "part", length.cast("long").alias("n_tokens"), "text"
    )


def split_tokens(
    docs: DataFrame,
    max_length: int = 2048,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "piece_ids",
) -> DataFrame:
    """Split token id arrays like ``split_texts``, returning the id, ``part``, ``n_tokens`` and ``tokens``."""
    token_ids = F.col("whole")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(token_ids), F.lit(1)), F.lit(max_length)
    )
    chunks = F.transform(starts, lambda start: F.slice(token_ids, start, max_length))
    df = docs.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("whole"))
    exploded = df.select("id", F.posexplode_outer(chunks).alias("part", "tokens"))
    length = F.greatest(F.size("tokens"), F.lit(0))
    return exploded.select(
        F.col("id").alias(id_col),
        "part",
        length.cast("long").alias("n_tokens"),
        "tokens",
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return at most ``buckets`` upper boundaries that minimise padding for a histogram with ascending ``lengths``."""
    buckets = min(buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    # min_cost[k, n]: the minimum token count, including padding, for the n shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    backpointers = np.zeros(min_cost.shape, dtype=np.int64)
    for end, boundary in enumerate(lengths, start=1):
        candidate_costs = min_cost[:-1, :end] + boundary * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end], min_cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for remaining_buckets in range(buckets, 0, -1):
        boundaries.insert(0, int(lengths[end - 1]))
        end = backpointers[remaining_buckets, end]
    return boundaries


def pack_batches(
    sequences: DataFrame,
    buckets: int = 16,
    token_budget: int = 65_536,
    *,
    key_cols: Sequence[str] = ("doc_id", "part"),
    length_col: str = "n_tokens",
    seed: int = 0,
    lanes: int = 4096,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` (position in the batch) to each sequence.

    A batch holds ``token_budget // padded_length`` sequences, and only a bucket's last batch may be
    partial. Batch ids start at 0. Rows in a bucket are ordered by a seeded hash of the keys, regardless
    of partitioning. Each bucket is salted into ``lanes`` independently numbered partitions to handle
    skew; use at least as many lanes as shuffle partitions. The input is read twice.

    Rows with a null or zero length are kept, with nulls in the four added columns. Duplicate rows each
    get a slot, and null keys are treated like any other. Ties between boundaries go to the lower one.
    Empty input gives empty output. A sequence longer than the budget raises ``ValueError``, so split it
    first. Other columns pass through, unless they share a name with an added column.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets}")
    salted = sequences.select(
        F.struct("*").alias("row"),
        F.col(length_col).cast("long").alias("length"),
        F.xxhash64(F.lit(seed), *key_cols).alias("lot"),
    ).withColumn("lane", F.pmod("lot", F.lit(lanes)))
    capped_length = F.least("length", F.lit(token_budget + 1)).alias("length")
    length_counts = write_table(
        salted.groupBy(
            "lane", F.when(F.col("length") > 0, capped_length).alias("length")
        ).count()
    ).dropna()

    histogram = sorted(length_counts.groupBy("length").agg(F.sum("count")).collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    if lengths.max(initial=0) > token_budget:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )
    boundaries = np.array(optimal_boundaries(lengths, counts, buckets), dtype=np.int64)
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = F.when(
        F.col("length") > 0,
        F.size(
            F.filter(_array_literal(boundaries), lambda bound: bound < F.col("length"))
        ),
    )
    lane_sizes = length_counts.groupBy(bucket.alias("bucket"), "lane").agg(
        F.sum("count").alias("count")
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - F.col("count")
    # Small enough to broadcast: at most buckets x lanes rows.
    lane_offsets = F.broadcast(
        lane_sizes.select("bucket", "lane", row_offset.alias("before"))
    )

    lane_window = Window.partitionBy("bucket", "lane").orderBy(
        "lot", *(F.col("row")[key] for key in key_cols), "length"
    )
    numbered = (
        salted.withColumn("bucket", bucket)
        .join(lane_offsets, ["bucket", "lane"], "left")
        .withColumns(
            {
                "place": F.col("before") + F.row_number().over(lane_window) - 1,
                "batch_size": _lookup_by_bucket(batch_sizes),
            }
        )
    )
    batch_id = _lookup_by_bucket(batch_offsets) + F.expr("place div batch_size")
    result_cols = (
        F.col("bucket"),
        _lookup_by_bucket(boundaries),
        batch_id,
        F.col("place") % F.col("batch_size"),
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in sequences.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return numbered.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in zip(_RESULT_COLUMNS, result_cols)),
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<long>")


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.get(_array_literal(values), F.col("bucket"))

"""Approximate statistics from sketches whose size does not grow with the vocabulary."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import hash_bucket
from lexitally.operators.counts import count_words, merge_counts
from lexitally.operators.joins import join_in_blocks
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.rules import TokenRules
from lexitally.sources.scratch import materialize

# 2**14 registers give a HyperLogLog estimate a standard error of 0.8%.
HLL_BITS = 14
# 2**13 retained hashes keep the standard error of the overlap estimate below 0.006.
THETA_BITS = 13
# A count-min sketch overestimates by more than (e / width) * total tokens with probability at most e**-depth.
COUNT_MIN_WIDTH = 2**15
COUNT_MIN_DEPTH = 5
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_top_words(
    words: DataFrame, k: int = REPORT_LENGTH, error: float = 1e-4
) -> DataFrame:
    """Estimate the top ``k`` words in a token table, as ``word, rank, est_cnt``.

    Each task builds a Misra-Gries summary of about ``1 / error`` counters, and the summaries are summed.
    Counts are never overestimated, and are underestimated by at most ``error`` times the number of tokens.
    """
    capacity = max(k, math.ceil(1 / error))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
            merged = (
                pa.concat_tables(tables)
                .group_by("word", use_threads=False)
                .aggregate([("cnt", "sum")])
            )
            counts = merged["cnt_sum"].to_numpy()
            sorted_indices = np.argsort(-counts, kind="stable")
            # Retain counters that reach zero so that uniformly distributed input still yields k words.
            decrement = (
                counts[sorted_indices[capacity]]
                if len(sorted_indices) > capacity
                else 0
            )
            top_indices = sorted_indices[:capacity]
            return pa.table(
                {
                    "word": merged["word"].take(top_indices),
                    "cnt": counts[top_indices] - decrement,
                }
            )

        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(
                pa.table(
                    {"word": batch["word"], "cnt": np.ones(batch.num_rows, np.int64)}
                )
            )
            if sum(map(len, buffer)) > 32 * capacity:
                buffer = [merge_and_prune(buffer)]
        if buffer:
            yield from merge_and_prune(buffer).to_batches()

    summaries = words.select("word").mapInArrow(
        summarize_partition, "word string, cnt long"
    )
    return top_words(merge_counts(summaries), k).select(
        "word", "rank", F.col("cnt").alias("est_cnt")
    )


def sampled_top_words(
    lines: DataFrame,
    rules: TokenRules,
    downsample_factor: int = 10,
    k: int = REPORT_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return the top ``k`` words in a random sample of lines, as ``word, rank, est_cnt`` scaled to the full input."""
    top_k = top_words(count_words(lines.sample(1 / downsample_factor, seed), rules), k)
    return top_k.select(
        "word", "rank", (F.col("cnt") * downsample_factor).alias("est_cnt")
    )


def vocabulary_sketches(words: DataFrame, key: str) -> DataFrame:
    """Compute each group's exact token count (``words``) and HyperLogLog ``sketch``."""
    return words.groupBy(key).agg(
        F.count("*").alias("words"), F.hll_sketch_agg("word", HLL_BITS).alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate the distinct words (``est_distinct``) per group, plus an overall row with the scope 'corpus'."""
    group_sketches = sketches.select(F.lit(key).alias("scope"), key, "words", "sketch")
    corpus_sketch = sketches.agg(
        F.lit("corpus").alias("scope"),
        F.lit("").alias(key),
        F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        group_sketches.unionByName(corpus_sketch)
        .withColumn("est_distinct", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def count_min_sketch(words: DataFrame) -> DataFrame:
    """Build a count-min sketch (Cormode and Muthukrishnan, 2005) from a token table, as ``cell, cnt``.

    Sketches of multiple corpora can be merged by summing the counts per cell.
    """
    cells = words.select(F.explode(_count_min_cells(F.col("word"))).alias("cell"))
    return cells.groupBy("cell").agg(F.count("*").alias("cnt"))


def estimate_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Query a count-min sketch for each distinct word, returning ``word, est_cnt``. Never underestimates."""
    query_cells = (
        words.select("word")
        .distinct()
        .withColumn("cell", F.explode(_count_min_cells(F.col("word"))))
    )
    # Safe to broadcast: the sketch has at most COUNT_MIN_WIDTH * COUNT_MIN_DEPTH rows.
    cell_counts = query_cells.join(F.broadcast(sketch), "cell", "left")
    return cell_counts.groupBy("word").agg(
        F.min(F.coalesce("cnt", F.lit(0))).alias("est_cnt")
    )


def approx_count_quantiles(
    group_counts: DataFrame,
    key: str,
    per_mille: Sequence[int] = (500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate percentiles of each group's word counts, as ``<key>, per_mille, est_cnt``."""
    probabilities = [level / 1000 for level in per_mille]
    estimates = group_counts.groupBy(key).agg(
        F.lit(list(per_mille)).cast("array<long>").alias("per_mille"),
        F.percentile_approx("cnt", probabilities, PERCENTILE_ACCURACY).alias("est_cnt"),
    )
    return estimates.select(key, F.inline(F.arrays_zip("per_mille", "est_cnt")))


def approx_vocabulary_overlap(words: DataFrame, key: str) -> DataFrame:
    """Estimate the Jaccard index of the vocabularies of each pair of groups, with ``<key>_a < <key>_b``.

    Only the groups' theta sketches are joined, not their words. Rows with a null key are excluded.
    """
    sketches = materialize(
        words.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.theta_sketch_agg("word", THETA_BITS).alias("sketch"))
    )
    sketch_a = F.col("sketch")
    sketch_b = F.col("other.sketch")
    pair_candidates = F.filter("block", lambda other: other[key] > F.col(key))
    union = F.theta_union(sketch_a, sketch_b, THETA_BITS)
    # Restrict the intersection to the union's sample so that their errors cancel in the ratio.
    intersection = F.theta_intersection(F.theta_intersection(sketch_a, sketch_b), union)
    return (
        join_in_blocks(sketches, sketches, key, block_size=16)
        .withColumn("other", F.explode(pair_candidates))
        .select(
            F.col(key).alias(f"{key}_a"),
            F.col("other")[key].alias(f"{key}_b"),
            (
                F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
            ).alias("est_overlap"),
        )
    )


def _count_min_cells(word: Column) -> Column:
    """Return the cell indices that the word hashes to, one per row of the count-min sketch."""
    rows = range(COUNT_MIN_DEPTH)
    return F.array(
        *[
            row * COUNT_MIN_WIDTH
            + hash_bucket(F.struct(F.lit(row), word), COUNT_MIN_WIDTH)
            for row in rows
        ]
    )

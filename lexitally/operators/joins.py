"""Joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import hash_bucket
from lexitally.session import estimate_size_bytes, can_broadcast, get_shuffle_partitions
from lexitally.sources.scratch import materialize

# A key with more rows than this is salted into buckets of about this size.
ROWS_PER_PIECE = 100_000
# Only the hottest keys are salted, which bounds the broadcast size. Any other key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Maximum on-disk bytes per task for the build side of a hash join.
MAX_HASHED_BYTES = 16 * 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct ``rows`` to a lookup table with one or a few rows per key. ``how`` is inner or a left join type.

    A lookup within the session's broadcast threshold is broadcast. If its estimated size is too
    large, it is materialized to get its actual size. If that is also too large, both sides are
    shuffled with the hot keys salted. Salting reads ``rows`` twice, so pass a table that is cheap to scan.
    """
    if not can_broadcast(lookup):
        lookup = materialize(lookup)
        if not can_broadcast(lookup):
            return _salted_join(rows, lookup, list(on), how)
    return rows.join(F.broadcast(lookup), list(on), how)


def hint_hash_join_if_small(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the table's unique key if its partitions are small, to avoid sorting both sides."""
    fits_in_memory = estimate_size_bytes(
        table
    ) <= MAX_HASHED_BYTES * get_shuffle_partitions(table.sparkSession)
    return (
        table.hint("shuffle_hash")
        if fits_in_memory and not can_broadcast(table)
        else table
    )


def join_in_blocks(
    rows: DataFrame, classes: DataFrame, key: str, block_size: int = 256
) -> DataFrame:
    """Cross join ``rows`` with ``classes`` (such as authors), batching the classes into arrays named ``block``.

    The classes are counted and hashed by ``key`` into blocks of about ``block_size``, and each row
    is emitted once per block. Callers reduce each block within its row, for example to the nearest class,
    so neither the pairs nor the full class table need to be held in memory. ``classes`` is read twice.
    """
    block_count = max(1, math.ceil(classes.count() / block_size))
    blocks = classes.groupBy(hash_bucket(F.col(key), block_count).alias("_block")).agg(
        F.collect_list(F.struct(*classes.columns)).alias("block")
    )
    replicated_rows = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    return join_lookup(replicated_rows, blocks, ["_block"]).drop("_block")


def find_skewed_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with their ``count``. Always small enough to broadcast."""
    skewed_keys = rows.groupBy(*on).count().filter(F.col("count") > ROWS_PER_PIECE)
    return materialize(skewed_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS))


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join after salting the skewed keys of ``rows`` by row hash and replicating their lookup rows for each salt."""
    max_salt_buckets = F.lit(4 * get_shuffle_partitions(rows.sparkSession))
    salt_buckets = F.least(F.ceil(F.col("count") / ROWS_PER_PIECE), max_salt_buckets)
    skewed_keys = find_skewed_keys(rows, on).select(*on, salt_buckets.alias("_pieces"))
    if skewed_keys.isEmpty():
        return rows.join(lookup, on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(F.broadcast(skewed_keys), on, "left").fillna(
            {"_pieces": 1}
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_piece"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), "_pieces"))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "_piece"], how).drop("_piece")

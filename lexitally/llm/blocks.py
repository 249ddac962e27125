"""Shuffle large numbers of small integer records as compressed blocks.

An n-gram needs only a few bytes, but takes several times that as a Spark row. To avoid this overhead,
tasks pre-aggregate their records and emit one Spark row per destination shard. Records are stored as
an ``int64`` matrix with one row per field.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import find_runs
from lexitally.llm.frames import write_table
from lexitally.session import get_shuffle_partitions

BLOCK_SCHEMA = "shard long, block binary"


@dataclass(frozen=True)
class Sharding:
    """Partitions records by ``route(records)``, which returns shard ids from 0 to ``shards - 1``.

    Each task writes to at most ``fan_out`` destinations to keep blocks large at any shard count.
    If there are more shards than that, records are partitioned by shard range first, then repartitioned.
    """

    shards: int
    route: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 1024

    def first_range(self) -> int:
        """Return the number of shards per destination in the first partitioning pass."""
        shards_per_range = 1
        while shards_per_range * self.fan_out < self.shards:
            shards_per_range *= self.fan_out
        return shards_per_range

    def deal(
        self, records: np.ndarray, shards_per_range: int | None = None
    ) -> list[dict]:
        """Partition ``records`` into compressed blocks and return one ``BLOCK_SCHEMA`` row per block."""
        if not records.size:
            return []
        shards_per_range = shards_per_range or self.first_range()
        destination = self.route(records).astype(np.int64) // shards_per_range
        # Sort each block by its first field to improve compression.
        order = np.argsort(destination << 32 | records[0] & 0xFFFFFFFF)
        widths = [
            (int(field.view(np.uint64).max()).bit_length() + 7) // 8
            for field in records
        ]
        planes = [
            (field >> 8 * byte).astype(np.uint8)[order]
            for field, width in zip(records, widths, strict=True)
            for byte in range(width)
        ]
        destination = destination[order]
        compressor = zstandard.ZstdCompressor(level=1)
        return [
            {
                "shard": int(destination[start]) * shards_per_range,
                "block": _compress_block(
                    compressor,
                    size,
                    widths,
                    (plane[start : start + size] for plane in planes),
                ),
            }
            for start, size in zip(*find_runs(destination))
        ]


def reduce_shards(
    blocks: DataFrame,
    sharding: Sharding,
    func: Callable[[int, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(shard, records)`` to each non-empty shard."""
    shards_per_range = sharding.first_range()
    while shards_per_range > 1:
        blocks = _split_shard_ranges(blocks, sharding, shards_per_range)
        shards_per_range //= sharding.fan_out

    def reduce_shard(group: pa.Table) -> pa.Table:
        return func(group["shard"][0].as_py(), _decompress_blocks(group["block"]))

    return apply_per_shard(
        blocks.select("shard", "block"), sharding.shards, reduce_shard, schema
    )


def apply_per_shard(
    df: DataFrame, num_shards: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard``, assigning shards to tasks round-robin to balance the load."""
    spark = df.sparkSession
    num_tasks = min(
        num_shards,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    partitioned_df = df.withColumn(
        "task", (F.col("shard") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("task", "shard").applyInArrow(func, schema)


def _split_shard_ranges(
    blocks: DataFrame, sharding: Sharding, shards_per_range: int
) -> DataFrame:
    """Repartition blocks into narrower shard ranges, salting each range into as many groups as it has shards.

    The salted blocks are materialized first. A block recomputed after a failure may have a different
    record order, and would otherwise hash to a different group on retry.
    """

    def split_range(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            sharding.deal(
                _decompress_blocks(group["block"]), shards_per_range // sharding.fan_out
            )
        )

    num_groups = F.least(F.lit(shards_per_range), sharding.shards - F.col("shard"))
    salted = blocks.select(
        (F.col("shard") + F.pmod(F.xxhash64("block"), num_groups)).alias("shard"),
        "block",
    )
    return apply_per_shard(
        write_table(salted), sharding.shards, split_range, BLOCK_SCHEMA
    )


def _compress_block(
    compressor: zstandard.ZstdCompressor,
    size: int,
    widths: list[int],
    planes: Iterable[np.ndarray],
) -> bytes:
    """Encode a header (record count, field count, field byte widths), then each byte plane as its own zstd block."""
    stream = compressor.compressobj()
    parts = [int(size).to_bytes(4), bytes([len(widths), *widths])]
    for plane in planes:
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _decompress_blocks(column: pa.ChunkedArray) -> np.ndarray:
    blocks = column.to_pylist()
    sizes = [int.from_bytes(block[:4]) for block in blocks]
    num_fields = blocks[0][4]
    record_bytes = np.zeros((num_fields, sum(sizes), 8), dtype=np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    for block, size in zip(blocks, sizes):
        widths = block[5 : 5 + num_fields]
        compressed = block[5 + num_fields :]
        planes = iter(
            np.frombuffer(
                decompressor.decompressobj().decompress(compressed), np.uint8
            ).reshape(-1, size)
        )
        for field, width in enumerate(widths):
            for byte in range(width):
                record_bytes[field, start : start + size, byte] = next(planes)
        start += size
    return record_bytes.view("<i8")[:, :, 0]

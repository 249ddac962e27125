"""Build word shingle sets and count how many shingles in each set occur elsewhere in the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import (
    hash_words,
    mix_hash,
    sizes_to_offsets,
    parent_indices,
    find_runs,
    iter_row_slices,
)
from lexitally.llm.blocks import BLOCK_SCHEMA, Sharding, reduce_shards
from lexitally.llm.frames import write_table

# Bytes of input text per shard, each compared in one task. Text yields at most one shingle per two bytes.
SHARD_TEXT_BYTES = 8 * 2**20

_SCAN_SCHEMA = f"{BLOCK_SCHEMA}, id long, size long, shared long"
_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.binary(),
        "id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
    }
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad after each text so that short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    hashes = np.zeros(len(padded) - width + 1, dtype=np.uint64)
    for offset in range(width):
        hashes = mix_hash(hashes + padded[offset : offset + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _distinct(hashes[start : start + count])
        for start, count in zip(sizes_to_offsets(word_counts + width), shingle_counts)
    ]


def count_shared_shingles(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Count shingles in ``id, text`` rows, returning ``id, size`` per row and ``id, size, shared`` per id.

    ``shared`` is an upper bound on the number of the id's shingles that also occur in another row. It
    may overcount slightly because hashes are truncated for the shuffle. Shingles are deduplicated
    map-side within each batch slice. For duplicate ids, ``size`` is the smallest set size.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharding = Sharding(
        text_bytes // SHARD_TEXT_BYTES + 1, lambda records: records[0] >> 32
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield _scan_slice(batch[row_slice], width, sharding)

    scanned = write_table(texts.mapInArrow(scan_partition, _SCAN_SCHEMA))
    row_stats = scanned.filter(F.col("shard").isNull()).select("id", "size", "shared")
    # With many shards, nearly every shared shingle produces a partial count, so shuffle those in blocks too.
    by_id = Sharding(
        sharding.shards, lambda records: mix_hash(records[0]) % sharding.shards
    )
    partial_counts = reduce_shards(
        scanned.dropna(subset="shard"),
        sharding,
        partial(_count_shard, by_id),
        BLOCK_SCHEMA,
    )
    cross_slice_counts = reduce_shards(
        partial_counts, by_id, _sum_by_id, "id long, shared long"
    )
    grouped = (
        row_stats.filter(F.col("size") > 0)
        .unionByName(cross_slice_counts, allowMissingColumns=True)
        .groupBy("id")
    )
    return row_stats.drop("shared"), grouped.agg(
        F.min("size").alias("size"), F.sum("shared").alias("shared")
    )


def _scan_slice(
    batch: pa.RecordBatch, width: int, sharding: Sharding
) -> pa.RecordBatch:
    """Return per-text counts of shingles shared within the slice, plus blocks of ``shingle, id, is_counted``."""
    shingles_by_row = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in shingles_by_row])
    shingles = (np.concatenate(shingles_by_row) % (sharding.shards << 32)).view(
        np.int64
    )
    order = np.argsort(shingles)
    shingles, row_indices = shingles[order], parent_indices(sizes)[order]
    run_starts, run_lengths = find_runs(shingles)
    shared_counts = np.bincount(
        row_indices[np.repeat(run_lengths > 1, run_lengths)], minlength=len(sizes)
    )

    ids = batch["id"].fill_null(0).to_numpy()
    blocks = sharding.deal(
        np.stack([shingles[run_starts], ids[row_indices[run_starts]], run_lengths > 1])
    )
    row_stats = pa.table(
        {"id": batch["id"], "size": sizes, "shared": shared_counts}
    ).to_pylist()
    return pa.RecordBatch.from_pylist(blocks + row_stats, _SCAN_ARROW_SCHEMA)


def _count_shard(by_id: Sharding, _shard: int, records: np.ndarray) -> pa.Table:
    shingles, ids, is_counted = records
    order = np.argsort(shingles)
    _, run_lengths = find_runs(shingles[order])
    shared_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    counts = np.unique(
        ids[shared_indices][is_counted[shared_indices] == 0], return_counts=True
    )
    return pa.Table.from_pylist(by_id.deal(np.stack(counts)))


def _sum_by_id(_shard: int, records: np.ndarray) -> pa.Table:
    grouped = pa.table(list(records), names=["id", "shared"]).group_by(
        "id", use_threads=False
    )
    return grouped.aggregate([("shared", "sum")]).rename_columns(
        {"shared_sum": "shared"}
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )

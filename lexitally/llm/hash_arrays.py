"""Read-only maps from 64-bit hashes to integer records, stored as sorted arrays that workers memory-map.

A map is split into shards, each an Arrow file sorted by hash. The high bits of a hash select a bucket
through a small directory of offsets, so only the low bits are stored. Records are dictionary-encoded:
each distinct record is stored once, and each hash maps to its record's index.
"""

import shutil
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from lexitally.llm.arrays import list_array, mix_hash, sizes_to_offsets, find_runs


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each hash. Equivalent to Spark's ``pmod(shiftrightunsigned(hash, 24), num_shards)``."""
    return ((hashes >> 24) % num_shards).astype(np.min_scalar_type(num_shards))


def write_shard(
    folder: str, hashes: np.ndarray, records: np.ndarray, stored_bits: int = 32
) -> str:
    """Write one shard to a uniquely named file and return its path. ``records`` has one row per field.

    With 32 stored bits, about one lookup in a billion collides and returns another hash's record; with
    64, none does. Each task attempt writes its own file, so a retry never overwrites a file in use.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    directory_bits = max(1, (len(hashes) // 6).bit_length())
    bucket_sizes = np.bincount(
        (hashes >> (64 - directory_bits)).view(np.int64), minlength=2**directory_bits
    )

    signatures = np.zeros(len(hashes), dtype=np.uint64)
    for values in records:
        signatures = mix_hash(signatures + values.view(np.uint64))
    codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
    unique_indices = np.empty(codes.max() + 1, dtype=np.int64)
    unique_indices[codes] = np.arange(len(codes))
    # Record 0 is the all-zero default for missing hashes. A sentinel entry lets a probe step past the end.
    arrays = {
        "directory": _downcast(sizes_to_offsets(bucket_sizes)),
        "tails": np.pad(hashes.astype(f"uint{stored_bits}"), (0, 1)),
        "codes": _downcast(np.pad(codes[order] + 1, (0, 1))),
        "records": _downcast(
            np.pad(records[:, unique_indices], ((0, 0), (1, 0))).ravel()
        ),
    }
    table = pa.table(
        {
            name: list_array(values, np.array([len(values)]))
            for name, values in arrays.items()
        }
    )

    name = f"{uuid.uuid4().hex}.arrow"
    filesystem, fs_path = _resolve(folder)
    filesystem.create_dir(fs_path)
    with filesystem.open_output_stream(f"{fs_path}/{name}") as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    return f"{folder}/{name}"


@dataclass(frozen=True)
class ShardedHashMap:
    """A read-only, file-backed hash map. ``paths`` maps each non-empty shard to its file."""

    shards: int
    fields: int
    paths: Mapping[int, str]
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __reduce__(self) -> tuple:
        return ShardedHashMap, (self.shards, self.fields, self.paths)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the records for ``hashes`` as a matrix with one row per field. Missing hashes return zeros."""
        shard_ids = assign_shards(hashes, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        records = np.zeros((self.fields, len(hashes)), dtype=np.int64)
        for start, size in zip(*find_runs(shard_ids)):
            shard = int(shard_ids[start])
            shard_slice = slice(start, start + size)
            if shard in self.paths:
                if shard not in self._mapped:
                    self._mapped[shard] = _MappedShard(self.paths[shard], self.fields)
                records[:, shard_slice] = self._mapped[shard].look_up(
                    hashes[shard_slice]
                )
        for values in records:
            values[order] = values.copy()
        return records


class _MappedShard:
    """Memory-mapped views of the arrays in one shard file. The operating system handles paging."""

    def __init__(self, path: str, num_fields: int):
        batch = pa.ipc.open_file(_memory_map(path)).get_batch(0)
        self.directory, self.tails, self.codes, records = (
            column.values.to_numpy() for column in batch.columns
        )
        self.records = records.reshape(num_fields, -1)
        self.shift = 65 - len(self.directory).bit_length()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash with a linear scan of its bucket, which holds about four entries."""
        buckets = (hashes >> self.shift).view(np.int64)
        query_tails = hashes.astype(self.tails.dtype)
        positions = self.directory.take(buckets).astype(np.int64)
        ends = self.directory.take(buckets + 1)
        pending = np.flatnonzero(
            (positions < ends) & (self.tails.take(positions) != query_tails)
        )
        while len(pending):
            positions[pending] = next_pos = positions[pending] + 1
            pending = pending.compress(
                (next_pos < ends[pending])
                & (self.tails.take(next_pos) != query_tails[pending])
            )
        return self.records.take(
            self.codes.take(positions) * (positions < ends), axis=1
        )


def _memory_map(path: str) -> pa.Buffer:
    """Memory-map a local file directly, or a remote file via a private temporary copy any worker can recreate."""
    filesystem, fs_path = _resolve(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(fs_path) as mapped:
            return mapped.read_buffer()
    local_dir = SparkFiles.getRootDirectory()
    with filesystem.open_input_stream(fs_path) as source, tempfile.TemporaryFile(
        dir=local_dir
    ) as temp_file:
        shutil.copyfileobj(source, temp_file)
        temp_file.flush()
        return pa.py_buffer(np.memmap(temp_file, mode="r"))


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to an Arrow filesystem and a path within it.

    Hadoop leaves local paths unescaped (e.g. ``file:/a b``), so they cannot be parsed as URIs.
    """
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))

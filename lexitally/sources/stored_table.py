"""Parquet tables with atomic, idempotent batch writes.

Each write adds data files and then a small commit file, which lists the table's current data
folders and the batches committed so far::

    <table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/commits/<number>.json

Uncommitted files are never read, so a job can safely fail at any point. Only one writer per table is supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexitally.session import empty_table
from lexitally.sources import filesystem

# A partition is compacted once appends have fragmented it across more than this many folders.
MAX_FOLDERS_PER_PARTITION = 32


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing within a source."""

    source: str
    number: int = 0


class StoredTable:
    """A table with a fixed schema. An instance reads the snapshot it was opened at, plus its own writes.

    Args:
        partition_by: A date or integer partition column. Partitions can be overwritten independently.
        fold: Merge-on-read function that combines rows with the same key in an aggregate table.
            It lets the cost of an append scale with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._fold = fold
        self._own_writes: set[str] = set()
        self._commit = {"number": 0, "folders": [], "batches": {}}
        if commits := filesystem.list_names(spark, f"{path}/commits"):
            self._commit = json.loads(
                filesystem.read_text(spark, f"{path}/commits/{commits[-1]}")
            )

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partition values."""
        return self._fold(self.read_unfolded(partitions))

    def read_unfolded(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the rows as stored, without merging them with ``fold``."""
        folders = [
            f"{self._path}/data/{folder}" for folder in self._folders_of(partitions)
        ]
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", f"{self._path}/data"
        )
        with filesystem.bulk_listing_scope(self._spark):
            return reader.parquet(*folders).select(*self._schema.names)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` unless ``batch`` is already committed, then compact fragmented partitions."""
        self._change(rows, batch, superseded=[])
        folder_counts = Counter(map(_partition_value, self._commit["folders"]))
        if fragmented := [
            value
            for value, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_PARTITION
        ]:
            self.replace(self.read(fragmented), partitions=fragmented)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[object] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        ``rows`` may be derived from the table itself. This is a no-op if ``batch`` is already committed.
        """
        self._change(rows, batch, superseded=self._folders_of(partitions))

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current commit. Those from earlier runs need manual cleanup."""
        existing_dirs = filesystem.list_names(self._spark, f"{self._path}/data")
        referenced_dirs = _extract_write_dirs(self._commit["folders"])
        return [
            f"{self._path}/data/{name}"
            for name in existing_dirs
            if name not in referenced_dirs
        ]

    def _folders_of(self, partitions: Collection[object] | None) -> list[str]:
        if partitions is None:
            return self._commit["folders"]
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self._commit["folders"]
            if _partition_value(folder) in partition_values
        ]

    def _change(
        self, rows: DataFrame, batch: Batch | None, superseded: list[str]
    ) -> None:
        if (
            batch is not None
            and self._commit["batches"].get(batch.source, -1) >= batch.number
        ):
            return
        prev_commit = self._commit
        new_commit = {
            "number": prev_commit["number"] + 1,
            "folders": sorted(
                set(prev_commit["folders"])
                .difference(superseded)
                .union(self._write(rows))
            ),
            "batches": prev_commit["batches"]
            | ({batch.source: batch.number} if batch else {}),
        }
        commit_file = f"{self._path}/commits/{new_commit['number']:012d}.json"
        filesystem.write_text(self._spark, commit_file, json.dumps(new_commit))
        self._commit = new_commit
        # Retain the previous snapshot for in-flight readers.
        self._remove_own_writes(
            keep=_extract_write_dirs(prev_commit["folders"] + new_commit["folders"])
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        target_path = f"{self._path}/data/{write_dir}"
        self._own_writes.add(write_dir)
        rows = rows.select(self._schema.names).to(self._schema)
        if self._partition_by is None:
            rows.write.options(**filesystem.PLAIN_LOCAL_FILES).parquet(target_path)
            return [write_dir]
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        writer = rows.hint("rebalance", self._partition_by).write.options(
            **filesystem.PLAIN_LOCAL_FILES
        )
        writer.partitionBy(self._partition_by).parquet(target_path)
        return [
            f"{write_dir}/{partition}"
            for partition in filesystem.list_names(self._spark, target_path)
        ]

    def _remove_own_writes(self, keep: set[str]) -> None:
        for write_dir in self._own_writes - keep:
            filesystem.remove_working_folder(
                self._spark, f"{self._path}/data/{write_dir}"
            )
        self._own_writes &= keep


def _partition_value(folder: str) -> str:
    """Extract the value from ``write=<id>/<column>=<value>``, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _extract_write_dirs(folders: list[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}

"""Persisted per-file word counts, updated incrementally from a file change feed."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keys import hash_bucket
from lexitally.jobs.output_folder import COUNTS, QUARANTINE
from lexitally.operators.changes import (
    validate_updates,
    get_latest_contents,
    update_version,
)
from lexitally.operators.counts import count_words
from lexitally.operators.joins import join_lookup
from lexitally.operators.quarantine import get_valid_rows, rejected
from lexitally.operators.tokens import explode_lines
from lexitally.rules import TokenRules
from lexitally.sources.buckets import MIN_BUCKETS, get_or_init_num_buckets
from lexitally.sources.scratch import materialize, scratch_scope
from lexitally.sources.stored_table import Batch, StoredTable
from lexitally.sources.tables import SCHEMAS

INITIAL_CORPUS_BATCH = Batch("starting corpus")

_FILE_VERSION = ["file_name", "changed_at", "update_id"]
_SCHEMA = "file_name string, changed_at timestamp, update_id long, word string, cnt long, bucket int"


class Changes(NamedTuple):
    """The rows to append for a set of updates, and the affected buckets."""

    rows: DataFrame
    buckets: list[int]


class FileCounts:
    """A ``file_name, word, cnt`` table, hash-partitioned by file name.

    An update appends the file's new counts and a *version marker* (a row with a null word), all tagged
    with the update's version. Reads return only rows matching a file's latest marker; older rows are
    removed when the bucket is next compacted. A deleted file keeps its marker as a tombstone, so older
    updates that arrive late are ignored.

    Args:
        buckets: Number of hash buckets. Persisted when the table is created and reused afterwards.
        keep: Selects the rows to store, given the complete counts for a set of files. Defaults to all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        buckets: int = MIN_BUCKETS,
        keep: Callable[[DataFrame], DataFrame] = lambda counts: counts,
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._keep = keep
        self._bucket = hash_bucket(
            F.col("file_name"), get_or_init_num_buckets(spark, folder, buckets)
        )
        self._table = StoredTable(
            spark, f"{folder}/{COUNTS}", _SCHEMA, "bucket", fold=_get_latest_versions
        )
        quarantine_schema = f"{SCHEMAS['file_updates']}, reason string"
        self.quarantine = StoredTable(
            spark,
            f"{folder}/{QUARANTINE}",
            quarantine_schema,
            fold=lambda rows: rows.distinct(),
        )

    def load(self, lines: DataFrame) -> None:
        """Store the initial corpus counts, which any update supersedes. Subsequent calls are no-ops."""
        counts = self._keep(count_words(lines, self._rules, by=["file_name"]))
        metadata_columns = {
            "changed_at": F.lit(None),
            "update_id": F.lit(None),
            "bucket": self._bucket,
        }
        self._table.append(counts.withColumns(metadata_columns), INITIAL_CORPUS_BATCH)

    def apply(self, updates: DataFrame) -> None:
        """Apply the updates idempotently, recounting only the changed files."""
        with scratch_scope(self._spark):
            self.commit(self.prepare(updates))

    def prepare(self, updates: DataFrame) -> Changes:
        """Quarantine invalid updates and count words in files with a valid update newer than the stored version."""
        validated = validate_updates(updates)
        self.quarantine.append(rejected(validated))

        buckets = [
            bucket
            for (bucket,) in get_valid_rows(validated)
            .select(self._bucket)
            .distinct()
            .collect()
        ]
        markers = _get_latest_markers(self._table.read_unfolded(buckets))
        is_newer = F.col("newest").isNull() | (update_version() > F.col("newest"))
        changed_files = materialize(
            get_latest_contents(get_valid_rows(validated))
            .join(markers, "file_name", "left")
            .filter(is_newer)
        )
        counts = self._keep(
            count_words(explode_lines(changed_files), self._rules, by=_FILE_VERSION)
        )
        rows = counts.unionByName(
            changed_files.select(_FILE_VERSION), allowMissingColumns=True
        )
        return Changes(rows.withColumn("bucket", self._bucket), buckets)

    def difference(self, changes: Changes) -> DataFrame:
        """Return count deltas: the new counts and the negated old counts. Call before committing ``changes``."""
        changed_files = changes.rows.filter(F.col("word").isNull()).select("file_name")
        old_counts = join_lookup(
            _select_counts(self._table.read(changes.buckets)),
            changed_files,
            ["file_name"],
            "left_semi",
        )
        return _select_counts(changes.rows).unionByName(
            old_counts.withColumn("cnt", -F.col("cnt"))
        )

    def commit(self, changes: Changes, batch: Batch | None = None) -> None:
        """Append prepared changes to the table, unless ``batch`` has already been committed."""
        self._table.append(changes.rows, batch)

    def read(self) -> DataFrame:
        """Read the current counts, excluding deleted files."""
        return _select_counts(self._table.read())


def _get_latest_markers(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("word").isNull())
        .groupBy("file_name")
        .agg(F.max(update_version()).alias("newest"))
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    joined = join_lookup(rows, _get_latest_markers(rows), ["file_name"], "left")
    return joined.filter(
        F.col("newest").isNull() | (update_version() == F.col("newest"))
    ).drop("newest")


def _select_counts(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("word").isNotNull()).select("file_name", "word", "cnt")

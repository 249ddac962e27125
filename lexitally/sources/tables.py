"""Parquet input tables for the predefined queries in ``lexitally.plans``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.rules import TokenRules
from lexitally.session import estimate_size_bytes
from lexitally.sources.archive import unpack_archive
from lexitally.sources.lists import (
    collect_if_small,
    pattern_positions,
    rules_from_tables,
)
from lexitally.sources.scratch import new_scratch_path

SCHEMAS = {
    "corpus_lines": (
        "file_name string, folder string, byte_offset long, text string, "
        "written_at timestamp, arrived_at timestamp"
    ),
    "raw_files": "file_path string, modified_at timestamp, raw_bytes binary",
    "file_updates": (
        "update_id long, file_name string, change_kind string, text string, "
        "changed_at timestamp, arrived_at timestamp"
    ),
    "file_labels": "file_name string, author string, genre string",
    "saved_file_counts": "packed_key string, cnt long, run_id long",
    "saved_word_counts": "word string, cnt long, run_id long",
    "stop_words": "word string",
    "skip_patterns": "pos long, pattern string",
    "documents": "doc_id long, text string, source string",
}

# Spark's minimum input split size, and the typical size of a Parquet row group, which is not splittable.
MIN_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet``, a file or a folder of files, with the table's schema."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def lines(self) -> DataFrame:
        """Read ``corpus_lines`` with enough partitions to tokenize on all cores."""
        return _repartition_small_scan(self.read("corpus_lines"), run_length=2048)

    def documents(self) -> DataFrame:
        """Read ``documents`` with enough partitions to tokenize on all cores."""
        return _repartition_small_scan(self.read("documents"), run_length=1)

    def labels(self) -> DataFrame:
        """Read ``file_labels``, dropping duplicate rows to leave one per file."""
        return self.read("file_labels").distinct()

    def unpack_input_folder(self) -> str:
        """Extract the files in ``raw_files`` to a new scratch folder and return its path."""
        folder = new_scratch_path(self.spark, "input")
        unpack_archive(self.read("raw_files"), folder)
        return folder

    def rules(self) -> TokenRules:
        """Build token rules with stop words, patterns and all filters enabled."""
        return rules_from_tables(self.read("stop_words"), self.read("skip_patterns"))

    def pattern_rules(self) -> TokenRules:
        """Build token rules without stop words."""
        return TokenRules(patterns=tuple(pattern_positions(self.read("skip_patterns"))))

    def stop_word_rules(self) -> TokenRules:
        """Build token rules without patterns, for filtering precomputed word counts."""
        return TokenRules(stop_words=collect_if_small(self.read("stop_words")))


def _repartition_small_scan(df: DataFrame, run_length: int) -> DataFrame:
    """Repartition in chunks of adjacent rows if the scan would leave cores idle. Large tables are never shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _has_enough_parallelism(df, num_cores):
        return df
    chunk_id_expr = f"hash(_metadata.file_name) + _metadata.row_index div {run_length}"
    keyed_df = df.selectExpr(
        "*", f"int(pmod({chunk_id_expr}, {num_cores})) AS partition"
    )
    return keyed_df.repartitionById(num_cores, "partition").drop("partition")


def _has_enough_parallelism(df: DataFrame, num_cores: int) -> bool:
    """Check whether a scan uses most cores. If size is inconclusive, count non-empty partitions from file footers."""
    bytes_per_core = estimate_size_bytes(df) / num_cores
    if not MIN_SPLIT_BYTES <= bytes_per_core < ROW_GROUP_BYTES:
        return bytes_per_core >= ROW_GROUP_BYTES
    return df.select(F.spark_partition_id()).distinct().count() >= 0.75 * num_cores

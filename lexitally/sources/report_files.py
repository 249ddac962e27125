"""Read and write reports as text files, with one ``<rank>: <word>, <count>`` line per entry in rank order."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.report_lines import parse_report_line
from lexitally.functions.sql_text import quote_identifier
from lexitally.session import (
    empty_table,
    estimate_size_bytes,
    estimate_num_partitions,
    get_shuffle_partitions,
)
from lexitally.sources import filesystem


def write_corpus_report(report: DataFrame, folder: str) -> None:
    """Write a top-k report with ``rank`` and ``line`` columns to a single text file in a new folder."""
    filesystem.require_path_absent(report.sparkSession, folder)
    lines_df = report.repartition(1).sortWithinPartitions("rank").select("line")
    lines_df.write.options(**filesystem.PLAIN_LOCAL_FILES).text(folder)


def replace_report_file(report: DataFrame, path: str) -> None:
    """Atomically replace the file at ``path`` with a top-k report, so readers never see a partial write."""
    spark = report.sparkSession
    staging_dir = f"{filesystem.qualify_path(spark, path).rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    try:
        write_corpus_report(report, staging_dir)
        (part_file,) = filesystem.list_names(spark, staging_dir)
        filesystem.rename(spark, f"{staging_dir}/{part_file}", path, replace=True)
    finally:
        filesystem.remove_working_folder(spark, staging_dir)


def write_document_reports(
    reports: DataFrame, folder: str, key: str = "file_name"
) -> None:
    """Write one text file per document, at ``<folder>/<key>=<document>/part-*.txt``.

    Characters that are unsafe in a path are percent-encoded in the folder name. For millions of
    documents, save the rows as one table instead.
    """
    spark = reports.sparkSession
    filesystem.require_path_absent(spark, folder)
    # Write cost scales with file count, not data size. Repartition by a hash because Spark would merge a
    # shuffle on the key itself with the ranking shuffle, then coalesce its small output into a single task.
    lines_df = reports.repartition(
        get_shuffle_partitions(spark), F.xxhash64(key)
    ).sortWithinPartitions(key, "rank")
    lines_df.select(key, "line").write.options(
        **filesystem.PLAIN_LOCAL_FILES
    ).partitionBy(key).text(folder)


def read_corpus_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report file into ``rank, word, cnt, line``."""
    line = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        *parse_report_line(line), line.alias("line")
    )


def read_document_reports(
    spark: SparkSession, folder: str, key: str = "file_name"
) -> DataFrame:
    """Parse per-document report files into ``<key>, rank, word, cnt, line``."""
    line = F.col("value")
    schema = f"value string, {quote_identifier(key)} string"
    with filesystem.bulk_listing_scope(spark):
        # An explicit schema stops partition type inference from reading a document named '007' as 7.
        lines_df = spark.read.schema(schema).text(folder, lineSep="\n")
    if estimate_size_bytes(lines_df) == 0:
        lines_df = empty_table(spark, schema)
    # Spark assumes an open cost of several megabytes per file, so coalesce to avoid many tiny tasks.
    lines_df = lines_df.coalesce(estimate_num_partitions(lines_df))
    return lines_df.select(
        F.coalesce(key, F.lit("")).alias(key),
        *parse_report_line(line),
        line.alias("line"),
    )

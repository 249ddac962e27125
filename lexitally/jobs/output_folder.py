"""Layout and I/O helpers for a job's output directory."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.reports import combine_reports
from lexitally.sources import filesystem
from lexitally.sources.report_files import read_corpus_report, read_document_reports

_log = logging.getLogger(__name__)

CORPUS_REPORT = "corpus"
FILE_REPORTS = "files"
COUNTS = "counts"
QUARANTINE = "quarantine"
SKIPPED_FILES = "set_aside"
SUMMARY = "summary.json"


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all written reports into ``scope, doc, rank, word, cnt, line``."""
    return combine_reports(
        read_corpus_report(spark, f"{folder}/{CORPUS_REPORT}"),
        read_document_reports(spark, f"{folder}/{FILE_REPORTS}", key="doc"),
    )


def write_skipped_files(lines: DataFrame, output: str) -> int:
    """Write the distinct file names in ``lines`` to ``<output>/set_aside`` and return their count."""
    path = f"{output}/{SKIPPED_FILES}"
    lines.select("file_name").distinct().write.options(
        **filesystem.PLAIN_LOCAL_FILES
    ).text(path)
    return lines.sparkSession.read.text(path).count()


def write_summary(spark: SparkSession, output: str, metrics: dict[str, object]) -> None:
    """Log a job's figures and keep them in ``<output>/summary.json``."""
    _log.info("%s: %s", output, metrics)
    filesystem.write_text(spark, f"{output}/{SUMMARY}", json.dumps(metrics) + "\n")


def read_summary(spark: SparkSession, output: str) -> dict[str, object]:
    """Read the job metrics written by ``write_summary``."""
    return json.loads(filesystem.read_text(spark, f"{output}/{SUMMARY}"))

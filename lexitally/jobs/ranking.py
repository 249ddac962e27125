"""Ranking jobs that run on saved counts without reading the source text.

Rows that fail validation are written to ``<output>/quarantine`` with a ``reason``.
"""

from pyspark.sql import DataFrame

from lexitally.jobs.output_folder import CORPUS_REPORT, COUNTS, FILE_REPORTS, QUARANTINE
from lexitally.operators.counts import merge_counts
from lexitally.operators.quarantine import get_valid_rows, rejected
from lexitally.operators.ranking import REPORT_LENGTH, top_words, top_words_by_document
from lexitally.operators.reports import format_report
from lexitally.operators.saved_counts import (
    validate_labels,
    validate_packed_counts,
    validate_word_counts,
    compact_file_counts,
)
from lexitally.sources import filesystem
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.report_files import write_corpus_report, write_document_reports
from lexitally.sources.scratch import materialize


def rank_corpus_counts(
    saved_counts: DataFrame, output: str, k: int = REPORT_LENGTH
) -> DataFrame:
    """Aggregate ``word, cnt`` rows, write the top ``k`` words to ``<output>/corpus`` and return the report."""
    counts = merge_counts(
        _quarantine_invalid_rows(
            validate_word_counts(saved_counts), saved_counts.columns, output
        )
    )
    report = materialize(format_report(top_words(counts, k)))
    write_corpus_report(report, f"{output}/{CORPUS_REPORT}")
    return report


def rank_file_counts(
    saved_counts: DataFrame, output: str, k: int = REPORT_LENGTH
) -> DataFrame:
    """Aggregate ``packed_key, cnt`` rows, write per-label top ``k`` reports to ``<output>/files`` and return them."""
    counts = merge_counts(
        _quarantine_invalid_rows(
            validate_labels(validate_packed_counts(saved_counts)),
            saved_counts.columns,
            output,
        ),
        by=["doc"],
    )
    reports = format_report(materialize(top_words_by_document(counts, k, "doc")))
    write_document_reports(reports, f"{output}/{FILE_REPORTS}", "doc")
    return reports


def compact_saved_counts(saved_counts: DataFrame, output: str) -> DataFrame:
    """Unpack and aggregate ``packed_key, cnt, run_id`` rows into the ``<output>/counts`` table and return it."""
    path = f"{output}/{COUNTS}"
    write_counts(
        compact_file_counts(
            _quarantine_invalid_rows(
                validate_packed_counts(saved_counts), saved_counts.columns, output
            )
        ),
        path,
    )
    return read_counts(saved_counts.sparkSession, path)


def _quarantine_invalid_rows(
    validated: DataFrame, columns: list[str], output: str
) -> DataFrame:
    """Quarantine invalid rows under ``output``, which must not exist yet, and return the valid rows."""
    filesystem.require_path_absent(validated.sparkSession, output)
    rejected(validated).select(*columns, "reason").write.parquet(
        f"{output}/{QUARANTINE}"
    )
    return get_valid_rows(validated)

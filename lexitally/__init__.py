"""Word-frequency reports and corpus statistics on Apache Spark.

The top-level API covers the workflow from reading text files to writing reports. Import everything
else from its own module; see the README for the package layout.
"""

from lexitally.jobs.run_reports import run_reports
from lexitally.operators.counts import (
    count_words,
    count_words_by_document,
    merge_counts,
    total_words,
)
from lexitally.operators.ranking import (
    rank_words,
    rank_words_by_document,
    sort_by_frequency,
    top_words,
    top_words_by_document,
)
from lexitally.operators.reports import corpus_report, document_report, format_report
from lexitally.rules import TokenRules
from lexitally.session import build_session
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.lists import load_rules
from lexitally.sources.report_files import write_corpus_report, write_document_reports
from lexitally.sources.scratch import scratch_scope
from lexitally.sources.text_files import scan_text_lines, scan_with_file_name

__all__ = [
    "TokenRules",
    "build_session",
    "corpus_report",
    "count_words",
    "count_words_by_document",
    "document_report",
    "format_report",
    "load_rules",
    "merge_counts",
    "rank_words",
    "rank_words_by_document",
    "read_counts",
    "run_reports",
    "scan_text_lines",
    "scan_with_file_name",
    "scratch_scope",
    "sort_by_frequency",
    "top_words",
    "top_words_by_document",
    "total_words",
    "write_corpus_report",
    "write_counts",
    "write_document_reports",
]

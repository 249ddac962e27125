"""Main job: build the corpus report and per-file reports from a folder of text files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keys import document_label
from lexitally.jobs.output_folder import (
    CORPUS_REPORT,
    FILE_REPORTS,
    write_skipped_files,
    write_summary,
)
from lexitally.operators.counts import (
    count_words_by_document,
    merge_counts,
    total_words,
)
from lexitally.operators.ranking import REPORT_LENGTH, top_words, top_words_by_document
from lexitally.operators.reports import format_report
from lexitally.operators.tokens import filter_words
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.lists import load_rules
from lexitally.sources.report_files import write_corpus_report, write_document_reports
from lexitally.sources.scratch import materialize, scratch_scope
from lexitally.sources.text_files import list_input_files, scan_with_file_name

# Only a name of up to four characters, or one that starts with a hyphen, can have an empty label.
_EMPTY_LABEL_CANDIDATE_GLOB = "{?,??,???,????,-*}"


class RunSummary(NamedTuple):
    """The number of tokens counted for the corpus report and the number of files skipped for per-file reports."""

    input_words: int
    files_set_aside: int


def run_reports(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    *,
    stop_words: str | None = None,
    patterns: str | None = None,
    k: int = REPORT_LENGTH,
) -> RunSummary:
    """Count the words in ``inputs`` once and write the corpus and per-file reports to a new folder.

    Pass paths for both ``stop_words`` and ``patterns``, or for neither. With them, the corpus report
    drops short tokens and integers, and the per-file reports drop stop words. Without them, all
    reports drop short tokens and integers, and punctuation is preserved.

    ``output`` contains ``corpus/`` and ``files/doc=<label>/``, with one file in each folder.
    ``set_aside/`` lists the files with an empty label, which count toward the corpus report only.
    ``summary.json`` is written last and marks the run as complete.
    """
    if (stop_words is None) != (patterns is None):
        raise ValueError("give both the stop list and the pattern list, or neither")
    filesystem.require_path_absent(spark, output)
    if stop_words is None:
        corpus_rules = file_rules = TokenRules().profile("published")
    else:
        rules = load_rules(spark, stop_words=stop_words, patterns=patterns)
        corpus_rules = rules.profile("coded_corpus")
        file_rules = rules.profile("coded_document")

    label = document_label(F.col("file_name"))
    has_label = F.col("doc") != ""
    lines = scan_with_file_name(spark, inputs).withColumn("doc", label)
    with scratch_scope(spark):
        # The two profiles differ only in their filters, so they can share the unfiltered counts.
        counts = materialize(
            count_words_by_document(lines, corpus_rules.unfiltered(), "doc")
        )
        corpus_counts = materialize(merge_counts(filter_words(counts, corpus_rules)))
        file_reports = top_words_by_document(
            filter_words(counts.filter(has_label), file_rules), k, "doc"
        )
        write_document_reports(
            format_report(file_reports), f"{output}/{FILE_REPORTS}", "doc"
        )
        write_corpus_report(
            format_report(top_words(corpus_counts, k)), f"{output}/{CORPUS_REPORT}"
        )
        input_words = total_words(corpus_counts).first().input_words

    unlabelled_files = list_input_files(
        spark, inputs, _EMPTY_LABEL_CANDIDATE_GLOB
    ).filter(label == "")
    summary = RunSummary(input_words, write_skipped_files(unlabelled_files, output))
    write_summary(spark, output, summary._asdict())
    return summary

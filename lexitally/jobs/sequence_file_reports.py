"""Build both reports via SequenceFiles, with two counting jobs and two ranking jobs that read only the counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import KEY_SEPARATOR, document_label
from lexitally.jobs.output_folder import (
    CORPUS_REPORT,
    FILE_REPORTS,
    write_skipped_files,
    write_summary,
)
from lexitally.operators.counts import (
    LINE_MARKER,
    count_words_by_document,
    merge_counts,
)
from lexitally.operators.ranking import REPORT_LENGTH, top_words, top_words_by_document
from lexitally.operators.reports import format_report
from lexitally.operators.tokens import filter_words, is_valid_token
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.report_files import write_corpus_report, write_document_reports
from lexitally.sources.scratch import materialize, new_scratch_path, scratch_scope


def run_reports_via_sequence_files(
    lines: DataFrame, rules: TokenRules, output: str, k: int = REPORT_LENGTH
) -> int:
    """Write the same reports as ``run_reports`` to a new folder and return the number of skipped files.

    Files with a ``#`` in their name or an empty label count toward the corpus report only and are
    listed in ``set_aside/``. The job fails if a count overflows 32 bits. The input is read once, and
    the intermediate SequenceFiles are deleted at the end.
    """
    spark = lines.sparkSession
    filesystem.require_path_absent(spark, output)
    label = document_label(F.col("file_name"))
    is_reported = ~F.col("file_name").contains(KEY_SEPARATOR) & (label != "")
    is_word = F.col("word") != LINE_MARKER
    with scratch_scope(spark):
        per_file_path = new_scratch_path(spark, "file-counts")
        corpus_path = new_scratch_path(spark, "corpus-counts")
        counts = materialize(
            count_words_by_document(lines, rules.unfiltered(), with_lines=True)
        )
        file_counts = filter_words(
            counts.filter(is_word & is_reported), rules.profile("coded_document")
        )
        write_counts(file_counts, per_file_path, "sequencefile")
        corpus_counts, skipped_files = _roll_up(
            counts, rules.profile("coded_corpus"), listed=~is_reported
        )
        write_counts(corpus_counts, corpus_path, "sequencefile")

        labelled_counts = read_counts(
            spark, per_file_path, "sequencefile", per_file=True
        ).withColumn("doc", label)
        file_top_words = top_words_by_document(
            merge_counts(labelled_counts, by=["doc"]), k, "doc"
        )
        write_document_reports(
            format_report(file_top_words), f"{output}/{FILE_REPORTS}", "doc"
        )
        corpus_top_words = top_words(read_counts(spark, corpus_path, "sequencefile"), k)
        write_corpus_report(
            format_report(corpus_top_words), f"{output}/{CORPUS_REPORT}"
        )
        num_skipped = write_skipped_files(skipped_files, output)

    write_summary(spark, output, {"files_set_aside": num_skipped})
    return num_skipped


def _roll_up(
    counts: DataFrame, rules: TokenRules, listed: Column
) -> tuple[DataFrame, DataFrame]:
    """Return corpus counts filtered by ``rules`` and the ``file_name`` of each file matching ``listed``.

    Both are computed in one pass. To preserve a file name through the aggregation, it is appended
    to the file's ``LINE_MARKER``, which is present even if the file has no words.
    """
    word = F.col("word")
    is_word = ~word.startswith(LINE_MARKER)
    filtered_counts = counts.filter(
        F.when(is_word, is_valid_token(word, rules)).otherwise(listed)
    )
    tagged_counts = filtered_counts.withColumn(
        "word", F.when(is_word, word).otherwise(F.concat(word, "file_name"))
    )
    totals = materialize(merge_counts(tagged_counts))
    file_names = totals.filter(~is_word).select(
        F.substr(word, F.lit(len(LINE_MARKER) + 1)).alias("file_name")
    )
    return filter_words(totals.filter(is_word), rules), file_names

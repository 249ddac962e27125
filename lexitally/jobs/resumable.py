"""Resumable job that builds the per-file and corpus reports in checkpointed stages."""

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.output_folder import CORPUS_REPORT, COUNTS, FILE_REPORTS
from lexitally.operators.counts import count_words_by_document, merge_counts
from lexitally.operators.ranking import REPORT_LENGTH, top_words, top_words_by_document
from lexitally.operators.reports import format_report
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.report_files import write_corpus_report, write_document_reports

_FINISHED = "_FINISHED"
_FINGERPRINT = "_FINGERPRINT"


class ResumableReports:
    """A resumable run with three stages: count words, rank them per file, and rank them for the corpus.

    The output folder identifies the run across attempts. Each stage writes to the run's ``_work``
    folder and commits its output with a rename on success, so a retry skips only the completed
    stages. The ``_work`` folder is deleted when the run completes. A retry is rejected if its
    rules, input files or ``k`` differ from those of the first attempt.
    """

    def __init__(
        self, spark: SparkSession, output: str, k: int = REPORT_LENGTH
    ) -> None:
        self._spark = spark
        self._output = output
        self._work = f"{output}/_work"
        self._k = k

    def count(self, lines: DataFrame, rules: TokenRules) -> None:
        """Run only the word count stage. If the counts are already saved, ``lines`` is not read."""
        if not filesystem.exists(self._spark, f"{self._work}/attempts"):
            filesystem.require_path_absent(self._spark, self._output)
            filesystem.make_folder(self._spark, f"{self._work}/attempts")
        self._require_same_run(lines, rules)
        self._stage(
            f"{self._work}/{COUNTS}",
            lambda path: write_counts(count_words_by_document(lines, rules), path),
        )

    def run(self, lines: DataFrame, rules: TokenRules) -> None:
        """Run all remaining stages. Rerunning a completed run leaves its output unchanged."""
        file_reports_path = f"{self._output}/{FILE_REPORTS}"
        corpus_report_path = f"{self._output}/{CORPUS_REPORT}"
        if self._is_finished(corpus_report_path):
            self._require_same_run(lines, rules)
        else:
            self.count(lines, rules)
            self._stage(file_reports_path, self._rank_files)
            self._stage(corpus_report_path, self._rank_corpus)
        if not self._is_finished(self._output):
            filesystem.remove_working_folder(self._spark, self._work)
            filesystem.write_text(self._spark, f"{self._output}/{_FINISHED}", "")

    def _require_same_run(self, lines: DataFrame, rules: TokenRules) -> None:
        path = f"{self._output}/{_FINGERPRINT}"
        fingerprint = _fingerprint(lines, rules, self._k)
        if not filesystem.exists(self._spark, path):
            filesystem.write_text(self._spark, path, fingerprint)
        elif filesystem.read_text(self._spark, path) != fingerprint:
            raise ValueError(
                f"{self._output} belongs to a run with other rules, input files or report length"
            )

    def _rank_files(self, path: str) -> None:
        counts = self._saved_counts().withColumnRenamed("file_name", "doc")
        write_document_reports(
            format_report(top_words_by_document(counts, self._k, "doc")), path, "doc"
        )

    def _rank_corpus(self, path: str) -> None:
        write_corpus_report(
            format_report(top_words(merge_counts(self._saved_counts()), self._k)), path
        )

    def _saved_counts(self) -> DataFrame:
        return read_counts(self._spark, f"{self._work}/{COUNTS}")

    def _stage(self, target_path: str, write: Callable[[str], None]) -> None:
        if self._is_finished(target_path):
            return
        attempt_path = f"{self._work}/attempts/{uuid.uuid4().hex}"
        write(attempt_path)
        filesystem.write_text(self._spark, f"{attempt_path}/{_FINISHED}", "")
        filesystem.rename(self._spark, attempt_path, target_path)

    def _is_finished(self, folder: str) -> bool:
        return filesystem.exists(self._spark, f"{folder}/{_FINISHED}")


def _fingerprint(lines: DataFrame, rules: TokenRules, k: int) -> str:
    """Hash the inputs and settings that determine the reports. Input files are identified by name, not read."""
    if isinstance(rules.stop_words, DataFrame):
        stop_words = (
            rules.stop_words.select("word")
            .distinct()
            .agg(F.bit_xor(F.xxhash64("word")))
            .first()
        )
    else:
        stop_words = sorted(rules.stop_words)
    run_config = [
        sorted(lines.inputFiles()),
        rules.patterns,
        stop_words,
        rules.min_length,
        rules.drop_integers,
        k,
    ]
    return hashlib.sha256(json.dumps(run_config).encode()).hexdigest()

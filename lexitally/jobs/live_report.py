"""A corpus report updated incrementally from a file change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.file_counts import INITIAL_CORPUS_BATCH, FileCounts
from lexitally.jobs.word_totals import WordTotals
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.operators.reports import compare_top_words, format_report
from lexitally.rules import TokenRules
from lexitally.sources.buckets import MIN_BUCKETS
from lexitally.sources.report_files import replace_report_file
from lexitally.sources.scratch import scratch_scope
from lexitally.sources.stored_table import Batch


class LiveCorpusReport:
    """Maintains ``<folder>/report.txt`` by applying count deltas from changed files to the stored totals."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        k: int = REPORT_LENGTH,
        buckets: int = MIN_BUCKETS,
    ) -> None:
        self._spark = spark
        self._k = k
        self._files = FileCounts(spark, f"{folder}/files", rules, buckets)
        self._totals = WordTotals(spark, f"{folder}/totals")
        self.report_path = f"{folder}/report.txt"

    def load(self, lines: DataFrame) -> None:
        """Count words in the initial corpus and write its report. Call before the first refresh."""
        with scratch_scope(self._spark):
            self._files.load(lines)
            self._totals.merge(self._files.read(), INITIAL_CORPUS_BATCH)
        self._publish()

    def refresh(self, updates: DataFrame, batch: Batch) -> DataFrame:
        """Apply the updates, overwrite the report, and return which words entered, left or changed rank.

        After a failure, retry with the same updates and ``batch`` before processing any other batch.
        """
        with scratch_scope(self._spark):
            changes = self._files.prepare(updates)
            # Update the totals first: the deltas can only be computed before the new file counts are committed.
            self._totals.merge(self._files.difference(changes), batch)
            self._files.commit(changes, batch)
        self._publish()
        totals = self._totals.read().select(
            "word", F.col("saved_cnt").alias("old_cnt"), F.col("cnt").alias("new_cnt")
        )
        return compare_top_words(totals, self._k)

    def _publish(self) -> None:
        replace_report_file(
            format_report(top_words(self._totals.counts(), self._k)), self.report_path
        )

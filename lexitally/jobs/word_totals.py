"""Persistent corpus word counts, updated incrementally as new corpora are added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import pivot_counts
from lexitally.sources.stored_table import Batch, StoredTable


class WordTotals:
    """Running totals, one row per word: ``cnt`` is ``saved_cnt`` (before the last merge) plus ``new_cnt``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(
            spark, folder, "word string, saved_cnt long, new_cnt long, cnt long"
        )

    def merge(self, counts: DataFrame, batch: Batch) -> None:
        """Add ``word, cnt`` rows to the totals. Idempotent per ``batch``; negative counts decrement the totals."""
        pivoted_counts = pivot_counts(saved_cnt=self.counts(), new_cnt=counts)
        self._table.replace(
            pivoted_counts.withColumn("cnt", F.col("saved_cnt") + F.col("new_cnt")),
            batch,
        )

    def read(self) -> DataFrame:
        """Return all stored rows, including words whose total dropped to 0 in the last merge."""
        return self._table.read()

    def counts(self) -> DataFrame:
        """Return ``word, cnt`` for words with a nonzero total."""
        return self.read().filter(F.col("cnt") != 0).select("word", "cnt")

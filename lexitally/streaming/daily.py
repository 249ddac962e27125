"""Daily aggregates over a stream of lines.

Each line's lateness is computed from its own event and arrival times, and daily counts are persisted
in a table. Unlike watermarking, this makes results independent of batch boundaries, and a single
bad timestamp cannot close a day's window for all other lines.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.daily_counts import DailyCounts
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.operators.trends import BURST_HISTORY_DAYS, word_bursts
from lexitally.rules import TokenRules
from lexitally.sources.stored_table import Batch, StoredTable
from lexitally.streaming.job import StreamJob


class DailyTopWordStream(StreamJob):
    """Maintains each day's top ``k`` words.

    Lines that are undated or exceed the allowed lateness go to ``counts.quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        k: int = REPORT_LENGTH,
        max_delay_hours: int = 24,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._k = k
        self._lists = StoredTable(
            spark,
            f"{folder}/lists",
            "day date, rank long, word string, cnt long",
            "day",
        )
        self.counts = DailyCounts(spark, folder, rules, max_delay_hours)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        days = self.counts.load(batch_df, batch)
        _overwrite_day_partitions(
            self._lists,
            top_words(self.counts.read(days), self._k, by=["day"]),
            days,
            batch,
        )

    def read(self) -> DataFrame:
        return self._lists.read()


class WordBurstStream(StreamJob):
    """Maintains daily word bursts. A late line triggers recomputation of its day and the following week."""

    def __init__(self, spark: SparkSession, folder: str, rules: TokenRules) -> None:
        super().__init__(spark, folder, rules)
        schema = "day date, word string, cnt long, day_total long, prior_cnt long, prior_total long"
        self._flags = StoredTable(spark, f"{folder}/flags", schema, "day")
        self.counts = DailyCounts(spark, folder, rules)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        affected_days = _shift_days(
            self.counts.load(batch_df, batch), range(BURST_HISTORY_DAYS + 1)
        )
        history_df = self.counts.read(
            _shift_days(affected_days, range(-BURST_HISTORY_DAYS, 1))
        )
        _overwrite_day_partitions(
            self._flags, word_bursts(history_df), affected_days, batch
        )

    def read(self) -> DataFrame:
        return self._flags.read()


def _shift_days(days: Iterable[date], offsets: range) -> list[date]:
    return sorted({day + timedelta(offset) for day in days for offset in offsets})


def _overwrite_day_partitions(
    table: StoredTable, df: DataFrame, days: list[date], batch: Batch
) -> None:
    """Overwrite the partitions for ``days``, leaving all other partitions untouched."""
    table.replace(df.filter(F.col("day").isin(days)), batch, partitions=days)

"""Persisted daily word counts with support for late-arriving data."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.jobs.output_folder import COUNTS, QUARANTINE
from lexitally.operators.counts import merge_counts
from lexitally.operators.quarantine import get_valid_rows, rejected
from lexitally.operators.trends import count_words_by_day
from lexitally.rules import TokenRules
from lexitally.sources.stored_table import Batch, StoredTable
from lexitally.sources.tables import SCHEMAS


class DailyCounts:
    """A ``day, word, cnt`` table partitioned by the UTC date of ``written_at``.

    Lines are quarantined if ``written_at`` is null or they arrive more than ``max_delay_hours`` late (if set).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        max_delay_hours: int | None = None,
    ) -> None:
        self._rules = rules
        self._max_delay_hours = max_delay_hours
        self._counts = StoredTable(
            spark, f"{folder}/{COUNTS}", "day date, word string, cnt long", "day"
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/{QUARANTINE}", f"{SCHEMAS['corpus_lines']}, reason string"
        )

    def load(self, lines: DataFrame, batch: Batch) -> list[date]:
        """Load the lines, overwrite only the affected partitions and return their dates. Idempotent per ``batch``."""
        validated = self._check(lines)
        valid_lines = get_valid_rows(validated)
        days = sorted(
            day
            for (day,) in valid_lines.select(utc_day(F.col("written_at")))
            .distinct()
            .collect()
        )
        self.quarantine.append(rejected(validated), batch)
        merged = merge_counts(
            self._counts.read(days),
            count_words_by_day(valid_lines, self._rules),
            by=["day"],
        )
        self._counts.replace(merged, batch, days)
        return days

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the counts for the given days, or for all days by default."""
        return self._counts.read(days)

    def _check(self, lines: DataFrame) -> DataFrame:
        reason = F.when(F.col("written_at").isNull(), "undated")
        if self._max_delay_hours is not None:
            delay_micros = F.unix_micros("arrived_at") - F.unix_micros("written_at")
            reason = reason.when(
                delay_micros > self._max_delay_hours * 3600 * 10**6, "late"
            )
        return lines.withColumn("reason", reason)

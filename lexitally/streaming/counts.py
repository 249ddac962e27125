"""Running counts over a stream of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.operators.counts import count_words
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.operators.reports import format_report
from lexitally.operators.tokens import LINE_KEY, extract_words
from lexitally.rules import TokenRules
from lexitally.sources.report_files import replace_report_file
from lexitally.sources.scratch import materialize
from lexitally.sources.stored_table import Batch, StoredTable
from lexitally.streaming.job import StreamJob


class WordCountStream(StreamJob):
    """Maintains ``word, cnt`` for the whole corpus, with running totals in Spark's state store."""

    def __init__(self, spark: SparkSession, folder: str, rules: TokenRules) -> None:
        super().__init__(spark, folder, rules)
        self._counts = StoredTable(
            spark, f"{folder}/counts", "word string, cnt long", fold=_latest_totals
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df, self.rules)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        # Rewrite retried batches rather than skipping them: Spark commits state only when rows are consumed.
        self._counts.append(batch_df)

    def read(self) -> DataFrame:
        return self._counts.read()


class CorpusReportStream(StreamJob):
    """Maintains the top ``k`` words of the corpus in ``<folder>/report.txt``.

    Totals only increase, so a word can enter the top ``k`` only in a batch that contains it. Ranking
    the previous top ``k`` with the batch's words therefore suffices and avoids a full vocabulary scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        k: int = REPORT_LENGTH,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._k = k
        self._top = StoredTable(
            spark, f"{folder}/top", "rank long, word string, cnt long"
        )
        self.report_path = f"{folder}/report.txt"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df, self.rules)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        candidates_df = _latest_totals(
            batch_df.unionByName(self._top.read().drop("rank"))
        )
        self._top.replace(top_words(candidates_df, self._k))
        replace_report_file(self.read(), self.report_path)

    def read(self) -> DataFrame:
        return format_report(self._top.read())


class TokenTotalStream(StreamJob):
    """Maintains ``n_lines`` and ``input_words`` per folder and UTC arrival day, over deduplicated lines.

    Duplicates can arrive arbitrarily late, so a watermark would either drop or double-count lines.
    Processed lines are tracked in a table instead. Duplicates share the original's
    ``arrived_at``, so each batch is checked only against the day partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: TokenRules) -> None:
        super().__init__(spark, folder, rules)
        seen_schema = "day date, file_name string, folder string, byte_offset long"
        totals_schema = "folder string, day date, n_lines long, input_words long"
        self._seen = StoredTable(
            spark, f"{folder}/seen", seen_schema, partition_by="day"
        )
        self._totals = StoredTable(
            spark, f"{folder}/totals", totals_schema, fold=_sum_totals
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        lines_df = batch_df.select(
            utc_day(F.col("arrived_at")).alias("day"), *LINE_KEY, "text"
        )
        days = [day for (day,) in lines_df.select("day").distinct().collect()]
        new_lines_df = materialize(
            lines_df.distinct().join(self._seen.read(days), list(LINE_KEY), "left_anti")
        )
        per_line_df = new_lines_df.select(
            "folder", "day", F.lit(1).alias("n_lines"), F.lit(0).alias("input_words")
        )
        per_word_df = extract_words(new_lines_df, self.rules).select(
            "folder", "day", F.lit(0), F.lit(1)
        )
        # Commit the totals first, because a retry would not count lines already marked as seen.
        self._totals.append(_sum_totals(per_line_df.union(per_word_df)), batch)
        self._seen.append(new_lines_df, batch)

    def read(self) -> DataFrame:
        return self._totals.read()


class NewWordStream(StreamJob):
    """Tracks each word's ``first_written_at, file_name``. Late lines can revise them; undated lines are ignored."""

    def __init__(self, spark: SparkSession, folder: str, rules: TokenRules) -> None:
        super().__init__(spark, folder, rules)
        schema = "word string, first_written_at timestamp, file_name string"
        self._register = StoredTable(
            spark, f"{folder}/register", schema, fold=earliest_uses
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = stream_df.select(
            F.col("written_at").alias("first_written_at"), "file_name", "text"
        )
        return extract_words(
            lines_df.filter(F.col("first_written_at").isNotNull()), self.rules
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self._register.append(earliest_uses(batch_df), batch)

    def read(self) -> DataFrame:
        return self._register.read()


def _latest_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.max("cnt").alias("cnt"))


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("folder", "day").agg(
        *[F.sum(name).alias(name) for name in ("n_lines", "input_words")]
    )


def earliest_uses(uses: DataFrame) -> DataFrame:
    """Return the first occurrence of each word.

    ``min`` over a struct requires a sort, so a hash aggregation reduces the row count first.
    """
    per_file_df = uses.groupBy("word", "file_name").agg(
        F.min("first_written_at").alias("first_written_at")
    )
    first_occurrence = F.min(F.struct("first_written_at", "file_name"))
    return (
        per_file_df.groupBy("word")
        .agg(first_occurrence.alias("first"))
        .select("word", "first.*")
    )

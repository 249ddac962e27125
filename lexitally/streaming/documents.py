"""Per-file reports over a stream of file upserts and deletes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.file_counts import FileCounts
from lexitally.operators.ranking import REPORT_LENGTH, top_words_by_document
from lexitally.rules import TokenRules
from lexitally.sources.buckets import MIN_BUCKETS
from lexitally.sources.stored_table import Batch
from lexitally.streaming.job import StreamJob


class DocumentReportStream(StreamJob):
    """Maintains the top ``k`` words for the latest version of each file, even if updates arrive out of order.

    Invalid updates go to ``lists.quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TokenRules,
        k: int = REPORT_LENGTH,
        buckets: int = MIN_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._top_words = partial(top_words_by_document, k=k)
        self.lists = FileCounts(spark, folder, rules, buckets, keep=self._top_words)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.lists.apply(batch_df)

    def read(self) -> DataFrame:
        return self._top_words(self.lists.read())

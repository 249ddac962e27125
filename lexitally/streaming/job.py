"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexitally.rules import TokenRules
from lexitally.session import temporary_settings, get_unset_settings
from lexitally.sources.scratch import scratch_scope
from lexitally.sources.stored_table import Batch

# State has one key per word, so keep it off-heap in RocksDB unless the session overrides these settings.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results under one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. ``store`` must
    therefore be idempotent, even if a previous attempt only partially completed.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: TokenRules) -> None:
        self.spark = spark
        self.rules = rules
        self.checkpoint = f"{folder}/checkpoint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, in update mode."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the stored results with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._store_batch)
        )
        with temporary_settings(
            self.spark, get_unset_settings(self.spark, _ROCKSDB_STATE_STORE_CONF)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, Batch("stream", batch_id))

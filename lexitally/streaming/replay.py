"""Replay historical events in chronological order to backfill an incremental job.

The input is split into batches of roughly equal size. The job processes each batch and then stops,
as it would when run on a schedule.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.sources import filesystem
from lexitally.sources.archive import unpack_archive
from lexitally.sources.scratch import new_scratch_path, scratch_scope
from lexitally.sources.text_files import watch_text_folder
from lexitally.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of the non-null timestamp column ``time_col``."""
    micros = F.unix_micros(time_col)
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(F.percentile_approx(micros, probabilities, 100)).first()[0] or []
    cutoff_filters = [
        F.col(time_col) <= F.timestamp_micros(F.lit(value)) for value in quantiles[:-1]
    ]
    bounds = zip(
        [F.lit(False), *cutoff_filters], [*cutoff_filters, F.lit(True)], strict=True
    )
    return [
        df.filter(~before_start & before_end) for before_start, before_end in bounds
    ]


def replay_table(
    job: StreamJob,
    df: DataFrame,
    time_col: str = "arrived_at",
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``df`` through a new job as a stream of Parquet files and return the final result."""
    with _temp_input_folder(job) as input_dir:
        stream_df = job.spark.readStream.schema(df.schema).parquet(input_dir)
        for batch_df in split_by_time(df, time_col, num_batches):
            batch_df.write.options(**filesystem.PLAIN_LOCAL_FILES).mode(
                "append"
            ).parquet(input_dir)
            job.catch_up(stream_df)
    return job.read()


def replay_archive(
    job: StreamJob, archive_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Extract an archive in batches into a new job's input folder and return the final result."""
    with _temp_input_folder(job) as input_dir:
        stream_df = watch_text_folder(job.spark, input_dir)
        for batch_df in split_by_time(archive_df, "modified_at", num_batches):
            unpack_archive(batch_df, input_dir)
            job.catch_up(stream_df)
    return job.read()


@contextmanager
def _temp_input_folder(job: StreamJob) -> Iterator[str]:
    # A job with an existing checkpoint would reprocess the replayed rows as new data.
    filesystem.require_path_absent(job.spark, job.checkpoint)
    with scratch_scope(job.spark):
        input_dir = new_scratch_path(job.spark, "inbox")
        filesystem.make_folder(job.spark, input_dir)
        yield input_dir

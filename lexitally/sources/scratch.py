"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A result that several steps read is written there once. Unlike a cache it survives the loss of
executors, and it tells the optimizer its true size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources import filesystem

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    parent = _active_scope.get() or _get_scratch_root(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def output_or_scratch(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if provided, otherwise a new scratch path."""
    return output_path or new_scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the scratch data of a ``with`` block in a temporary folder that is deleted on exit.

    DataFrames built inside the block must be written or collected inside it.
    """
    folder = new_scratch_path(spark, "scratch")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        filesystem.remove_working_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    return save_table(rows, new_scratch_path(rows.sparkSession, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitions and their order. Spark manages and cleans up the files."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it."""
    rows.write.options(**filesystem.PLAIN_LOCAL_FILES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lexitally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()

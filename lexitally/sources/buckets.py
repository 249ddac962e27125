"""Estimate and persist the number of hash buckets for a stored table."""

import json

from pyspark.sql import DataFrame, SparkSession

from lexitally.session import estimate_size_bytes
from lexitally.sources import filesystem

MIN_BUCKETS = 8
MAX_BUCKETS = 4096
INPUT_BYTES_PER_BUCKET = 2**30


def estimate_num_buckets(df: DataFrame) -> int:
    """Estimate the bucket count for a derived table from the size of its input, ``df``."""
    return max(
        MIN_BUCKETS, min(MAX_BUCKETS, estimate_size_bytes(df) // INPUT_BYTES_PER_BUCKET)
    )


def get_or_init_num_buckets(
    spark: SparkSession, folder: str, initial_buckets: int | None = None
) -> int:
    """Return the bucket count stored in ``folder``, initializing it to ``initial_buckets`` if missing."""
    path = f"{folder}/_layout.json"
    if initial_buckets is not None and not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, json.dumps({"buckets": initial_buckets}))
    return json.loads(filesystem.read_text(spark, path))["buckets"]

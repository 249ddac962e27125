"""Helpers for Spark session creation, configuration and size estimation."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Lets stages with identical generated code share one class, so the JVM JIT-compiles it only once.
SHARED_GENERATED_CODE = {"spark.sql.codegen.useIdInClassName": "false"}

# Two-level aggregation probes a small hash map of a task's first keys before the main map. Per-file
# counts fill that map with words from the first files, so lookups for later files always miss.
SINGLE_HASH_TABLE = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}

# Settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Performance tuning for this workload; these settings never affect results.
RECOMMENDED_SETTINGS = {
    **SHARED_GENERATED_CODE,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
}

# Compressed text expands roughly 50x into the words, pairs or phrases that a task counts or sorts.
SMALL_TASK_BYTES = 8 * 2**20
INPUT_BYTES_PER_PARTITION = 8 * 2**20
MAX_PARTITIONS = 100_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, applying recommended defaults to unset options."""
    builder = SparkSession.builder.appName("lexitally")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(RECOMMENDED_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in get_unset_settings(spark, defaults).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a shuffle partition count from the input size of ``rows``, with the session setting as the minimum."""
    num_partitions = min(
        _estimate_input_bytes(rows) // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
    )
    return max(get_shuffle_partitions(rows.sparkSession), num_partitions)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so that the task count scales with the input size of ``rows``.

    Only jobs that run inside the ``with`` block are affected. Smaller configured sizes are preserved.
    """
    spark = rows.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {
        "spark.sql.files.maxPartitionBytes": str(
            min(conf.filesMaxPartitionBytes(), SMALL_TASK_BYTES)
        ),
        "spark.sql.shuffle.partitions": str(estimate_num_partitions(rows)),
    }
    with temporary_settings(
        spark,
        settings
        | get_unset_settings(spark, {advisory_size_key: str(2 * SMALL_TASK_BYTES)}),
    ):
        yield


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a plain scan) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``rows`` without running a job."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)

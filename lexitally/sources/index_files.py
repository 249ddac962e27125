"""Read and write a hash-partitioned inverted index that supports word lookups without a full scan."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keys import hash_bucket
from lexitally.sources import filesystem
from lexitally.sources.buckets import MIN_BUCKETS, get_or_init_num_buckets

_SCHEMA = "word string, file_name string, folder string, block long, cnt long, offsets array<long>, bucket int"


def write_index(postings: DataFrame, folder: str, buckets: int = MIN_BUCKETS) -> None:
    """Write postings partitioned by the word's hash bucket, with each file sorted by word."""
    (
        postings.withColumn("bucket", hash_bucket(F.col("word"), buckets))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "word")
        .write.options(**filesystem.PLAIN_LOCAL_FILES)
        .partitionBy("bucket")
        .parquet(folder)
    )
    get_or_init_num_buckets(postings.sparkSession, folder, buckets)


def read_index(
    spark: SparkSession, folder: str, words: Collection[str] | None = None
) -> DataFrame:
    """Read the postings for ``words`` using partition pruning, or all postings if ``words`` is ``None``."""
    buckets = get_or_init_num_buckets(spark, folder)
    postings = spark.read.schema(_SCHEMA).parquet(folder)
    if words is not None:
        word_buckets = [hash_bucket(F.lit(word), buckets) for word in words]
        postings = postings.filter(
            F.col("bucket").isin(word_buckets) & F.col("word").isin(list(words))
        )
    return postings.drop("bucket")

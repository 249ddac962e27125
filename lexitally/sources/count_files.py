"""Read and write count tables so that they can be ranked later without the source text.

Parquet is the default format. SequenceFile, with text keys and 32-bit counts, is supported for
interoperability with Hadoop jobs and stores per-file counts under the packed key ``word#file_name``.
"""

from typing import Literal

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import convert_exception
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.keys import (
    KEY_SEPARATOR,
    pack_key,
    unpack_file_name,
    unpack_word,
)
from lexitally.sources import filesystem

CountFormat = Literal["parquet", "sequencefile"]

MAX_SEQUENCE_FILE_COUNT = 2**31 - 1


def write_counts(
    counts: DataFrame, path: str, file_format: CountFormat = "parquet"
) -> None:
    """Write ``[file_name,] word, cnt`` to a new folder.

    For SequenceFile output, the job fails if a count overflows 32 bits or a file name contains ``#``.
    """
    _check_format(file_format)
    filesystem.require_path_absent(counts.sparkSession, path)
    if file_format == "parquet":
        counts.write.parquet(path)
        return
    spark = counts.sparkSession
    pairs = getattr(_to_key_value_pairs(counts)._jdf, "as")(_pair_encoder(spark)).rdd()
    records = _convert_writables(spark, pairs, to_hadoop=True).toJavaRDD()
    output_format = (
        spark._jvm.org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat._java_lang_class
    )
    pair_rdd = spark._jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(records)
    try:
        pair_rdd.saveAsNewAPIHadoopFile(path, *_record_classes(spark), output_format)
    except Py4JJavaError as error:
        # Hadoop's writer only reports that the job was aborted, so raise the root cause instead.
        root_cause = (
            spark._jvm.org.apache.commons.lang3.exception.ExceptionUtils.getRootCause(
                error.java_exception
            )
        )
        raise convert_exception(root_cause) from error


def read_counts(
    spark: SparkSession,
    path: str,
    file_format: CountFormat = "parquet",
    *,
    per_file: bool = False,
) -> DataFrame:
    """Read counts written by ``write_counts``. Set ``per_file`` for a SequenceFile with packed keys."""
    _check_format(file_format)
    if file_format == "parquet":
        return spark.read.parquet(path)
    if not per_file:
        return read_sequence_file(spark, path, key="word")
    key = F.col("packed_key")
    return read_sequence_file(spark, path, key="packed_key").select(
        unpack_file_name(key).alias("file_name"), unpack_word(key).alias("word"), "cnt"
    )


def read_sequence_file(spark: SparkSession, path: str, *, key: str) -> DataFrame:
    """Read raw SequenceFile records, with keys in the column named by ``key`` and values in ``cnt``."""
    records = spark.sparkContext._jsc.sequenceFile(path, *_record_classes(spark)).rdd()
    pairs = spark._jsparkSession.createDataset(
        _convert_writables(spark, records, to_hadoop=False), _pair_encoder(spark)
    )
    return DataFrame(pairs.toDF(), spark).select(
        F.col("_1").alias(key), F.col("_2").cast("long").alias("cnt")
    )


def _convert_writables(
    spark: SparkSession, pairs: JavaObject, *, to_hadoop: bool
) -> JavaObject:
    """Convert string-integer pairs to or from Hadoop Writables entirely within the JVM.

    PySpark's own ``sequenceFile`` uses the same converters. They are not public API, so their use
    is confined to this function.
    """
    python_api = spark._jvm.org.apache.spark.api.python
    jsc = spark.sparkContext._jsc
    if to_hadoop:
        converter = python_api.JavaToWritableConverter()
    else:
        hadoop_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
            jsc.hadoopConfiguration()
        )
        converter = python_api.WritableToJavaConverter(jsc.broadcast(hadoop_conf))
    return python_api.PythonHadoopUtil.convertRDD(pairs, converter, converter)


def _pair_encoder(spark: SparkSession) -> JavaObject:
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.STRING(), encoders.INT())


def _record_classes(spark: SparkSession) -> tuple[JavaObject, JavaObject]:
    hadoop_io = spark._jvm.org.apache.hadoop.io
    return hadoop_io.Text._java_lang_class, hadoop_io.IntWritable._java_lang_class


def _to_key_value_pairs(counts: DataFrame) -> DataFrame:
    key, count = F.col("word"), F.col("cnt")
    if "file_name" in counts.columns:
        file_name = F.col("file_name")
        file_name_error = F.raise_error(
            F.concat(F.lit("file name cannot be packed into a key: "), file_name)
        )
        key = F.when(file_name.contains(KEY_SEPARATOR), file_name_error).otherwise(
            pack_key(key, file_name)
        )
    overflow_error = F.raise_error(
        F.concat(F.lit("count does not fit 32 bits: "), "word")
    )
    value = (
        F.when(count > MAX_SEQUENCE_FILE_COUNT, overflow_error)
        .otherwise(count)
        .cast("int")
    )
    return counts.select(key.alias("key"), value.alias("value"))


def _check_format(file_format: str) -> None:
    if file_format not in ("parquet", "sequencefile"):
        raise ValueError(
            f"unknown count format {file_format!r}; choose 'parquet' or 'sequencefile'"
        )

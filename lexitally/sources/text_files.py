"""Read text files as DataFrames of lines.

An input is a file, a folder or a glob. Only a folder's top-level files are read by default, excluding
names that start with ``_`` or a dot, or end in ``._COPYING_`` (an incomplete upload).
Files are UTF-8: LF, CR or CRLF ends a line, a leading byte-order mark is dropped, and each invalid
byte sequence is read as U+FFFD.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources import filesystem

# Recursive lookup disables partition discovery for subfolders such as 'year=1600'.
_READER_OPTIONS = {"recursiveFileLookup": "true", **filesystem.PLAIN_LOCAL_FILES}
# By default, a file stream ignores files over a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def scan_with_file_name(
    spark: SparkSession, inputs: str | Sequence[str], *, recursive: bool = False
) -> DataFrame:
    """Read one ``file_name, text`` row per line, including subfolders if ``recursive`` is set.

    An input that is listed twice is read twice.
    """

    def read_path(path: str) -> DataFrame:
        raw_df = spark.read.options(**_READER_OPTIONS).text(path)
        return _select_lines_with_file_name(
            raw_df if recursive else _filter_top_level_files(raw_df, path)
        )

    with filesystem.bulk_listing_scope(spark):
        return reduce(DataFrame.unionByName, map(read_path, _normalize_paths(inputs)))


def scan_text_lines(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Read one ``text`` row per line."""
    return scan_with_file_name(spark, inputs).select("text")


def list_input_files(
    spark: SparkSession, inputs: str | Sequence[str], name_glob: str
) -> DataFrame:
    """List the ``file_name`` of each input file matching ``name_glob``. Unlike a scan, this includes empty files."""
    file_names = []
    for path in _normalize_paths(inputs):
        depth = filesystem.qualify_path(spark, path).count("/")
        with filesystem.bulk_listing_scope(spark):
            files = (
                spark.read.options(**_READER_OPTIONS, pathGlobFilter=name_glob)
                .text(path)
                .inputFiles()
            )
        top_level_files = [
            file for file in files if file.replace(":///", ":/").count("/") <= depth + 1
        ]
        file_names += [unquote(file.rpartition("/")[2]) for file in top_level_files]
    visible_names = [name for name in file_names if not name.startswith(("_", "."))]
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(visible_names, pa.string())})
    )


def watch_text_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines of each file that arrives in ``folder`` as ``file_name, text`` rows."""
    reader = spark.readStream.options(**_READER_OPTIONS, **_MAX_FILE_AGE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _select_lines_with_file_name(
        _filter_top_level_files(reader.text(folder), folder)
    )


def _normalize_paths(inputs: str | Sequence[str]) -> list[str]:
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    if not paths:
        raise ValueError("at least one input is needed")
    return paths


def _filter_top_level_files(df: DataFrame, path: str) -> DataFrame:
    """Keep files at most one level below ``path``. The metadata filter prunes other files without opening them."""
    depth = filesystem.qualify_path(df.sparkSession, path).count("/")
    file_path = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    return df.filter(F.substring_index(file_path, "/", depth + 2) == file_path)


def _select_lines_with_file_name(df: DataFrame) -> DataFrame:
    encoded_name = F.col("_metadata.file_name")
    is_hidden = encoded_name.startswith("_") | encoded_name.startswith(".")
    # Spark percent-encodes file names but leaves '+' unescaped, which url_decode would turn into a space.
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    file_name = F.when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
    return df.filter(~is_hidden).select(
        file_name.alias("file_name"), F.make_valid_utf8("value").alias("text")
    )

"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid
from contextlib import AbstractContextManager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from lexitally.session import temporary_settings

# Reader and writer options that disable .crc checksum files on local disk; other schemes ignore them.
# A checksum file doubles the cost of creating a file and becomes stale if the file is edited externally.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, so that a job fails before it does any work."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file atomically by writing to a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(
    spark: SparkSession, source: str, target: str, *, replace: bool = False
) -> None:
    """Move a file or folder. An existing ``target`` is an error unless ``replace`` is set."""
    if not replace:
        require_path_absent(spark, target)
    fs, hadoop_path = _resolve(spark, source)
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(hadoop_path, _hadoop_class(spark, "Path")(target), options)


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working folder. Use only on folders the calling job named and created in this run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def bulk_listing_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    writes_checksum_files = _hadoop_class(
        spark, "LocalFileSystem"
    )._java_lang_class.isInstance(fs)
    return fs.getRawFileSystem() if writes_checksum_files else fs, hadoop_path


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")

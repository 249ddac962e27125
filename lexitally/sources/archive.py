"""Extract archive tables, which store a folder as one ``file_path, modified_at, raw_bytes`` row per file."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources import filesystem


def unpack_archive(archive: DataFrame, folder: str) -> int:
    """Write each row's raw bytes to a file under ``folder`` and return the number of files written.

    Executors write each file to a temporary path and rename it when complete, so tasks are safe
    to retry and a stream watching the folder never reads a partial file.
    """
    filesystem.make_folder(archive.sparkSession, folder)
    uri = _to_arrow_uri(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for relative_path, content in zip(
                batch["file_path"].to_pylist(), batch["raw_bytes"], strict=True
            ):
                target = posixpath.normpath(f"{root}/{relative_path}")
                if not target.startswith(f"{root}/"):
                    raise ValueError(f"file path leaves the folder: {relative_path}")
                if "/" in relative_path:
                    fs.create_dir(posixpath.dirname(target))
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, target)
            yield pa.record_batch({"files": [batch.num_rows]})

    batch_counts = archive.select("file_path", "raw_bytes").mapInArrow(
        write_files, "files long"
    )
    return batch_counts.agg(F.sum("files")).first()[0] or 0


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Hadoop path to an Arrow-compatible URI."""
    return quote(
        re.sub(r"^s3[an]:", "s3:", filesystem.qualify_path(spark, folder)), safe="/:@"
    )

"""Helpers for building test DataFrames and inspecting results."""

from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally.sources.tables import SCHEMAS
from tests.made_up_tables import START_TIME


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def texts(spark: SparkSession, *lines: str | None) -> DataFrame:
    return create_df(spark, [(line,) for line in lines], "text string")


def line(
    text: str | None,
    file="a.txt",
    offset=0,
    day: float | None = 0,
    arrived: float | None = None,
) -> tuple:
    """Build a ``corpus_lines`` row. ``day`` and ``arrived`` are offsets in days from ``START_TIME``."""
    written_at = None if day is None else START_TIME + timedelta(day)
    return (
        file,
        "main",
        offset,
        text,
        written_at,
        START_TIME + timedelta((day or 0) if arrived is None else arrived),
    )


def update(
    update_id: int,
    file: str | None,
    text: str | None,
    day: int | None,
    kind: str | None = "put",
) -> tuple:
    """Build a ``file_updates`` row."""
    return (
        update_id,
        file,
        kind,
        text,
        None if day is None else START_TIME + timedelta(day),
        START_TIME,
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return arrow_to_sorted_rows(df.toArrow())


def arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_nulls_first(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder: Path) -> list[Path]:
    return sorted(
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "_."
    )


def read_single_file(folder: Path) -> str:
    (path,) = list_data_files(folder)
    return path.read_text()

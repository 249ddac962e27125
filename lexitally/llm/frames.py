"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import SLICE_BYTES, iter_row_slices
from lexitally.session import estimate_size_bytes, temporary_settings
from lexitally.sources.scratch import materialize
from lexitally.sources.tables import MIN_SPLIT_BYTES

# Materialized tables up to this size can be broadcast to avoid shuffling the texts they are joined to.
MAX_BROADCAST_BYTES = 8 * 2**20

Model = TypeVar("Model")


def write_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up their shuffle files, and return a scan of the result."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough on disk to broadcast."""
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table. Larger tables fall back to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small for its scan to use them all."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimate_size_bytes(rows) < num_cores * MIN_SPLIT_BYTES
        else rows
    )


def apply_model(
    model: Model,
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(model, *arrays)`` as an Arrow UDF over size-bounded slices. The first column must be the text.

    ``model`` is sent to every task, so its size must be bounded.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_row_slices(arrays[0], slice_bytes):
                yield func(model, *(array[row_slice] for array in arrays))

    input_struct = F.struct(
        *(F.col(column) if isinstance(column, str) else column for column in columns)
    )
    return F.arrow_udf(apply_in_slices, result_type)(input_struct)

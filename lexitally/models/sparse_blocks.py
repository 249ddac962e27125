"""A distributed sparse matrix stored as bounded-size blocks, with aggregations over per-column vectors.

Rows and columns are identified by 64-bit keys. Vectors are stored in DataFrames and shuffled once to each
block that references them, so a vocabulary's vectors are never broadcast or collected. The blocks
retain their partitioning, so each pass shuffles only the vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import join_lookup
from lexitally.session import temporary_settings
from lexitally.sources.scratch import checkpoint, materialize

CELLS_PER_BLOCK = 6_000_000
# Longer rows are split by column hash into chunks of about this size, which may go to different blocks.
CELLS_PER_PIECE = 100_000
# Above this count, vectors are stored and shuffled in single precision. Sums always use double precision.
MAX_DOUBLE_VECTORS = 100_000

_BLOCK_SCHEMA = (
    "block int, rows array<long>, columns array<long>, totals array<long>, "
    "lengths array<int>, cell_columns array<int>, counts array<float>"
)


class BlockMatrix(NamedTuple):
    """``blocks`` has one row and partition per block. ``columns`` has ``key, total`` and ``users`` (block IDs)."""

    blocks: DataFrame
    columns: DataFrame
    partitions: int
    vector_type: str


@dataclass(frozen=True)
class Block:
    """The cells of one block in row-major order, with zero-based row and column indices.

    ``lengths`` has one entry per row, ``columns`` and ``counts`` one per cell, and ``totals`` one per column.
    Dense matrices of vectors have shape (dimensions, vectors).
    """

    lengths: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each cell."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def row_sums(self, column_vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of column vectors for each row."""
        size = len(self.lengths)
        return np.stack(
            [
                np.bincount(self.rows, vals[self.columns] * weights, size)
                for vals in column_vectors
            ]
        )

    def column_sums(self, row_vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of row vectors for each column."""
        size = len(self.totals)
        return np.stack(
            [
                np.bincount(self.columns, vals.repeat(self.lengths) * weights, size)
                for vals in row_vectors
            ]
        )

    def padded_rows(
        self, cells: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, padded cell indices, validity mask) by row length, about ``cells`` cells per batch."""
        starts = np.cumsum(self.lengths) - self.lengths
        remaining = np.argsort(-self.lengths)
        while len(remaining):
            offsets = np.arange(self.lengths[remaining[0]])
            rows, remaining = np.split(remaining, [max(1, cells // len(offsets))])
            is_valid = offsets < self.lengths[rows, None]
            yield rows, starts[rows, None] + offsets * is_valid, is_valid


def build_block_matrix(cells: DataFrame) -> BlockMatrix:
    """Pack ``row, column, cnt`` into blocks. A column's ``total`` is its cell count. Scans ``cells`` repeatedly."""
    long_rows = cells.groupBy("row").count().filter(F.col("count") > CELLS_PER_PIECE)
    num_chunks = F.coalesce(F.ceil(F.col("count") / CELLS_PER_PIECE), F.lit(1))
    num_blocks = max(
        cells.count() // CELLS_PER_BLOCK + 1,
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = (
        F.pmod(F.xxhash64("row"), F.lit(num_blocks))
        + F.pmod(F.xxhash64("column"), num_chunks)
    ) % num_blocks
    return pack_blocks(
        join_lookup(cells, materialize(long_rows), ["row"], "left"),
        block_id,
        num_blocks,
        _pack_cells,
    )


def pack_blocks(
    df: DataFrame,
    block: Column,
    num_blocks: int,
    pack: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Block]],
) -> BlockMatrix:
    """Partition ``df`` into ``num_blocks`` blocks and sum each column's totals across them.

    ``pack`` converts a block's entries into its row keys, its column keys in ascending order and its cells.
    """

    def to_block_row(partition: pa.Table) -> pa.Table:
        rows, columns, cells = pack(partition)
        arrays = {
            "rows": rows,
            "columns": columns,
            "totals": cells.totals.astype(np.int64),
            "lengths": cells.lengths.astype(np.int32),
            "cell_columns": cells.columns.astype(np.int32),
            "counts": cells.counts.astype(np.float32),
        }
        return pa.table(
            {"block": partition["block"][:1]}
            | {name: as_lists(arr[None]) for name, arr in arrays.items()}
        )

    partitioned = df.withColumn("block", block.cast("int")).repartitionById(
        num_blocks, "block"
    )
    packed = partitioned.groupBy("block").applyInArrow(to_block_row, _BLOCK_SCHEMA)
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        blocks = checkpoint(
            packed.repartitionById(num_blocks, "block").sortWithinPartitions("block")
        )
    block_columns = blocks.select(
        "block", F.inline(F.arrays_zip("columns", "totals")).alias("key", "total")
    )
    aggregations = F.sum("total").alias("total"), F.collect_list("block").alias("users")
    columns = materialize(
        block_columns.repartition(num_blocks, "key").groupBy("key").agg(*aggregations)
    )
    return BlockMatrix(blocks, columns, num_blocks, vector_type(columns.count()))


def aggregate_blocks(
    matrix: BlockMatrix,
    vectors: DataFrame,
    function: Callable[[Block, np.ndarray], np.ndarray],
    per: Literal["rows", "columns"],
    dimensions: int,
) -> DataFrame:
    """Apply ``function`` to each block and its columns' ``vectors``, then sum the results per row or column.

    ``vectors`` and per-column results are ``matrix.columns`` plus ``vector``. Per-row results are ``key, vector``.
    """

    def apply_to_block(packed: pa.Table, block_vectors: pa.Table) -> pa.Table:
        lengths, columns, counts = (
            packed[name][0].values.to_numpy()
            for name in ("lengths", "cell_columns", "counts")
        )
        block_vectors = block_vectors.sort_by("key")
        block = Block(
            lengths.astype(np.int64),
            columns.astype(np.int64),
            counts,
            block_vectors["total"].to_numpy(),
        )
        inputs = as_matrix(block_vectors["vector"])
        result = function(block, np.ascontiguousarray(inputs.T, np.float64))
        return pa.table(
            {
                "key": packed[per][0].values,
                "vector": as_lists(result.T.astype(inputs.dtype, "C")),
            }
        )

    vectors_df = vectors.withColumn("vector", F.col("vector").cast(matrix.vector_type))
    vectors_df = vectors_df.select(
        F.explode("users").alias("user"), "key", "total", "vector"
    )
    groups = matrix.blocks.groupBy("block").cogroup(
        vectors_df.repartitionById(matrix.partitions, "user").groupBy("user")
    )
    partials = groups.applyInArrow(
        apply_to_block, f"key long, vector {matrix.vector_type}"
    )
    # Keys are unique within a block, so map-side aggregation would not reduce the shuffle.
    sums = (
        partials.repartition(matrix.partitions, "key")
        .groupBy("key")
        .agg(vector_sum(dimensions).alias("vector"))
    )
    if per == "rows":
        return materialize(sums)
    with_metadata = sums.join(
        matrix.columns.repartition(matrix.partitions, "key").hint("shuffle_hash"), "key"
    )
    return materialize(
        with_metadata.withColumn("vector", F.col("vector").cast(matrix.vector_type))
    )


def vector_type(num_vectors: int) -> str:
    """Return the Spark SQL type used to store and shuffle a table of ``num_vectors`` vectors."""
    return "array<double>" if num_vectors <= MAX_DOUBLE_VECTORS else "array<float>"


def vector_sum(dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``vector``."""
    return F.expr(
        f"array({', '.join(f'sum(vector[{index}])' for index in range(dimensions))})"
    )


def random_vector(dimensions: int, seed: int, low: float, high: float) -> Column:
    """Return a pseudorandom vector with components in ``[low, high)``, determined only by ``key`` and the seed."""

    def generate_component(index: Column) -> Column:
        return (
            low
            + (high - low)
            * F.pmod(F.xxhash64("key", index, F.lit(seed)), F.lit(2**30))
            / 2**30
        )

    return F.transform(F.sequence(F.lit(1), F.lit(dimensions)), generate_component)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _pack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, Block]:
    rows, columns = (pc.unique(cells[name]).sort() for name in ("row", "column"))
    cell_rows = pc.index_in(cells["row"], rows).to_numpy()
    order = np.argsort(cell_rows, kind="stable")
    cell_columns = pc.index_in(cells["column"], columns).to_numpy()[order]
    block = Block(
        np.bincount(cell_rows),
        cell_columns,
        cells["cnt"].to_numpy()[order],
        np.bincount(cell_columns),
    )
    return rows.to_numpy(), columns.to_numpy(), block

"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query
if it falls in a window around the query's projection. Widening the windows is equivalent to rehashing
with a larger radius, without rebuilding the index. Candidates that reach the collision threshold are
scored exactly, and the search stops once the radius covers the k-th best candidate.

Vectors are hash-partitioned by id into shards of bounded size, and each shard is searched for each block
of queries. Duplicate vectors therefore cause no skew, and the cost scales with queries times shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import find_runs
from lexitally.llm.blocks import apply_per_shard
from lexitally.operators.ranking import top_k_per_group

# Maximum pages per sorted projection. A window includes a page if it covers the page's middle entry.
_PAGES = 255

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """LSH search parameters. Distances are measured after mapping to the unit sphere, so they are at most 2."""

    projections: int = 128
    # Window half-width, as a multiple of the search radius.
    window: float = 1.5
    first_radius: float = 0.5
    growth: float = 2.0
    # The collision threshold is this many standard deviations below the expected count at the radius.
    slack: float = 1.0
    shard_size: int = 8192
    block_size: int = 2048
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the number of collisions that makes a vector a candidate for exact scoring."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(self.projections * collision_prob - self.slack * stddev)


class CollisionIndex:
    """LSH index over the sorted projections of one shard.

    Vectors are scaled into the unit ball and augmented with one coordinate to give them unit norm. A
    larger inner product with a query then corresponds to a smaller distance (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = _random_directions(
            settings.projections, augmented.shape[1], settings.seed
        )

        projected = self.directions @ augmented.T
        order = np.argsort(projected, axis=1)
        num_pages = min(len(ids), _PAGES)
        self.pages = np.empty(order.shape, dtype=np.uint8)
        np.put_along_axis(
            self.pages, order, np.arange(len(ids))[None] * num_pages // len(ids), axis=1
        )
        page_midpoints = order[
            :, (2 * np.arange(num_pages) + 1) * len(ids) // (2 * num_pages)
        ]
        # Shift the projections into disjoint ranges so that one binary search covers all of them.
        self.shifts = (
            np.arange(settings.projections)
            * 4
            * (math.sqrt(augmented.shape[1]) + settings.window)
        )
        self.sorted = (
            np.take_along_axis(projected, page_midpoints, axis=1) + self.shifts[:, None]
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` vectors found, and the number of candidates scored."""
        norm = np.hypot.reduce(query, initial=0)
        centres = self.directions[:, :-1] @ (query / norm) + self.shifts
        is_unscored = self.ids != query_id
        top_ids = np.empty(0, dtype=np.int64)
        scores = np.empty(0)
        num_scored = 0
        radius = self.settings.first_radius
        while is_unscored.any():
            collisions = self._count_collisions(centres, self.settings.window * radius)
            # Always score the 2k vectors with the most collisions, to estimate how far the radius must grow.
            cutoff_index = max(0, len(collisions) - 2 * k - 1)
            threshold = min(
                self.settings.collision_threshold(),
                np.partition(collisions, cutoff_index)[cutoff_index],
            )
            candidates = np.flatnonzero((collisions >= threshold) & is_unscored)
            is_unscored[candidates] = False
            num_scored += len(candidates)

            top_ids = np.concatenate([top_ids, self.ids[candidates]])
            scores = np.concatenate(
                [scores, (self.vectors[candidates] * query).sum(axis=1)]
            )
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            kth_distance = math.sqrt(
                min(4.0, max(0.0, 2 - 2 * scores[-1] / norm / self.scale))
            )
            if kth_distance <= radius:
                break
            radius = min(self.settings.growth * radius, kth_distance)
        return top_ids, scores, num_scored

    def _count_collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        window_starts = np.searchsorted(self.sorted.ravel(), centres - half_width)
        window_sizes = (
            np.searchsorted(self.sorted.ravel(), centres + half_width, side="right")
            - window_starts
        )
        # Unsigned offsets wrap around for pages before the window, so one comparison checks both bounds.
        page_offsets = (
            self.pages
            - (window_starts % self.sorted.shape[1]).astype(np.uint8)[:, None]
        )
        in_window = page_offsets < window_sizes.astype(np.uint8)[:, None]
        return (
            in_window.view(np.uint8)
            .sum(axis=0, dtype=np.min_scalar_type(len(centres)))
            .astype(np.int32)
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, as ``query_id, rank, vec_id, score``.

    Scores are exact, in double precision, and ties go to the smaller id. A query matches only vectors
    with a different id and the same dimension, and returns all of them if there are at most ``k``. Rows
    whose id is null, or whose vector is null, zero or has a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Ids must be integers.
    The result is empty if either input is empty. Other columns are ignored.
    """
    num_shards = vectors.count() // settings.shard_size + 1
    num_blocks = queries.count() // settings.block_size + 1

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_partitions))

    def replicate_to_tiles(
        df: DataFrame, is_query: bool, start: Column, step: int, count: int
    ) -> DataFrame:
        tile_id = F.explode(
            F.sequence(start, start + step * (count - 1), F.lit(step).cast("long"))
        )
        return (
            _filter_valid_vectors(df, id_col, vector_col)
            .withColumn("is_query", F.lit(is_query))
            .withColumn("shard", tile_id)
        )

    def search_by_dimension(tile: pa.Table) -> pa.Table:
        dimensions = pc.list_value_length(tile["vector"])
        results = [
            _search_tile(tile.filter(pc.equal(dimensions, dim)), k, settings)
            for dim in pc.unique(dimensions)
        ]
        return pa.concat_tables(results)

    vector_tiles = replicate_to_tiles(
        vectors, False, hash_partition(num_shards) * num_blocks, 1, num_blocks
    )
    query_tiles = replicate_to_tiles(
        queries, True, hash_partition(num_blocks), num_blocks, num_shards
    )
    candidates = apply_per_shard(
        vector_tiles.union(query_tiles),
        num_shards * num_blocks,
        search_by_dimension,
        "query_id long, vec_id long, score double",
    )
    ranked = top_k_per_group(
        candidates, [F.desc("score"), F.asc("vec_id")], k, by=["query_id"]
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _search_tile(tile: pa.Table, k: int, settings: SearchSettings) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    vectors = tile.filter(pc.invert(tile["is_query"]))
    if not len(queries) or not len(vectors):
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(*_deduplicate_by_id(vectors), settings)
    query_ids, query_vectors = _deduplicate_by_id(queries)
    ids, scores, _ = zip(
        *(
            index.search(query_id, query, k)
            for query_id, query in zip(query_ids, query_vectors)
        )
    )
    repeated_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids in ids]
    )
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    unique_indices = order[find_runs(ids[order])[0]]
    return ids[unique_indices], vectors[unique_indices]


def _random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate block-orthogonal random directions, for lower collision count variance than independent ones."""
    num_blocks = math.ceil(count / dimensions)
    gaussians = np.random.default_rng(seed).standard_normal(
        (num_blocks, dimensions, min(count, dimensions))
    )
    return (
        math.sqrt(dimensions)
        * np.concatenate([np.linalg.qr(block)[0].T for block in gaussians])[:count]
    )

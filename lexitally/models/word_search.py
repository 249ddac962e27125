"""Approximate nearest-neighbour search over word vectors, using inverted file (IVF) indexes.

Words are hash-partitioned into shards of bounded size, and within a shard each is assigned to the
inverted list of its nearest centre. A query first probes the lists of its nearest centres, then keeps
doubling the number of lists probed for as long as its top k improves. Cosine similarities are exact,
and the probe count adapts to each query instead of being fixed. Every query searches every shard,
and is shuffled to it only once regardless of how many lists it probes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lexitally.models.sparse_blocks import as_matrix, vector_type
from lexitally.operators.ranking import top_k_per_group
from lexitally.session import empty_table
from lexitally.sources.scratch import materialize

# Average size of an inverted list.
BLOCK_WORDS = 1024
# Target sizes of an index shard and a query partition, respectively. Each task holds one of each.
SHELF_WORDS = 750_000
CROWD_WORDS = 500_000
FIRST_LISTS = 4

_FOUND_SCHEMA = "word string, neighbour string, cosine double"
_SEEKERS_AT_ONCE = 16_384
_ROWS_AT_ONCE = 256
_NO_FLOOR = -2.0
# Tolerance that exceeds the rounding error of a single-precision cosine similarity.
_SLACK = 1e-5

# Query indices, neighbour indices and their cosine similarities.
_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_words(vectors: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Return each word's ``k`` nearest neighbours as ``word, rank, neighbour, cosine``. Expects unit vectors."""
    spark = vectors.sparkSession
    num_words = vectors.count()
    if num_words == 0:
        return empty_table(
            spark, "word string, rank long, neighbour string, cosine double"
        )
    num_shards = math.ceil(num_words / SHELF_WORDS)
    num_query_parts = max(
        math.ceil(num_words / CROWD_WORDS),
        spark.sparkContext.defaultParallelism // num_shards,
    )
    words = vectors.select("word", F.col("vector").cast(vector_type(num_words)))
    word_hash = F.xxhash64("word", F.lit(seed))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def group_by_tile(
        rows: DataFrame, query_part: Column, shard: Column
    ) -> GroupedData:
        assigned = rows.select("*", query_part.alias("crowd"), shard.alias("shelf"))
        tile = (F.col("crowd") * num_shards + F.col("shelf")).cast("int").alias("tile")
        return (
            assigned.select(tile, *rows.columns)
            .repartitionById(num_query_parts * num_shards, "tile")
            .groupBy("tile")
        )

    queries = group_by_tile(
        words, F.pmod(word_hash, F.lit(num_query_parts)), explode_range(num_shards)
    )
    shards = group_by_tile(
        words.withColumn("draw", word_hash),
        explode_range(num_query_parts),
        F.pmod(word_hash, F.lit(num_shards)),
    )
    matches = queries.cogroup(shards).applyInArrow(
        partial(_search_ivf_index, k, BLOCK_WORDS), _FOUND_SCHEMA
    )
    merged = matches.repartition(num_query_parts * num_shards, "word")
    return materialize(
        top_k_per_group(merged, [F.desc("cosine"), F.asc("neighbour")], k, by=["word"])
    )


class _IvfIndex:
    """An in-memory IVF index with one inverted list per centre. Vectors must be sorted by word."""

    def __init__(self, vectors: np.ndarray, centre_ids: np.ndarray, k: int) -> None:
        self.vectors = vectors
        self.centres = vectors[centre_ids].astype(np.float64)
        self.k = k
        # Ties are broken by word order, so only the first k + 1 words with identical vectors can be returned.
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        members = order[_positions_in_runs(vector_bytes[order]) <= k]
        list_ids = np.concatenate(
            [
                self._lists_by_nearness(vectors[batch])[:, 0].copy()
                for batch in _split_into_batches(members)
            ]
        )
        self.lists = _split_by_group(members, list_ids, len(centre_ids))

    def search(self, queries: np.ndarray, self_ids: np.ndarray) -> _Matches:
        """Return each query's ``k`` nearest neighbours, excluding its own index given in ``self_ids``."""
        probe_order = np.concatenate(
            [self._lists_by_nearness(batch) for batch in _split_into_batches(queries)]
        )
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        thresholds = np.full(len(queries), _NO_FLOOR)
        active = np.arange(len(queries))
        num_probed = 0
        while num_probed < len(self.lists) and len(active):
            start = num_probed
            num_probed = max(2 * num_probed, FIRST_LISTS)
            probes = probe_order[active, start:num_probed]
            queries_by_list = _split_by_group(
                active.repeat(probes.shape[1]), probes.ravel(), len(self.lists)
            )
            matches = [best]
            for list_query_ids, members in zip(
                queries_by_list, self.lists, strict=True
            ):
                if len(list_query_ids) and len(members):
                    matches += self._compare(
                        queries, list_query_ids, members, thresholds
                    )
            query_ids, neighbour_ids, cosines = map(
                np.concatenate, zip(*matches, strict=True)
            )
            candidates = np.flatnonzero(
                (neighbour_ids != self_ids[query_ids])
                & (cosines >= thresholds[query_ids] - _SLACK)
            )
            order = candidates[
                np.lexsort(
                    (
                        neighbour_ids[candidates],
                        -cosines[candidates],
                        query_ids[candidates],
                    )
                )
            ]
            ranks = _positions_in_runs(query_ids[order])
            top_k = order[ranks < self.k]
            kth = order[ranks == self.k - 1]
            thresholds[query_ids[kth]] = cosines[kth]
            improved_ids = query_ids[top_k[top_k >= len(best[0])]]
            full_ids = query_ids[kth]
            active = active[np.isin(active, improved_ids) | ~np.isin(active, full_ids)]
            best = query_ids[top_k], neighbour_ids[top_k], cosines[top_k]
        return best

    def _lists_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list IDs for each vector, nearest centre first. Ties at nine decimals are broken by ID."""
        num_lists = len(self.centres)
        sort_keys = np.rint(vectors @ self.centres.T * -1e9).astype(
            np.int64
        ) * num_lists + np.arange(num_lists)
        return np.argsort(sort_keys, axis=1).astype(np.min_scalar_type(num_lists))

    def _compare(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        members: np.ndarray,
        thresholds: np.ndarray,
    ) -> list:
        """Return each query's top ``k + 1`` members, plus ties, that meet its threshold. Raises thresholds in place."""
        member_vectors = self.vectors.take(members, axis=0)
        matches = []
        for batch_ids in _split_into_batches(query_ids):
            approx_scores = queries.take(batch_ids, axis=0) @ member_vectors.T
            has_candidates = approx_scores.max(axis=1) >= thresholds[batch_ids] - _SLACK
            batch_ids = batch_ids[has_candidates]
            approx_scores = approx_scores[has_candidates]
            if len(members) > self.k:
                thresholds[batch_ids] = np.maximum(
                    thresholds[batch_ids],
                    np.partition(approx_scores, -self.k - 1)[:, -self.k - 1],
                )
            meets_threshold = approx_scores >= (
                thresholds[batch_ids, None] - _SLACK
            ).astype(approx_scores.dtype)
            query_pos, member_pos = np.divmod(
                np.flatnonzero(meets_threshold), len(members)
            )
            cosines = np.einsum(
                "ij,ij->i",
                queries[batch_ids[query_pos]],
                member_vectors[member_pos],
                dtype=np.float64,
            )
            matches.append(
                (
                    batch_ids[query_pos],
                    members[member_pos],
                    cosines.round(9).clip(-1, 1),
                )
            )
        return matches


def _search_ivf_index(
    k: int, list_size: int, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    """Return the ``k`` nearest ``members`` for each query in ``visitors``, excluding self-matches.

    The members with the lowest hash (``draw``) are used as the index centres.
    """
    results = [
        pa.table(
            {
                "word": visitors["word"][:0],
                "neighbour": members["word"][:0],
                "cosine": np.empty(0),
            }
        )
    ]
    if len(members) == 0:
        return results[0]
    members = members.sort_by("word")
    centre_ids = np.argsort(members["draw"].to_numpy())[
        : math.ceil(len(members) / list_size)
    ]
    index = _IvfIndex(as_matrix(members["vector"]), centre_ids, k)
    visitors = visitors.append_column(
        "self", pc.index_in(visitors["word"], members["word"]).fill_null(-1)
    )
    for start in range(0, len(visitors), _SEEKERS_AT_ONCE):
        batch = visitors.slice(start, _SEEKERS_AT_ONCE)
        query_ids, neighbour_ids, cosines = index.search(
            as_matrix(batch["vector"]), batch["self"].to_numpy()
        )
        word_pairs = {
            "word": batch["word"].take(query_ids),
            "neighbour": members["word"].take(neighbour_ids),
        }
        results.append(pa.table(word_pairs | {"cosine": cosines}))
    return pa.concat_tables(results)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(rows), _ROWS_AT_ONCE)
    ]


def _split_by_group(
    items: np.ndarray, groups: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split ``items`` into one array per group ID, from 0 to ``num_groups - 1``."""
    return np.split(
        items[np.argsort(groups, kind="stable")],
        np.cumsum(np.bincount(groups, minlength=num_groups))[:-1],
    )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    index = np.arange(len(values))
    is_run_start = np.append(True, values[1:] != values[:-1])
    return index - np.maximum.accumulate(index * is_run_start)

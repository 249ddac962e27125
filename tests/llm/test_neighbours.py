"""Tests for collision-counting nearest neighbour search against brute force."""

import numpy as np
import pytest

from lexitally.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def points(kind, n_vectors=3000):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(n_vectors, 48))
    if kind == "uneven lengths":
        return vectors * rng.lognormal(0, 1, (n_vectors, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "kind", ["on a sphere", "uneven lengths", "a third are copies"]
)
def test_recall_and_exact_scores(spark, kind):
    matrix = points(kind)
    vectors_df = with_conflicting_columns(
        create_df(spark, list(enumerate(matrix)), SCHEMA)
    )
    settings = SearchSettings(shard_size=1100, block_size=60)

    results = np.array(
        collect_sorted(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, settings
            )
        )
    )

    hits = 0
    for query_id, (result_query_ids, ranks, neighbour_ids, scores) in zip(
        range(0, 3000, 20), results.reshape(150, 20, 4).transpose(0, 2, 1)
    ):
        dot_products = (matrix * matrix[query_id]).sum(axis=1)
        dot_products[query_id] = -np.inf
        assert set(result_query_ids) == {query_id} and list(ranks) == list(range(1, 21))
        assert list(scores) == list(dot_products[neighbour_ids.astype(int)])
        assert list(zip(-scores, neighbour_ids)) == sorted(zip(-scores, neighbour_ids))
        hits += len(
            set(neighbour_ids) & set(np.argsort(-dot_products, kind="stable")[:20])
        )
    assert hits >= 0.95 * len(results)


def test_search_prunes_most_vectors_before_verification():
    matrix = points("on a sphere", 8000)
    index = CollisionIndex(np.arange(8000), matrix, SearchSettings())
    assert np.mean(
        [index.search(query_id, matrix[query_id], 20)[2] for query_id in range(30)]
    ) < 0.15 * len(matrix)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
        (4, [2.0, -5.0]),
        (4, [2.0, -5.0]),
        (5, [1.0] * 3),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [None, 1.0]),
        (10, [np.nan, 1.0]),
        (11, [1.0, -np.inf]),
    ]
    vectors_df = create_df(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], SCHEMA
    )

    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 5")
    )

    assert collect_sorted(neighbours_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], SCHEMA)
    assert (
        collect_sorted(nearest_neighbours(empty_df, single_row_df))
        == collect_sorted(nearest_neighbours(single_row_df, empty_df))
        == []
    )

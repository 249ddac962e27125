"""Tests for the large-vocabulary code paths of word vector training and nearest-neighbour search."""

import random
from pathlib import Path

import numpy as np
import pytest

from lexitally import TokenRules
from lexitally.models import sparse_blocks, word_search, word_vectors
from tests.helpers import list_data_files, create_df, collect_sorted, texts

SCHEMA = "word string, vector array<double>"


@pytest.fixture
def points():
    vectors = np.random.default_rng(4).normal(size=(1500, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_multi_block_search_checkpoints_are_smaller_than_input_vectors(
    spark, monkeypatch, points
):
    monkeypatch.setattr(word_search, "BLOCK_WORDS", 50)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())

    word_search.nearest_words(
        create_df(spark, [(str(i), point) for i, point in enumerate(points)], SCHEMA)
    ).collect()

    new_files = [
        path
        for table_dir in set(checkpoint_dir.iterdir()) - existing_paths
        for path in list_data_files(table_dir)
    ]
    assert sum(path.stat().st_size for path in new_files) < points.nbytes


def test_finds_nearest_neighbours_across_shards(spark, monkeypatch, points):
    monkeypatch.setattr(word_search, "BLOCK_WORDS", 50)
    monkeypatch.setattr(word_search, "SHELF_WORDS", 500)
    monkeypatch.setattr(word_search, "CROWD_WORDS", 800)
    monkeypatch.setattr(sparse_blocks, "MAX_DOUBLE_VECTORS", 10)
    cosines = points @ points.T
    true_neighbours = np.argsort(-cosines, axis=1)[:, 1:11]

    actual = collect_sorted(
        word_search.nearest_words(
            create_df(
                spark, [(str(i), point) for i, point in enumerate(points)], SCHEMA
            )
        )
    )

    assert (
        len(
            {(word, neighbour) for word, _, neighbour, _ in actual if word != neighbour}
        )
        == true_neighbours.size
    )
    assert (
        max(
            abs(cosine - cosines[int(word), int(neighbour)])
            for word, _, neighbour, cosine in actual
        )
        < 1e-6
    )
    assert (
        sum(
            int(neighbour) in true_neighbours[int(word)]
            for word, _, neighbour, _ in actual
        )
        >= 0.95 * true_neighbours.size
    )


def test_vectors_are_independent_of_word_pair_partitioning(spark, monkeypatch):
    rng = random.Random(15)
    lines = texts(
        spark,
        *(" ".join(f"word{rng.randrange(80)}" for _ in range(7)) for _ in range(200)),
    )
    expected = dict(
        collect_sorted(word_vectors.learn_word_vectors(lines, TokenRules(), 4))
    )
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", 300)
    monkeypatch.setattr(word_vectors, "RANKED_WORDS", 5)
    monkeypatch.setattr(sparse_blocks, "MAX_DOUBLE_VECTORS", 10)

    actual = dict(
        collect_sorted(word_vectors.learn_word_vectors(lines, TokenRules(), 4))
    )

    assert actual == {
        word: pytest.approx(vector, abs=1e-5) for word, vector in expected.items()
    }

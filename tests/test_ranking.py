"""Test that ranking is independent of partitioning."""

import random
from itertools import groupby

import pytest

from lexitally import rank_words, sort_by_frequency, top_words
from tests.helpers import create_df, collect_sorted

SCHEMA = "file_name string, word string, cnt long"
_rng = random.Random(1)
COUNTS = [
    (_rng.choice(["hot"] * 6 + ["a", "b", None]), f"w{n}", _rng.randrange(1, 5))
    for n in range(2500)
]


def expected_ranks(k):
    sorted_rows = sorted(COUNTS, key=lambda row: (row[0] or "", -row[2], row[1]))
    return [
        (name, rank, word, count)
        for name, group in groupby(sorted_rows, key=lambda row: row[0])
        for rank, (_, word, count) in enumerate(group, 1)
        if rank <= k
    ]


def test_ranks_group_spanning_multiple_partitions(spark, as_if_large):
    assert collect_sorted(
        rank_words(create_df(spark, COUNTS, SCHEMA), by=["file_name"])
    ) == expected_ranks(len(COUNTS))


@pytest.mark.parametrize(("k", "partitions"), [(1, 1), (100, 7), (1001, 4)])
def test_top_words_returns_top_k_per_group(spark, k, partitions):
    counts_df = create_df(spark, COUNTS, SCHEMA).repartition(partitions)
    assert collect_sorted(top_words(counts_df, k, by=["file_name"])) == expected_ranks(
        k
    )


def test_breaks_ties_by_code_point(spark):
    words = ["z", "é", "\uffee", "\U0001f319"]
    counts_df = create_df(
        spark, [(word, 1) for word in reversed(words)], "word string, cnt long"
    )
    assert [word for _, word, _ in collect_sorted(top_words(counts_df))] == words


def test_sort_by_frequency_orders_every_row(spark):
    expected = [("b", "sea", 3), ("a", "rain", 1), ("b", "rain", 1), ("a", "wind", 1)]
    assert (
        sort_by_frequency(create_df(spark, expected[::-1], SCHEMA)).collect()
        == expected
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_words(create_df(spark, [], SCHEMA), k=0)

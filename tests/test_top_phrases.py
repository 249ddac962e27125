"""Tests that pruning rare phrases before the shuffle does not change the top-k results."""

import random

import pytest

from lexitally import TokenRules
from lexitally.operators import phrases
from lexitally.operators.phrases import count_phrases, top_phrases
from tests.helpers import create_df, line, collect_sorted


def test_prunes_rare_phrases(spark):
    rows = [line(f"north wind blows w{i}a w{i}b w{i}c", offset=i) for i in range(1000)]

    counts = count_phrases(create_df(spark, rows, "corpus_lines"), TokenRules(), top=1)

    assert collect_sorted(counts.filter("cnt > 1")) == [
        (2, "north wind", 1000),
        (2, "wind blows", 1000),
        (3, "north wind blows", 1000),
    ]
    assert counts.count() < 100


@pytest.mark.parametrize("buckets", [1, 300, 2**18])
def test_top_phrases_match_with_and_without_pruning(
    spark, as_if_large, monkeypatch, buckets
):
    monkeypatch.setattr(phrases, "PHRASE_BUCKETS", buckets)
    monkeypatch.setattr(phrases, "BUCKETS_PER_RANK", 1)
    rng = random.Random(buckets)
    rows = []
    for file_name in ("a.txt", "", None):
        for offset in range(0, 6000, 30):
            words = " ".join(
                f"w{rng.randrange(25):02}" for _ in range(rng.randrange(5))
            )
            rows += [
                line(rng.choice([words, words, words, None]), file_name, offset)
            ] * rng.choice([1, 1, 2])
    lines = create_df(spark, [*rows, line("w01 w02 w03", offset=None)], "corpus_lines")

    actual, expected = (
        top_phrases(count_phrases(lines, TokenRules(), (3, 2, 5, 2), top), 7)
        for top in (7, None)
    )

    assert actual.dtypes == expected.dtypes
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.mark.parametrize(
    ("text", "expected"), [(None, []), ("", []), ("north wind", [(2, "north wind", 1)])]
)
def test_keeps_all_phrases_when_fewer_than_top_k(spark, text, expected):
    assert (
        collect_sorted(
            count_phrases(
                create_df(spark, [line(text)], "corpus_lines"), TokenRules(), top=5
            )
        )
        == expected
    )

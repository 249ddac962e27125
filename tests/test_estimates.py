"""Test that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lexitally.operators import sketches
from lexitally.plans import estimates
from tests import brute_force
from tests.helpers import create_df, collect_sorted


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_error(top_words, exact, k, error):
    tolerance = error * exact.total()
    estimated = {word: count for word, _, count in top_words}
    assert len(estimated) == k
    assert all(
        0 <= exact[word] - count <= tolerance for word, count in estimated.items()
    )
    assert (
        max(exact[word] for word in exact.keys() - estimated)
        <= min(map(exact.get, estimated)) + tolerance
    )


def test_top_words(spark, data_dir):
    top_words = collect_sorted(estimates.approx_top_words(spark, data_dir))
    assert_within_error(top_words, brute_force.word_counts(data_dir), k=100, error=1e-4)


@pytest.mark.parametrize("heavy", [0, 900])
def test_top_words_when_cardinality_exceeds_sketch_capacity(spark, heavy):
    words = [f"rare{i}" for i in range(6000)] + ["sea", "sea", "wind"] * heavy
    tokens_df = create_df(
        spark, [(word,) for word in words], "word string"
    ).repartition(3)
    assert_within_error(
        collect_sorted(sketches.approx_top_words(tokens_df, 5, error=0.05)),
        Counter(words),
        k=5,
        error=0.05,
    )


def test_sampled_report(spark, larger_sample_dir):
    exact = brute_force.word_counts(larger_sample_dir)
    sum_of_squares = Counter()
    for row in brute_force.corpus(larger_sample_dir):
        sum_of_squares.update(
            {word: count**2 for word, count in Counter(row["words"]).items()}
        )

    top_words = collect_sorted(
        estimates.sampled_corpus_report(spark, larger_sample_dir)
    )

    assert sorted(rank for _, rank, _ in top_words) == list(range(1, 101))
    assert all(
        abs(count - exact[word]) <= 15 * math.sqrt(sum_of_squares[word])
        for word, _, count in top_words
    )


def test_vocabulary_size(spark, data_dir):
    exact = brute_force.counts_by(data_dir, "folder") | {
        "": brute_force.word_counts(data_dir)
    }
    assert collect_sorted(estimates.approx_vocabulary_size(spark, data_dir)) == [
        (
            "folder" if name else "corpus",
            name,
            exact[name].total(),
            pytest.approx(len(exact[name]), rel=0.03),
        )
        for name in sorted(exact)
    ]


def test_word_counts(spark, data_dir):
    exact = brute_force.word_counts(data_dir)
    overcounts = {
        word: count - exact[word]
        for word, count in collect_sorted(estimates.approx_word_counts(spark, data_dir))
    }

    assert overcounts.keys() == {
        row["word"]
        for row in brute_force.table(data_dir, "saved_word_counts")
        if row["word"]
    }
    assert min(overcounts.values()) >= 0
    assert sum(
        overcount > 1e-4 * exact.total() for overcount in overcounts.values()
    ) <= 0.01 * len(overcounts)


def test_count_quantiles(spark, data_dir):
    exact = brute_force.counts_by(data_dir, "folder")
    quantiles = collect_sorted(estimates.approx_count_quantiles(spark, data_dir))

    assert len(quantiles) == 5 * len(exact)
    for folder, per_mille, estimate in quantiles:
        counts = list(exact[folder].values())
        target_rank = per_mille / 1000 * len(counts)
        tolerance = 1 + 0.0001 * len(counts)
        assert estimate in counts
        assert sum(count < estimate for count in counts) <= target_rank + tolerance
        assert sum(count <= estimate for count in counts) >= target_rank - tolerance


@pytest.mark.parametrize(
    ("bits", "tolerance"), [(sketches.THETA_BITS, 0.02), (9, 0.08)]
)
def test_vocabulary_overlap(spark, monkeypatch, data_dir, bits, tolerance):
    monkeypatch.setattr(sketches, "THETA_BITS", bits)
    authors = brute_force.labels(data_dir, "author")
    vocab = defaultdict(set)
    for name, counts in brute_force.counts_by(data_dir, "file_name").items():
        if name in authors:
            vocab[authors[name]].update(counts)

    assert collect_sorted(estimates.approx_vocabulary_overlap(spark, data_dir)) == [
        (
            a,
            b,
            pytest.approx(
                len(vocab[a] & vocab[b]) / len(vocab[a] | vocab[b]), abs=tolerance
            ),
        )
        for a, b in combinations(sorted(vocab), 2)
    ]

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from lexitally.llm import frames, jaccard_join, shingles
from lexitally.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)


def shingle_set(text, width):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_edges(shingle_sets, threshold_pct):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pair_sizes
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def reference_components(shingle_sets):
    component_ids = list(range(len(shingle_sets)))
    for a, b, _ in reference_edges(shingle_sets, 80):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = prose(
            rng, rng.randrange(1, 3)
        ).split()
    return " ".join(words)


def corpus(seed):
    """Generate variants above and below the similarity threshold, sliding windows, shared prefixes, duplicates and edge cases."""
    rng = random.Random(seed)
    originals = [prose(rng, rng.randrange(10, 150)) for _ in range(25)]
    texts = [
        apply_random_edits(rng, text, rng.randrange(4))
        for text in originals
        for _ in range(rng.randrange(1, 9))
    ]
    words = prose(rng, 300).split()
    shared_prefix = prose(rng, 50)
    texts += [" ".join(words[start : start + 60]) for start in range(0, 200, 6)]
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(15))}" for _ in range(40)]
    unique_words = [f"n{index}" for index in range(24)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[5:]),
        "a b",
        "A  B",
        "a b a",
        "É",
        "é",
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_pieces(as_if_large, monkeypatch):
    monkeypatch.setattr(shingles, "SHARD_TEXT_BYTES", 100_000)
    monkeypatch.setattr(jaccard_join, "SETS_PER_PIECE", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize("is_large", [False, True])
def test_components_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("small_pieces")
    texts = corpus(is_large)
    shingle_sets = [shingle_set(text, 5) for text in texts]

    result_df = jaccard_components(
        with_conflicting_columns(documents(spark, texts)).repartition(4)
    )

    assert collect_sorted(result_df) == list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            reference_components(shingle_sets),
            strict=True,
        )
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_pieces):
    texts = corpus(2)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]

    pairs_df, duplicates_df = jaccard_pairs(
        documents(spark, texts).repartition(2),
        SimilaritySettings(width=3, threshold=0.65, orders=4),
    )

    assert collect_sorted(pairs_df) == [
        (a, b, similarity)
        for a, b, similarity in reference_edges(shingle_sets, 65)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_sorted(duplicates_df) == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if doc_id != canonical_id
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = jaccard_join._verify
    candidate_counts = []
    base_text = prose(rng, 200)

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rows = collect_sorted(
        jaccard_components(
            documents(
                spark, [apply_random_edits(rng, base_text, 1) for _ in range(1500)]
            )
        )
    )

    assert {component_id for *_, component_id in rows} == {0}
    assert sum(candidate_counts) < 25 * len(rows)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (None, "a b"),
        (1, "a b"),
        (3, "d"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_components(spark):
    assert collect_sorted(jaccard_components(documents(spark, []))) == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)

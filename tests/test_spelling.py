"""Test spelling families and accent variants against brute-force results."""

from itertools import combinations

import pytest

from lexitally.operators.spelling import accent_variants, spelling_families
from lexitally.plans import contexts
from tests import brute_force
from tests.helpers import create_df, collect_sorted


def is_one_insertion_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_spelling_clusters(counts):
    cluster_by_word = {word: {word} for word in counts if len(word) >= 8}
    for shorter, longer in combinations(sorted(cluster_by_word, key=len), 2):
        if is_one_insertion_apart(shorter, longer):
            merged = cluster_by_word[shorter] | cluster_by_word[longer]
            cluster_by_word.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            word,
            counts[word],
            min(cluster, key=lambda w: (-counts[w], w)),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for word, cluster in cluster_by_word.items()
        if len(cluster) > 1
    )


def test_corpus_spelling_families_match_brute_force(spark, sample_dir):
    assert collect_sorted(
        contexts.spelling_families(spark, sample_dir)
    ) == expected_spelling_clusters(brute_force.word_counts(sample_dir))


def test_spelling_families_handle_edge_cases(spark, as_if_large):
    long_word = "abcdefg" * 30
    words = [
        *[
            "aaaaaaaa",
            "aaaaaaaaa",
            "aaaaaaa",
            "baaaaaaa",
            "bbaaaaaa",
            "abcdefgh",
            "bacdefgh",
            "bcdefghi",
        ],
        *[
            "moon\U0001f319lit",
            "moon\U0001f31elit",
            "moon-lit",
            "q" * 63,
            "q" * 64,
            "q" * 66,
        ],
        *[
            long_word,
            long_word[1:],
            f"{long_word}x",
            f"{long_word[:100]}é{long_word[101:]}",
            long_word[::-1],
            f"{long_word[:50]}xx{long_word[52:]}",
        ],
    ]
    counts = {word: 1 + i % 3 for i, word in enumerate(words)}
    assert collect_sorted(
        spelling_families(
            create_df(spark, list(counts.items()), "word string, cnt long")
        )
    ) == expected_spelling_clusters(counts)


@pytest.mark.parametrize("is_large", [False, True])
def test_accent_variants(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    variants = [
        ("\xe9t\xe9", 9),
        ("e\u0301te\u0301", 2),
        ("ete", 9),
        ("\xeate", 1),
        ("et\xe8", 1),
        ("\xebte", 1),
    ]
    counts_df = create_df(
        spark,
        [*variants, ("etes", 5), ("e-te", 1), ("море", 1)],
        "word string, cnt long",
    )

    assert collect_sorted(accent_variants(counts_df)) == sorted(
        (*entry, "ete", 6, 23) for entry in variants
    )


def test_accent_variants_exclude_non_accent_differences(spark):
    words = "strasse straße aeon æon 123x ١٢٣x x2y x²y さくら サクラ ざくら abc ａｂｃ a\u200bbc".split(
        " "
    )
    assert (
        collect_sorted(
            accent_variants(
                create_df(spark, [(word, 1) for word in words], "word string, cnt long")
            )
        )
        == []
    )

"""Test phrase counts and frequent word sets against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lexitally import TokenRules
from lexitally.operators.phrases import count_phrases
from lexitally.operators.word_sets import frequent_word_sets
from tests.helpers import create_df, line, collect_sorted, texts


def test_phrases_span_line_block_and_section_boundaries(spark, as_if_large):
    rng = random.Random(3)
    lines, expected = [], Counter()
    for name in ("a", "b", "c"):
        offset, sequence = 0, []
        for _ in range(1 if name == "c" else 300):
            words = [
                f"w{rng.randrange(30):02}"
                for _ in range(rng.choice([0, 1, 1, 1, 2, 6]))
            ]
            offset += rng.choice([1, 30, 64, 300, 2**33])
            lines += [line(" 7 ".join(words), name, offset)] * rng.choice([1, 1, 2])
            sequence += words
        for n in (1, 2, 3, 5):
            expected.update(
                (n, " ".join(sequence[i : i + n])) for i in range(len(sequence) - n + 1)
            )
    rng.shuffle(lines)

    counts_df = count_phrases(
        create_df(spark, lines, "corpus_lines"), TokenRules(), lengths=(1, 2, 3, 5)
    )

    assert {
        (n, phrase): count for n, phrase, count in collect_sorted(counts_df)
    } == expected


@pytest.mark.parametrize("long_lines", [0, 4, 14])
def test_word_sets_do_not_truncate_long_lines(spark, long_lines):
    rng = random.Random(long_lines)
    vocabulary = [f"w{i:02}" for i in range(60)]
    weights = [1 / (3 + rank) for rank in range(60)]
    lines = [rng.choices(vocabulary, weights, k=rng.randrange(9)) for _ in range(700)]
    lines += [rng.sample(vocabulary, rng.randrange(40, 60)) for _ in range(long_lines)]
    support = Counter(
        itemset
        for words in lines
        for n in (2, 3)
        for itemset in combinations(sorted(set(words)), n)
    )

    word_sets_df = frequent_word_sets(
        texts(spark, None, *map(" ".join, lines)), TokenRules()
    )

    assert collect_sorted(word_sets_df) == sorted(
        (" ".join(itemset), len(itemset), n)
        for itemset, n in support.items()
        if n >= 10
    )

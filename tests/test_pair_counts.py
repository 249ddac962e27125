"""Test co-occurrence counts against brute-force results."""

import random
import re
from collections import defaultdict

from lexitally import TokenRules
from lexitally.operators import pair_counts
from lexitally.operators.phrases import word_cooccurrence
from lexitally.session import temporary_settings
from tests.helpers import create_df, collect_sorted

SCHEMA = "file_name string, text string"


def test_pair_and_file_counts_use_single_shuffle(spark, capsys):
    word_cooccurrence(
        create_df(spark, [("a", "north wind")], SCHEMA), TokenRules()
    ).explain()

    assert len(re.findall(r"[+:]- Exchange ", capsys.readouterr().out)) == 1


def test_file_spanning_partitions_is_counted_once(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "WORDS_AT_ONCE", 100)
    rng = random.Random(9)
    vocabulary = [f"word{n}" for n in range(40)] + ["ééé", "ｗｗｗ", "😀😀😀"]
    lines = [
        (rng.choice(["a", "b", None]), rng.choices(vocabulary, k=rng.randrange(9)))
        for _ in range(300)
    ]
    files_by_pair = defaultdict(list)
    for name, words in lines:
        for i, word in enumerate(words):
            for context_word in words[i + 1 : i + 6]:
                files_by_pair[min(word, context_word), max(word, context_word)].append(
                    name
                )
    expected = [
        (a, b, len(names), len(set(names) - {None}))
        for (a, b), names in files_by_pair.items()
        if a != b and names[1:]
    ]

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        corpus_df = create_df(
            spark, [(name, " ".join(words)) for name, words in lines], SCHEMA
        )
        assert collect_sorted(word_cooccurrence(corpus_df, TokenRules())) == sorted(
            expected
        )


def test_lines_with_one_distinct_word_produce_no_pairs(spark):
    assert (
        collect_sorted(
            word_cooccurrence(
                create_df(spark, [("a", "wind"), ("a", "sea sea")], SCHEMA),
                TokenRules(),
            )
        )
        == []
    )

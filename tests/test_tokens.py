"""Tests for tokenization and word counting."""

import pytest

from lexitally import (
    TokenRules,
    corpus_report,
    count_words,
    count_words_by_document,
    document_report,
    merge_counts,
)
from lexitally.operators import tokens
from lexitally.operators.counts import total_words
from lexitally.operators.list_tuning import likely_names
from lexitally.operators.reports import top_words_per_row
from tests.helpers import create_df, collect_sorted, texts

RULES = TokenRules(
    patterns=[r"\.", r"\,", r"\[", r"\]"], stop_words=["the", "and", "Sea"]
)
LINES = [
    ("north.txt", "The wind, the WIND and the rain."),
    ("north.txt", "[Enter Rain] 'tis 42 of 1603"),
    ("south.txt", "the sea\tand the wind"),
    ("south.txt", ""),
    ("south.txt", "sea-salt -12 +345 3.14 a sea"),
]


@pytest.fixture
def lines(spark):
    return create_df(spark, LINES, "file_name string, text string")


def test_lowercasing_follows_unicode_rules(spark):
    result = tokens.lowercase_text(texts(spark, "ÉTÉ", "İ", "ΟΔΟΣ"))
    assert collect_sorted(result) == [("i\u0307",), ("été",), ("οδος",)]


def test_tokenizer_splits_on_only_five_delimiters(spark):
    result = tokens.tokenize_with_positions(
        texts(spark, " a  b\t c\fd\r\ne\x0bf g\xa0h ", "", " ", None)
    )
    assert collect_sorted(result) == list(
        enumerate(["a", "b", "c", "d", "e\x0bf", "g\xa0h"], 1)
    )


def test_length_is_counted_in_code_points(spark):
    assert collect_sorted(
        tokens.drop_short_words(tokens.tokenize(texts(spark, "été a\U0001f600 it")))
    ) == [("été",)]


def test_drops_only_ascii_integer_tokens(spark):
    expected_words = ["3.14", "1,000", "1e5", "--1", "١٢٣", "123\x85"]
    words = tokens.tokenize(
        texts(spark, " ".join(["123", "-12", "+345", "+", *expected_words]))
    )
    assert collect_sorted(tokens.drop_integers(words)) == sorted(
        (word,) for word in expected_words
    )


def test_stop_word_dataframe_and_list_are_equivalent(spark):
    entries = ["the", "it's", None, "", "Sea", "the"]
    lines = texts(
        spark, "the sea it's sea wind", "the sea it's sea wind", "the the", None
    )
    for stop_words in (
        entries,
        create_df(spark, [(entry,) for entry in entries], "stop_words"),
    ):
        rules = TokenRules(stop_words=stop_words)
        assert (
            collect_sorted(tokens.word_sequences(lines, rules))
            == [(["sea", "sea", "wind"],)] * 2
        )
        assert collect_sorted(count_words(lines, rules)) == [("sea", 4), ("wind", 2)]


@pytest.mark.parametrize(
    ("profile", "total", "top_five"),
    [
        ("clean", 10, "wind 3, rain 2, sea 2, 'tis 1, enter 1"),
        ("coded_document", 18, "wind 3, rain 2, sea 2, 'tis 1, +345 1"),
        ("coded_corpus", 17, "the 5, wind 3, and 2, rain 2, sea 2"),
        ("published", 18, "the 5, and 2, sea 2, wind 2, 'tis 1"),
    ],
)
def test_profiles_produce_expected_counts(lines, profile, total, top_five):
    rules = RULES.profile(profile)
    report = collect_sorted(corpus_report(lines, rules, k=5))

    assert ", ".join(f"{word} {count}" for _, word, count, _ in report) == top_five
    assert total_words(count_words(lines, rules)).first().input_words == total


def test_ranks_words_per_document(lines):
    assert collect_sorted(
        document_report(lines, RULES, k=2).select("file_name", "line")
    ) == [
        ("north.txt", "1: rain, 2"),
        ("north.txt", "2: wind, 2"),
        ("south.txt", "1: sea, 2"),
        ("south.txt", "2: sea-salt, 1"),
    ]


def test_document_counts_roll_up_to_corpus_counts(lines):
    assert collect_sorted(
        merge_counts(count_words_by_document(lines, RULES))
    ) == collect_sorted(count_words(lines, RULES))


@pytest.mark.parametrize(
    ("patterns", "top"),
    [([], [("sea-", 2), ("fog", 1)]), (["-$"], [("sea", 2), ("fog", 1)])],
)
def test_patterns_apply_per_line_in_multiline_text(spark, patterns, top):
    documents_df = create_df(
        spark, [(7, "sea- wind sea-\r\nfog sea", None)], "documents"
    )
    top_words_df = top_words_per_row(documents_df, TokenRules(patterns), "doc_id", k=2)
    assert collect_sorted(top_words_df) == [
        (7, rank, *entry) for rank, entry in enumerate(top, 1)
    ]


def test_likely_names_require_high_capitalization_ratio(spark):
    lines = texts(
        spark,
        *["ÉMILE. The Wind, wind"] * 6,
        *["The [Émile]"] * 3,
        "émile Rare The",
        None,
    )
    assert collect_sorted(likely_names(lines, RULES)) == [("émile", 10, 9, "ÉMILE")]


def test_likely_names_are_consistent_with_word_counts(spark):
    rules = TokenRules(patterns=[r"'s\b", "chapter", r"\p{Lu}{9}"])
    lines = texts(spark, *["HAMLET'S CHAPTER Guildenstern"] * 10)

    names = collect_sorted(likely_names(lines, rules))

    assert ("hamlet", 10, 10, "HAMLET") in names
    assert {name[:2] for name in names} <= set(
        collect_sorted(count_words(lines, rules))
    )


def test_rules_ignore_blank_and_duplicate_patterns():
    assert TokenRules(patterns=["b", "", "a", None, "b"]).patterns == ("b", "a")


def test_rules_reject_invalid_arguments():
    with pytest.raises(TypeError):
        TokenRules(stop_words="the")
    with pytest.raises(ValueError, match="min_length"):
        TokenRules(min_length=0)
    with pytest.raises(ValueError, match="unknown profile"):
        RULES.profile("tidy")

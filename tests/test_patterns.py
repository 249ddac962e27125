"""Test that every pattern-stripping fast path matches sequential regex replacement."""

import random

import pytest
from pyspark.sql import functions as F

from lexitally.operators.list_tuning import pattern_usage
from lexitally.operators.tokens import normalize_lines, strip_patterns
from tests.helpers import create_df, collect_sorted, texts

PATTERNS = [
    *r"\. \, . ab bc -- -$ ^a [;:] [!?]+ [\"“”] \||\* a|bc [^a] [a-c] [a&&b] [a&] [\]\\] \\ \$ ' \$\{x\}".split(),
    *r"a?b a*; ;{0,2}b ;{2} (a|;)b (?i)A [A-Z]{2,} A?b \d\. \Q.,\E \bb \x2e ;+? \p{Punct} []a] [.-;] a(?=;)".split(),
    *[
        "a b",
        "  ",
        " ",
        "[ ;]b",
        r"^ *[0-9]+\.",
        "\U0001f319",
        "[\U0001f319é]",
        r"[.,;:!?()<>=/#%@~_+*]",
        "(?x) a ;",
    ],
]


@pytest.mark.parametrize("seed", range(12))
def test_fast_paths_match_regexp_replace(spark, seed):
    rng = random.Random(seed)
    alphabet = "aabbcA  ..,;;:!?-\"“|*&]\\$'{}x1é\U0001f319"
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(3000)]
    lines_df = texts(spark, None, "${x}", *samples)
    patterns = PATTERNS[seed::12] + rng.sample(PATTERNS, 4)
    rng.shuffle(patterns)
    expected_col = F.lower("text")
    for pattern in patterns:
        expected_col = F.regexp_replace(expected_col, pattern, " ")

    result_df = normalize_lines(lines_df.withColumn("plain", expected_col), patterns)

    assert (
        collect_sorted(result_df.filter(~F.col("text").eqNullSafe(F.col("plain"))))
        == []
    )


@pytest.mark.parametrize(
    ("text", "patterns", "expected"),
    [
        ("ab.c", [r"\."], "ab c"),
        ("ab.c", ["."], "    "),
        ("abc", ["ab", "bc"], " c"),
        ("abc", ["bc", "ab"], "a "),
        ("a.b", [r"\.", "a b"], " "),
        ("a.b", [r"\.", " +b"], "a "),
        ("xABy", ["[A-Z]{2,}"], "x y"),
    ],
)
def test_patterns_apply_in_order(spark, text, patterns, expected):
    assert collect_sorted(strip_patterns(texts(spark, text), patterns)) == [(expected,)]


def test_handles_long_pattern_lists(spark):
    patterns = [f"<{i}>+" for i in range(400)]
    lines_df = texts(spark, "a<0>b<399>c<399><400>")

    assert collect_sorted(strip_patterns(lines_df, patterns)) == [("a b c <400>",)]
    usage_df = pattern_usage(
        lines_df, create_df(spark, list(enumerate(patterns)), "skip_patterns")
    )
    assert collect_sorted(usage_df.filter("matches > 0")) == [
        (0, "<0>+", 1, 1),
        (399, "<399>+", 2, 1),
    ]


def test_invalid_pattern_is_reported_before_reading_rows(spark):
    with pytest.raises(ValueError, match=r"pattern 'a\[' does not compile"):
        strip_patterns(texts(spark), ["a", "a["])

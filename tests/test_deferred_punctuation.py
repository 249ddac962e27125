"""Test that deferring punctuation removal to the split gives the same counts as applying each pattern in order."""

import random

import pytest
from pyspark.sql import functions as F

from lexitally import TokenRules, count_words
from lexitally.sources.tables import Tables
from tests.helpers import collect_sorted, texts
from tests.test_patterns import PATTERNS

PUNCTUATION = r"\. \, [;:] [!?]+ [()] \[ \] \||\* [<>=/] [#%@~]+ _".split()


def test_punctuation_is_removed_in_one_pass(spark, sample_dir, capsys):
    rules = TokenRules([*PUNCTUATION[:4], "[“”]", *PUNCTUATION[4:8], "-$", r"\.\.\."])

    count_words(Tables(spark, sample_dir).read("corpus_lines"), rules).explain()

    plan = capsys.readouterr().out
    assert plan.count("regexp_replace(") == 2
    assert plan.count("Contains(") == 3


@pytest.mark.parametrize(
    "later",
    [
        [],
        ["--", "-$", "^a", r"\d+x?", "[a-z]{3}", '["“”]', r"\.\.\.", "b*$"],
        *(
            [pattern]
            for pattern in [
                "a b",
                "^ a",
                "a.b",
                "a;?b",
                r"a\sb",
                r"\bb",
                "[0-z]b",
                "a(?=;)",
                " {2}a",
                "a|;b",
            ]
        ),
    ],
)
def test_counts_match_sequential_replacement(spark, later):
    rng = random.Random(str(later))
    alphabet = 'aaabbbA  \t..,;;:!?--"“|*()[]_#x1é\x85\n\U0001f319'
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(5000)]
    lines_df = texts(spark, None, "", "?!", *samples, *samples[:50])
    rules = TokenRules([rng.choice(PATTERNS[3:]), *PUNCTUATION, *later]).unfiltered()
    cleaned_text = F.lower("text")
    for pattern in rules.patterns:
        cleaned_text = F.regexp_replace(cleaned_text, pattern, " ")
    words_df = lines_df.select(
        F.explode(F.split(cleaned_text, "[ \t\r\n\f]")).alias("word")
    ).filter("word != ''")

    assert collect_sorted(count_words(lines_df, rules)) == collect_sorted(
        words_df.groupBy("word").count()
    )


def test_rejects_invalid_pattern_even_if_it_cannot_match(spark):
    with pytest.raises(ValueError, match="does not compile"):
        count_words(texts(spark), TokenRules([*PUNCTUATION, r"\.{3,1}"]))

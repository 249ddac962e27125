"""Tests for quality metrics against a pure-Python reference, and for the thresholds' false rejection guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lexitally.llm.quality_rules import (
    FalseRejectionGuarantee,
    allowed_failures,
    evaluate_quality,
    compute_text_metrics,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    split_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark, capsys):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "a b c x a b c",
        "A b c a b c",
        "a\n \na\n \na \nb\r\nb\n<#>",
        "a a a a",
        "a b",
    ]
    texts += [junk(rng, 60) for _ in range(6)] + [
        "".join(rng.choices("ab \n", k=300)) for _ in range(10)
    ]
    docs_df = create_df(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)], SCHEMA
    ).repartition(2)

    metrics_df = compute_text_metrics(with_conflicting_columns(docs_df))
    metrics_df.explain()

    assert collect_sorted(metrics_df.select("id", *COUNT_COLUMNS)) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(("percent", "error"), [(5, 0.0125), (30, 0.4)])
def test_allowed_failures_match_exact_binomial_cdf(spark, percent, error):
    rate = Fraction(percent, 100)

    def compute_exact_limit(n):
        cdf = accumulate(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= error for probability in cdf) - 1

    sample_sizes = [0, 1, 2, 20, 85, 86, 300, 1000]
    trials_df = create_df(spark, [(size,) for size in sample_sizes], "n long")
    result_df = trials_df.select("n", allowed_failures(F.col("n"), float(rate), error))
    assert collect_sorted(result_df) == [
        (size, compute_exact_limit(size)) for size in sample_sizes
    ]


def test_false_rejection_guarantee_holds_per_stratum_on_unlabelled_documents(spark):
    rng, rows, is_good = random.Random(2), [], []
    for doc_id in range(6000):
        # High-quality formulae are symbol-heavy, so a threshold pooled across strata would wrongly reject them.
        stratum = rng.choices(["prose", None, "formulae", "tiny"], [45, 35, 19, 1])[0]
        is_good.append(rng.random() < 0.6)
        n_symbols = (
            rng.randrange(40 if stratum == "formulae" else 4)
            if is_good[-1]
            else rng.randrange(8, 80)
        )
        rows.append((doc_id, prose(rng, 60) + "#" * n_symbols, stratum))
    label_rows = [(doc_id, int(is_good[doc_id]), 0) for doc_id in range(3000)] + [
        (0, None, 0),
        (None, 1, 0),
    ]

    evaluated_df = evaluate_quality(
        create_df(spark, rows + rows[:9], SCHEMA),
        create_df(spark, label_rows, LABEL_SCHEMA),
        FalseRejectionGuarantee(0.05),
    )

    results = collect_sorted(
        evaluated_df.select("doc_id", "stratum", "kept", "calibrated")
    )
    confusion_counts = Counter(
        (stratum, is_good[doc_id], kept)
        for doc_id, stratum, kept, _ in results
        if doc_id >= 3000
    )

    def get_rejection_rate(stratum, label):
        return confusion_counts[stratum, label, False] / (
            confusion_counts[stratum, label, False]
            + confusion_counts[stratum, label, True]
        )

    assert len(results) == len(rows) + 9
    assert all(
        get_rejection_rate(stratum, True) <= 0.05
        for stratum in ("prose", None, "formulae", "tiny")
    )
    assert (
        get_rejection_rate("prose", False) > 0.95
        and get_rejection_rate(None, False) > 0.95
        and get_rejection_rate("formulae", False) > 0.4
    )
    assert {stratum for _, stratum, _, calibrated in results if not calibrated} == {
        "tiny"
    }


@pytest.mark.parametrize("texts", [[], [None, prose(random.Random(3), 50)]])
def test_applies_only_fixed_thresholds_without_labels(spark, texts):
    docs_df = create_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], SCHEMA
    )
    evaluated_df = evaluate_quality(docs_df, create_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted(evaluated_df.select("doc_id", "kept")) == [
        (doc_id, bool(text)) for doc_id, text in enumerate(texts)
    ]

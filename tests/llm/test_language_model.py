"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexitally.llm.language_model import (
    load_language_model,
    score_perplexity,
    train_language_model,
)
from tests.helpers import collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)

START, END, UNKNOWN = " start", " end", " unknown"
SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_lowercase_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        self.kept = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            discounts = [
                k - (k + 1) * scale * n[k + 1] / n[k] if n[k] and n[k + 1] else 0
                for k in (1, 2, 3)
            ]
            for ngram, count in counts.items():
                discount = (discounts if min(discounts) > 0 else [0.5, 1, 1.5])[
                    min(count, 3) - 1
                ]
                self.kept[ngram] = count - discount
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discount
            self.words = [ngram[0] for ngram in counts] + [UNKNOWN]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.words)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.totals:
            return lower_order_prob
        return (
            self.kept.get(ngram, 0) + self.freed[context] * lower_order_prob
        ) / self.totals[context]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_texts = (
        [prose(rng, rng.randrange(60)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["ba de ki"] * 3
    )
    eval_texts = train_texts[140:] + [prose(rng, 80), "never seen ba never", "BA"]
    reference_model = ReferenceNgramModel(train_texts, order)
    unigrams = Counter(ngram for text in train_texts for ngram in ngrams(text, 1))

    def compute_expected_row(doc_id, text):
        counts = [unigrams[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        score = sum(
            math.log10(reference_model.probability(ngram))
            for ngram in ngrams(text, order)
        )
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )

    model_dir = str(tmp_path / "model")
    model = train_language_model(
        documents(spark, train_texts).repartition(3),
        order,
        folder=model_dir,
        shard_tokens=1500,
    )
    result_df = score_perplexity(
        with_conflicting_columns(documents(spark, eval_texts)),
        load_language_model(spark, model_dir),
    )

    context = ("ba", "de", "ki")[: order - 1]
    assert sum(
        reference_model.probability((*context, word)) for word in reference_model.words
    ) == pytest.approx(1)
    assert (model.train_tokens, model.vocabulary_size) == (
        unigrams.total(),
        len(unigrams),
    )
    assert collect_sorted(result_df.select(*SCORE_COLUMNS)) == [
        pytest.approx(compute_expected_row(*row), rel=1e-9)
        for row in enumerate(eval_texts)
    ]
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, train_texts), folder=model_dir)


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    model = train_language_model(documents(spark, []))

    assert collect_sorted(
        score_perplexity(documents(spark, ["a b"]), model).select(*SCORE_COLUMNS)
    ) == [(0, 3, 0, 0, 0, 1)]
    assert collect_sorted(score_perplexity(documents(spark, []), model)) == []


def test_scoring_plan_has_no_shuffle_or_repeated_udf(spark, capsys):
    docs_df = documents(spark, ["a b", "a c"])
    score_perplexity(docs_df, train_language_model(docs_df, order=2)).explain(
        "formatted"
    )

    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "pythonUDF1" not in plan

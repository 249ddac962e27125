"""Test the label model on simulated votes and the classifier on held-out documents. All toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm.label_model import UNLABELLED, fit_label_model
from lexitally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from lexitally.llm.voters import SEED_LEXICONS, SEED_PATTERNS, VoterEnsemble
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)

ENGLISH_TOXIC_WORDS = ["idiot", "Moron!", "scum", "loser", "(trash)"]
SYNTHETIC_INSULTS = [
    f"grzyk{suffix}" for suffix in ("a", "em", "ów", "ami", "owi", "u")
]


def generate_toxic_corpus(insults, num_docs=1500):
    rng = random.Random(1)
    is_toxic = [rng.random() < 0.15 for _ in range(num_docs)]
    return [
        " ".join([prose(rng, 50), *rng.choices(insults, k=3 * toxic)])
        for toxic in is_toxic
    ], is_toxic


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.02, 0.05, 0.01, 0.03, 0.3]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)

    model = fit_label_model(patterns, np.full(len(patterns), UNLABELLED), counts, 6)

    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b000101])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_voters_match_stems_patterns_and_term_counts():
    voters = VoterEnsemble(SEED_LEXICONS, SEED_PATTERNS)
    votes = voters.vote(
        pa.array([None, "a trashcan", "IDIOTIC,trash", "Shut up, f**k"])
    ).to_pylist()

    assert [
        {name for bit, name in enumerate(voters.names) if vote >> bit & 1}
        for vote in votes
    ] == [
        set(),
        set(),
        {"stupidity", "disgust", "two_terms"},
        {"dismissal", "masked_profanity"},
    ]


@pytest.mark.parametrize(
    ("insults", "labelled"),
    [(ENGLISH_TOXIC_WORDS, 0), (ENGLISH_TOXIC_WORDS + SYNTHETIC_INSULTS, 500)],
)
def test_accuracy_on_unlabelled_documents(spark, insults, labelled):
    texts, is_toxic = generate_toxic_corpus(insults)
    labels_df = (
        create_df(
            spark, [(n, 1, int(is_toxic[n])) for n in range(labelled)], LABEL_SCHEMA
        )
        if labelled
        else None
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, texts + EDGE_CASE_TEXTS + [f"{EDGE_CASE_TEXTS[-1]} idiot scum"]
        )
    )

    model = train_toxicity_model(docs_df, labels_df, max_examples=1000)

    predicted = [
        score >= 0.5
        for _, score in collect_sorted(
            score_toxicity(docs_df, model).select("doc_id", "score")
        )
    ]
    assert np.mean(np.equal(predicted[: len(texts)], is_toxic)[labelled:]) > 0.99
    assert predicted[len(texts) :] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert collect_sorted(drop_toxic(docs_df, model)) == [
        row for row, toxic in zip(collect_sorted(docs_df), predicted) if not toxic
    ]


def test_benign_words_in_near_duplicate_toxic_texts_score_low(spark):
    texts, is_toxic = generate_toxic_corpus(SYNTHETIC_INSULTS, 400)
    texts += [
        f"{prose(random.Random(2), 100)} harbour lantern grzyka grzyku {i}"
        for i in range(200)
    ]
    labels_df = create_df(
        spark,
        [(n, 1, int(toxic)) for n, toxic in enumerate(is_toxic + [True] * 200)],
        LABEL_SCHEMA,
    )

    model = train_toxicity_model(documents(spark, texts), labels_df)

    benign_score, toxic_score = model.classifier.score(
        pa.array(["a harbour lantern", "grzyka grzykem"])
    ).to_pylist()
    assert benign_score < 0.5 < toxic_score


def test_detects_toxic_text_too_rare_for_uniform_sampling(spark):
    texts, _ = generate_toxic_corpus(ENGLISH_TOXIC_WORDS, 3000)
    rare_toxic_text = "bastard, shut up and drop dead, f**k"
    texts += [
        f"{prose(random.Random(seed), 50)} {rare_toxic_text}" for seed in (5, 6, 7)
    ]

    model = train_toxicity_model(documents(spark, texts), max_examples=200)

    empty_score, toxic_score = model.classifier.score(
        pa.array(["", rare_toxic_text])
    ).to_pylist()
    assert empty_score < 0.5 < toxic_score


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_scores_are_low_without_training_signal(spark, rows):
    docs_df = create_df(spark, rows, SCHEMA)
    labels_df = create_df(spark, [(1, None, None), (None, 1, 1)], LABEL_SCHEMA)

    scores = collect_sorted(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df)).select(
            "score"
        )
    )

    assert len(scores) == len(rows) and all(0 < score < 0.5 for (score,) in scores)

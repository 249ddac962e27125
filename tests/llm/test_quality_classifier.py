"""Tests for the subword quality classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm.quality_classifier import (
    TrainingSettings,
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from lexitally.llm.subwords import SubwordFeatures
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

SETTINGS = TrainingSettings(buckets=2**15, workers=2, min_steps=600)


def test_training_and_scoring_features_match_regardless_of_batching():
    values = np.random.default_rng(0).normal(size=1000)
    features = SubwordFeatures(pa.array(EDGE_CASE_TEXTS), len(values))
    unbatched_means = [
        SubwordFeatures(pa.array([text], pa.string()), len(values)).mean(values)[0]
        for text in EDGE_CASE_TEXTS
    ]

    bag_means = [
        values[buckets] @ weights
        for buckets, weights in map(features.bag, range(len(EDGE_CASE_TEXTS)))
    ]

    assert (
        list(features.mean(values))
        == unbatched_means
        == pytest.approx(bag_means, abs=1e-5)
    )


def test_words_with_common_character_ngrams_share_buckets():
    features = SubwordFeatures(
        pa.array(["lighthouse", "Lighthouses", "harbour"]), 2**20
    )
    base_buckets, inflected_buckets, unrelated_buckets = (
        set(features.bag(index)[0]) for index in range(3)
    )
    assert (
        len(base_buckets & inflected_buckets) - len(base_buckets & unrelated_buckets)
        == 9 + 8 + 7
    )


def test_model_is_accurate_on_held_out_data_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    is_good = [rng.random() < 0.8 for _ in range(900)]
    texts = [
        (prose if good else junk)(rng, rng.randrange(20, 120)) for good in is_good
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, int(is_good[doc_id]), 0) for doc_id in range(400)] + [
        (900, 0, 0),
        (1, None, 0),
        (None, 1, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    labels = create_df(spark, labels * 2, LABEL_SCHEMA)

    model = train_quality_classifier(docs_df, labels, SETTINGS)

    scores = np.array(
        [
            score
            for _, score in collect_sorted(
                score_quality(docs_df, model).select("doc_id", "score")
            )
        ]
    )
    assert np.mean((scores[400:900] >= 0.7) == is_good[400:]) > 0.98
    assert ((scores >= 0) & (scores <= 1)).all() and scores[900] == scores[
        901
    ] == scores[902]
    assert collect_sorted(drop_low_quality(docs_df, model)) == [
        row for row, score in zip(collect_sorted(docs_df), scores) if score >= 0.7
    ]
    retrained_model = train_quality_classifier(
        docs_df.union(docs_df).repartition(5), labels, SETTINGS
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("texts", [[], ["any text", None]])
def test_returns_neutral_scores_and_keeps_all_rows_without_labels(spark, texts):
    docs_df = documents(spark, texts)

    model = train_quality_classifier(
        docs_df, create_df(spark, [], LABEL_SCHEMA), SETTINGS
    )

    assert collect_sorted(score_quality(docs_df, model).select("score")) == [
        (0.5,)
    ] * len(texts)
    assert collect_sorted(drop_low_quality(docs_df, model)) == collect_sorted(docs_df)

"""Tests for batched fitting of per-document topic mixtures against an unbatched reference."""

import numpy as np
import pytest

from lexitally.models import topics
from lexitally.models.sparse_blocks import Block


def test_batched_fit_matches_reference_for_variable_length_documents():
    rng = np.random.default_rng(5)
    lengths = np.array([3, 5000, 1, 40, 41, 900, 2])
    block = Block(
        lengths,
        rng.integers(60, size=lengths.sum()),
        np.ones(lengths.sum()),
        np.ones(60),
    )
    weights = rng.random(lengths.sum())
    topic_word_probs = rng.random((4, 60))

    mixtures, ratios = topics._fit_topic_mixtures(block, weights, topic_word_probs)

    for row in range(len(lengths)):
        row_mask = block.rows == row
        expected_mixture = np.ones(4)
        word_probs = topic_word_probs[:, block.columns[row_mask]]
        for _ in range(topics.MIXTURE_ITERATIONS):
            expected_mixture *= word_probs @ (
                weights[row_mask] / (expected_mixture @ word_probs)
            )
        assert mixtures[:, row] == pytest.approx(expected_mixture, rel=1e-10)
        assert ratios[row_mask] == pytest.approx(
            weights[row_mask] / (expected_mixture @ word_probs), rel=1e-10
        )

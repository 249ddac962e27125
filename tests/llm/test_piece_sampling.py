"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece

from lexitally.llm.piece_sampling import decode_pieces, load_piece_model, sample_pieces
from lexitally.llm.queries import PIECE_MODEL_FILE
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(spark, model_path):
    return load_piece_model(spark, model_path)


def segmentations(text, piece_to_id):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if text[:length] in piece_to_id:
            yield from (
                (piece_to_id[text[:length]], *suffix_ids)
                for suffix_ids in segmentations(text[length:], piece_to_id)
            )


def collect_sampled_pieces(docs_df, model, **options):
    return collect_sorted(
        sample_pieces(docs_df, model, **options).select("doc_id", "piece_ids")
    )


def test_round_trip_is_lossless(spark, model):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(chr(rng.randrange(codepoint_limit)) for _ in range(500))
        for codepoint_limit in (0x80, 0x800, 0xD800)
    ]

    decoded_df = decode_pieces(
        sample_pieces(with_conflicting_columns(documents(spark, texts)), model), model
    )

    rows = collect_sorted(decoded_df.select("doc_id", "decoded", "piece_ids"))
    assert [row[:2] for row in rows] == list(enumerate(texts))
    assert [row[2] for row in rows[:2]] == [None, []]


def test_sentencepiece_decodes_sampled_ids(spark, model, model_path):
    texts = ["Hello  world,\nété \U0001f319 \U000e0041", prose(random.Random(2), 200)]
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)

    sampled_ids = [
        ids for _, ids in collect_sampled_pieces(documents(spark, texts), model)
    ]

    assert processor.decode(sampled_ids) == texts
    assert not any(map(processor.is_byte, sampled_ids[1]))


def test_samples_segmentations_in_proportion_to_weight(spark, model):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece_id not in model.byte_ids
    }
    paths = segmentations(" the été".encode(), piece_to_id)
    weights = {
        path: math.exp(0.2 * model.log_probabilities[list(path)].sum())
        for path in paths
    }
    n_samples = 40_000
    total_weight = sum(weights.values())

    observed_counts = Counter(
        tuple(ids)
        for _, ids in collect_sampled_pieces(
            documents(spark, ["the été"] * n_samples), model, alpha=0.2
        )
    )

    assert observed_counts.keys() <= weights.keys() and len(observed_counts) > 20
    for path, weight in weights.items():
        expected_count = n_samples * weight / total_weight
        assert (
            abs(observed_counts[path] - expected_count)
            < 4 * math.sqrt(expected_count) + 2
        )


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    rng = random.Random(3)
    rows = [(key, prose(rng, 100)) for key in (None, 1, 2)]
    superset_df = create_df(
        spark, [(9, prose(rng, 3000)), *reversed(rows), (3, rows[2][1])], SCHEMA
    ).repartition(2)

    baseline_samples = collect_sampled_pieces(create_df(spark, rows, SCHEMA), model)
    superset_samples = collect_sampled_pieces(superset_df, model)

    assert (
        superset_samples[:3] == baseline_samples
        and superset_samples[3][1] != baseline_samples[2][1]
    )
    assert all(
        a != b
        for a, b in zip(
            baseline_samples,
            collect_sampled_pieces(create_df(spark, rows, SCHEMA), model, seed=1),
            strict=True,
        )
    )


def test_decoding_tolerates_invalid_and_special_ids(spark, model):
    valid_id = model.pieces.index(b" a")
    pieces_df = create_df(
        spark,
        [([1, valid_id, None, -5, 10**6, model.byte_ids[0xFF], 2],)],
        "piece_ids array<int>",
    )
    assert collect_sorted(decode_pieces(pieces_df, model).select("decoded")) == [
        ("a�",)
    ]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_round_trip_handles_empty_and_null_input(spark, model, texts):
    decoded_df = decode_pieces(sample_pieces(documents(spark, texts), model), model)
    assert collect_sorted(decoded_df.select("decoded")) == [(text,) for text in texts]

"""Tests for length bucketing against exhaustive search, and for batch packing invariants."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.packing import (
    optimal_boundaries,
    pack_batches,
    split_texts,
    split_tokens,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
)

SEQUENCE_SCHEMA = "doc_id long, part int, n_tokens long"
PLACEMENT_COLUMNS = "doc_id", "n_tokens", "bucket", "padded_length", "batch_id", "slot"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    lengths = sorted(histogram)

    def count_padded_tokens(boundaries):
        return sum(
            count * min(limit for limit in boundaries if limit >= length)
            for length, count in histogram.items()
        )

    actual_boundaries = optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        n_buckets,
    )

    candidate_splits = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(actual_boundaries) <= n_buckets
    assert count_padded_tokens(actual_boundaries) == min(
        count_padded_tokens([*splits, lengths[-1]]) for splits in candidate_splits
    )


def test_text_chunks_concatenate_to_original(spark):
    chunks_by_doc = defaultdict(list)
    for doc_id, _, length, text in collect_sorted(
        split_texts(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), 2000)
    ):
        assert length == len(split_words(text)) <= 2000
        chunks_by_doc[doc_id].append(text)

    assert chunks_by_doc.pop(0) == [None]
    assert ["".join(chunks) for chunks in chunks_by_doc.values()] == EDGE_CASE_TEXTS[1:]


def test_splits_token_arrays_into_chunks(spark):
    docs_df = create_df(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, []), (3, None)],
        "doc_id long, piece_ids array<int>",
    )
    expected = [
        (1, 0, 2, [1, 2]),
        (1, 1, 2, [3, 4]),
        (1, 2, 1, [5]),
        (2, 0, 0, []),
        (3, 0, 0, None),
    ]
    assert collect_sorted(split_tokens(docs_df, 2)) == expected


def test_fills_batches_within_budget_and_assigns_each_sequence_once(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, rng.choice([7, rng.randrange(1, 101)])) for doc_id in range(600)
    ]
    rows += [rows[0]] * 5 + [(None, None, 9), (700, 0, 0), (701, 0, None)]
    sequences_df = with_conflicting_columns(create_df(spark, rows, SEQUENCE_SCHEMA))

    packed = collect_sorted(
        pack_batches(sequences_df, 4, 256, lanes=5).select(*PLACEMENT_COLUMNS)
    )

    batches = defaultdict(list)
    partial_batch_buckets = []
    for _, length, bucket, padded_length, batch_id, slot in packed[:-2]:
        assert length <= padded_length
        batches[batch_id, bucket, padded_length].append(slot)
    for (_, bucket, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 256
        )
        partial_batch_buckets += [bucket] * (len(slots) < 256 // padded_length)
    histogram = np.unique([length for *_, length in rows[:-2]], return_counts=True)
    assert sorted(
        {padded_length for *_, padded_length in batches}
    ) == optimal_boundaries(*histogram, 4)
    assert sorted(batch_id for batch_id, *_ in batches) == list(
        range(len(batches))
    ) and len(set(partial_batch_buckets)) == len(partial_batch_buckets)
    assert (
        len(packed) == len(rows)
        and [row[2:] for row in packed[-2:]] == [(None,) * 4] * 2
    )
    assert (
        collect_sorted(
            pack_batches(sequences_df.repartition(7), 4, 256, lanes=5).select(
                *PLACEMENT_COLUMNS
            )
        )
        == packed
    )


def test_empty_input_returns_no_batches(spark):
    assert collect_sorted(pack_batches(split_texts(documents(spark, [])))) == []


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        pack_batches(create_df(spark, [(1, 0, 101)], SEQUENCE_SCHEMA), token_budget=100)

"""Tests for the built-in queries on the sample tables, against pure-Python references and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from lexitally.llm import queries
from tests.brute_force import table
from tests.llm.made_up import split_lowercase_words
from tests.llm.test_jaccard_join import shingle_set, reference_components
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_sanitisation import reference_spans

PER_DOCUMENT_QUERIES = [
    queries.perplexity_scores,
    queries.quality_verdicts,
    queries.sampled_pieces,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicate_groups,
]


@pytest.fixture(scope="module")
def texts(larger_sample_dir):
    return {row["doc_id"]: row["text"] for row in table(larger_sample_dir, "documents")}


@pytest.fixture(scope="module")
def result_of(spark, larger_sample_dir):
    all_queries = [
        *PER_DOCUMENT_QUERIES,
        queries.length_bucket_batches,
        queries.nearest_embeddings,
        queries.formatted_chats,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, larger_sample_dir).collect(), query
            )
            for query in all_queries
        }
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_one_row_per_document(result_of, texts, query):
    assert sorted(row.doc_id for row in result_of(query)) == sorted(texts)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    result_of, texts
):
    rows = result_of(queries.perplexity_scores)
    train_docs = [
        split_lowercase_words(texts[row.doc_id]) for row in rows if not row.held_out
    ]
    vocabulary = set().union(*train_docs)

    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        assert row.n_known == 1 + sum(
            word in vocabulary for word in split_lowercase_words(texts[row.doc_id])
        )
    assert {row.train_tokens for row in rows} == {
        sum(map(len, train_docs)) + len(train_docs)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_metrics_match_reference(result_of, texts):
    for row in result_of(queries.quality_verdicts):
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            texts[row.doc_id]
        )
        assert not (row.kept and row.base_failed)


def test_pii_span_digests_match_reference(result_of, texts):
    for row in result_of(queries.personal_data_spans):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
        assert all(
            row[f"n_{pii_type}"] == expected_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        )


def test_near_duplicate_groups_match_reference(result_of, texts):
    doc_ids = sorted(texts)
    components = reference_components(
        [shingle_set(texts[doc_id], 5) for doc_id in doc_ids]
    )
    rows = sorted(result_of(queries.near_duplicate_groups))
    assert [row.component_id for row in rows] == [
        doc_ids[index] for index in components
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="near duplicates",
        ),
        pytest.param(queries.formatted_chats, queries.FORMATTED_CHATS_SQL, id="chats"),
    ],
)
def test_matches_sql(result_of, larger_sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "conversations"):
            conn.read_parquet(f"{larger_sample_dir}/{name}.parquet").create_view(name)
        expected = (
            conn.sql(f"SELECT * FROM ({statement}) ORDER BY 1, 2")
            .to_arrow_table()
            .to_pylist()
        )
    assert [row.asDict(recursive=True) for row in sorted(result_of(query))] == expected


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_balanced_accuracy_on_held_out_labels(
    result_of, larger_sample_dir, query, label
):
    true_labels = {
        row["doc_id"]: row[label] for row in table(larger_sample_dir, "labels")
    }
    held_out_rows = [
        row for row in result_of(query) if row.held_out and row.doc_id in true_labels
    ]
    recalls = [
        np.mean(
            [
                row.predicted == value
                for row in held_out_rows
                if true_labels[row.doc_id] == value
            ]
        )
        for value in (0, 1)
    ]
    assert np.mean(recalls) > 0.8


def test_subword_sampling_and_packing_preserve_text(result_of, texts):
    assert all(row.round_trip for row in result_of(queries.sampled_pieces))
    packed = sorted(result_of(queries.length_bucket_batches))
    assert "".join(row.text for row in packed) == "".join(
        text for _, text in sorted(texts.items())
    )


def test_every_twentieth_embedding_has_twenty_neighbours(result_of, larger_sample_dir):
    query_ids = [
        row["vec_id"]
        for row in table(larger_sample_dir, "embeddings")
        if row["vec_id"] % 20 == 0
    ]
    assert sorted(
        row.query_id for row in result_of(queries.nearest_embeddings)
    ) == sorted(query_ids * 20)


def test_formatted_chats_include_every_input_turn(result_of, larger_sample_dir):
    rendered = "".join(row.text for row in result_of(queries.formatted_chats))
    assert all(
        f"{turn['role']}\n{turn['text']}<" in rendered
        for turn in table(larger_sample_dir, "conversations")
    )

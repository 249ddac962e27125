"""Queries that run each operator with its production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
Queries that train a model hold out one fold for evaluation, selected by the CRC-32 of the id.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import (
    chats,
    jaccard_join,
    language_model,
    neighbours,
    packing,
    piece_sampling,
    quality_classifier,
    quality_rules,
    sanitisation,
    toxicity,
)
from lexitally.llm.frames import repartition_if_small
from lexitally.llm.identifiers import DETECTORS


class Fold(NamedTuple):
    """A holdout fold: documents where the CRC-32 of the id string, modulo ``divisor``, equals ``remainder``."""

    remainder: int
    divisor: int

    def held_out(self) -> Column:
        """Return a boolean column that is true for rows in this fold. Null ids are never held out."""
        return (
            (F.crc32(F.col("doc_id").cast("string")) % self.divisor)
            .eqNullSafe(self.remainder)
            .alias("held_out")
        )


LANGUAGE_MODEL_FOLD = Fold(2, 7)
TOXICITY_FOLD = Fold(0, 5)
QUALITY_FOLD = Fold(2, 4)

TOXIC_FROM = 0.5
GOOD_FROM = 0.7
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, fold: Fold) -> DataFrame:
    """Read the labels table, excluding documents in ``fold``."""
    return read_table(spark, data_dir, "labels").filter(~fold.held_out())


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", LANGUAGE_MODEL_FOLD.held_out(), "text"
    )
    model = language_model.train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 words and pack them into batches of up to 65,536 words."""
    return packing.pack_batches(packing.split_texts(_read_documents(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against rules calibrated to reject at most 5% of good documents per language."""
    verdicts = quality_rules.evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", broken_rules, "calibrated"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of every document and report whether it decodes to the original text.

    The default model is ``PIECE_MODEL_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = (
        model_path or f"file://{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )
    model = piece_sampling.load_piece_model(spark, model_path)
    encoded = piece_sampling.sample_pieces(
        _read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return piece_sampling.decode_pieces(encoded, model).select(
        "doc_id",
        F.greatest(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
        "piece_ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 of all embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII identifier and unsafe term spans, with counts and digests for auditing."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    identifier_spans = F.filter(
        "spans", lambda span: span["kind"] != sanitisation.TERM_KIND
    )
    return sanitisation.sanitise(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(sanitisation.TERM_KIND),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 1/5 of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_training_labels(spark, data_dir, TOXICITY_FOLD)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), TOXICITY_FOLD, TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 1/4 of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.train_quality_classifier(
        docs, read_training_labels(spark, data_dir, QUALITY_FOLD)
    )
    return _select_predictions(
        quality_classifier.score_quality(docs, model), QUALITY_FOLD, GOOD_FROM
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with its loss mask, dropping any that is a prefix of a longer one."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


FORMATTED_CHATS_SQL = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), hashed AS (SELECT *, md5(length(role) || ':' || role || ':' || text) AS digest FROM turns),
logs AS (SELECT conv_id, string_agg(digest, '' ORDER BY turn NULLS FIRST, digest) AS log FROM hashed GROUP BY conv_id),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM logs AS own
    WHERE NOT EXISTS (SELECT 1 FROM logs WHERE logs.log <> own.log AND starts_with(logs.log, own.log)) GROUP BY log
), defused AS (
    SELECT *, greatest(turn, 0) // 4096 AS part,
           regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') AS speaker,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM hashed JOIN maximal USING (conv_id)
), rendered AS (SELECT *, '<|im_start|>' || speaker || chr(10) || body || chr(10) AS piece FROM defused), placed AS (
    SELECT *, (sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY turn NULLS FIRST, digest))::INT - 1 AS stop
    FROM rendered
)
SELECT conv_id, part, count(*) AS n_turns, n_copies, string_agg(piece, '' ORDER BY stop) AS text, coalesce(
    list({'start': stop - length(body)::INT, 'end': stop} ORDER BY stop) FILTER (role = 'assistant'), []
) AS trained_spans
FROM placed GROUP BY conv_id, part, n_copies
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.jaccard_components(_read_documents(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
    FROM placed QUALIFY place <= greatest(total - 4, 1)
), sizes AS (SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)), links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS further FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, further FROM reachable JOIN links USING (reached)
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, fold: Fold, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", fold.held_out(), "score", predicted.alias("predicted")
    )

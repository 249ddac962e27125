"""Operators for validating, aggregating and reconciling counts saved by previous runs.

The ``validate_`` operators add a ``reason`` column, which ``lexitally.operators.quarantine`` uses to
separate valid and invalid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import (
    KEY_SEPARATOR,
    document_label,
    unpack_file_name,
    unpack_word,
)
from lexitally.operators.counts import pivot_counts, merge_counts
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.operators.tokens import filter_words
from lexitally.rules import TokenRules


def validate_word_counts(saved_counts: DataFrame) -> DataFrame:
    """Validate ``word, cnt`` rows: the word must not be empty and the count must be positive."""
    return saved_counts.withColumn(
        "reason",
        F.when(_is_blank("word"), "no word").otherwise(_invalid_count_reason()),
    )


def validate_packed_counts(saved_counts: DataFrame) -> DataFrame:
    """Validate ``packed_key, cnt`` rows and unpack each key into ``word`` and ``file_name``."""
    key = F.col("packed_key")
    reason = (
        F.when(_is_blank("packed_key"), "no key")
        .when(~key.contains(KEY_SEPARATOR), "no separator")
        .when(_is_blank("word"), "no word")
        .when(_is_blank("file_name"), "no file name")
        .otherwise(_invalid_count_reason())
    )
    unpacked_df = saved_counts.withColumns(
        {"word": unpack_word(key), "file_name": unpack_file_name(key)}
    )
    return unpacked_df.withColumn("reason", reason)


def validate_labels(validated_counts: DataFrame) -> DataFrame:
    """Add the report label ``doc`` to validated per-file counts and flag rows with an empty label as invalid."""
    labelled_df = validated_counts.withColumn("doc", document_label(F.col("file_name")))
    return labelled_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("doc") == "", "empty label"))
    )


def compact_file_counts(file_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per file and word, with the total ``cnt`` and the number of contributing ``runs``."""
    return file_counts.groupBy("file_name", "word").agg(
        F.sum("cnt").alias("cnt"), F.count_distinct("run_id").alias("runs")
    )


def rollup_file_counts(
    file_counts: DataFrame, rules: TokenRules, k: int = REPORT_LENGTH
) -> DataFrame:
    """Roll up per-file counts to the corpus top ``k`` under ``rules``, with each word's number of ``files``."""
    merged_counts = merge_counts(filter_words(file_counts, rules), by=["file_name"])
    return top_words(
        merged_counts.groupBy("word").agg(
            F.sum("cnt").alias("cnt"), F.count("*").alias("files")
        ),
        k,
    )


def reconcile_counts(
    file_counts: DataFrame, word_counts: DataFrame, rules: TokenRules
) -> DataFrame:
    """Return the (run, word) pairs whose ``file_total`` differs from their ``corpus_total``.

    The two counting jobs apply different filters, so only words that pass ``rules`` are compared.
    """
    totals = pivot_counts(["run_id"], file_total=file_counts, corpus_total=word_counts)
    return filter_words(totals, rules).filter(
        F.col("file_total") != F.col("corpus_total")
    )


def _is_blank(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")


def _invalid_count_reason() -> Column:
    return F.when(F.col("cnt").isNull(), "no count").when(
        F.col("cnt") <= 0, "count not positive"
    )

"""Build and combine word count tables.

Counts are partially aggregated within each task before the shuffle, so a very frequent word or a
very large document sends a reducer at most one row per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.patterns import defer_punctuation
from lexitally.operators.tokens import (
    filter_words,
    normalize_lines,
    tokenize,
    union_corpora,
)
from lexitally.rules import TokenRules

# Sentinel in the ``word`` column for line counts. Words are lowercased, so none can collide with it.
LINE_MARKER = "LINE"


def count_words(
    lines: DataFrame,
    rules: TokenRules,
    by: Sequence[str] = (),
    *,
    with_lines: bool = False
) -> DataFrame:
    """Count the occurrences of each word in ``text``, returning ``*by, word, cnt``.

    ``with_lines`` appends a ``LINE_MARKER`` token to every line, so groups without words still get a row.
    """
    patterns, punctuation = defer_punctuation(rules.patterns)
    normalized = normalize_lines(lines.select(*by, "text"), patterns)
    if with_lines:
        normalized = normalized.withColumn(
            "text", F.concat_ws(" ", "text", F.lit(LINE_MARKER))
        )
    tokens = tokenize(normalized, punctuation=punctuation)
    # The optimizer pushes simple filters below the aggregation. A long stop list is joined after it,
    # once the most frequent words have been reduced to one row per group.
    return filter_words(
        tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt")), rules
    )


def count_words_by_document(
    lines: DataFrame,
    rules: TokenRules,
    key: str = "file_name",
    *,
    with_lines: bool = False
) -> DataFrame:
    """Count the occurrences of each word per document, returning ``<key>, word, cnt``. See ``count_words``."""
    return count_words(lines, rules, by=[key], with_lines=with_lines)


def count_words_across_corpora(
    corpora: Sequence[DataFrame], rules: TokenRules
) -> DataFrame:
    """Count several inputs as one corpus, returning ``word, cnt`` and the number of ``inputs`` with the word."""
    counts = count_words(union_corpora(corpora), rules, by=["input_no"])
    return counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("inputs")
    )


def merge_counts(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum count tables into ``*by, word, cnt``. Keys omitted from ``by`` are rolled up."""
    combined = reduce(
        DataFrame.unionByName, [table.select(*by, "word", "cnt") for table in tables]
    )
    return combined.groupBy(*by, "word").agg(F.sum("cnt").alias("cnt"))


def pivot_counts(by: Sequence[str] = (), **tables: DataFrame) -> DataFrame:
    """Pivot count tables to one row per key and word, with a total column named after each table (0 if absent)."""
    labeled_tables = [
        table.select(*by, "word", "cnt", F.lit(name).alias("side"))
        for name, table in tables.items()
    ]
    totals = [sum_counts_where(F.col("side") == name).alias(name) for name in tables]
    return (
        reduce(DataFrame.unionByName, labeled_tables).groupBy(*by, "word").agg(*totals)
    )


def total_words(counts: DataFrame) -> DataFrame:
    """Return one row with the total token count (``input_words``) and the row count (``distinct_words``)."""
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("input_words"),
        F.count("*").alias("distinct_words"),
    )


def sum_counts_where(condition: Column) -> Column:
    """Return an aggregate that sums ``cnt`` over the rows matching ``condition``, or 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col("cnt"))), F.lit(0))


def most_frequent_word(word_col: str = "word") -> Column:
    """Return an aggregate that selects the word with the highest ``cnt``, breaking ties in code point order."""
    return F.min(F.struct((-F.col("cnt")).alias("order"), word_col))[word_col]

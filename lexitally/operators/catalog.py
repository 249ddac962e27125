"""Count words grouped by each file's catalogue labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexitally.operators.counts import (
    count_words,
    count_words_by_document,
    merge_counts,
)
from lexitally.operators.joins import join_lookup
from lexitally.operators.tokens import extract_words
from lexitally.rules import TokenRules
from lexitally.session import can_broadcast
from lexitally.sources.scratch import materialize


def count_words_by_label(
    lines: DataFrame, labels: DataFrame, rules: TokenRules, by: Sequence[str]
) -> DataFrame:
    """Count words grouped by the ``by`` columns of ``labels``, which has one row per ``file_name``.

    Files missing from the catalogue are grouped under null. A small catalogue is broadcast-joined to the
    lines. A large one is joined to the per-file counts, so the text is not shuffled in either case.
    """
    labels = labels.select("file_name", *by)
    if can_broadcast(labels):
        return count_words(
            lines.select("file_name", "text").join(labels, "file_name", "left"),
            rules,
            by,
        )
    file_counts = materialize(count_words_by_document(lines, rules))
    return merge_counts(join_lookup(file_counts, labels, ["file_name"], "left"), by=by)


def words_by_label(
    lines: DataFrame, labels: DataFrame, rules: TokenRules, by: Sequence[str]
) -> DataFrame:
    """Return ``*by, word`` for each label's words, possibly with duplicates. A small catalogue needs no shuffle."""
    labels = labels.select("file_name", *by)
    if can_broadcast(labels):
        labelled = lines.select("file_name", "text").join(labels, "file_name", "left")
        return extract_words(labelled, rules).select(*by, "word")
    return count_words_by_label(lines, labels, rules, by).drop("cnt")

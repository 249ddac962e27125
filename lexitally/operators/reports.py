"""Operators for building and comparing top-word reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.report_lines import format_report_line
from lexitally.functions.sequences import longest_runs, run_ends
from lexitally.operators.counts import (
    count_words,
    count_words_by_document,
    merge_counts,
)
from lexitally.operators.joins import join_lookup
from lexitally.operators.ranking import REPORT_LENGTH, top_words, top_words_by_document
from lexitally.operators.tokens import explode_lines, word_sequences
from lexitally.rules import TokenRules
from lexitally.sources.scratch import materialize


def format_report(ranked: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted as ``<rank>: <word>, <cnt>``."""
    return ranked.withColumn(
        "line", format_report_line(F.col("rank"), F.col("word"), F.col("cnt"))
    )


def corpus_report(
    lines: DataFrame, rules: TokenRules, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top ``k`` words across all lines, as ``rank, word, cnt, line``."""
    return format_report(top_words(count_words(lines, rules), k))


def document_report(
    lines: DataFrame, rules: TokenRules, k: int = REPORT_LENGTH, key: str = "file_name"
) -> DataFrame:
    """Return the top ``k`` words per document, as ``<key>, rank, word, cnt, line``."""
    return format_report(
        top_words_by_document(count_words_by_document(lines, rules, key), k, key)
    )


def combine_reports(
    corpus_df: DataFrame, documents_df: DataFrame, scope: str = "file"
) -> DataFrame:
    """Union a corpus report and reports keyed by ``doc`` into ``scope, doc, rank, word, cnt, line``."""
    report_cols = ["rank", "word", "cnt", "line"]
    return corpus_df.select(
        F.lit("corpus").alias("scope"), F.lit("").alias("doc"), *report_cols
    ).unionByName(documents_df.select(F.lit(scope).alias("scope"), "doc", *report_cols))


def text_table_reports(
    df: DataFrame,
    rules: TokenRules,
    key: str,
    text: str = "text",
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Build the corpus and per-document reports in one pass over a table with a multi-line text column.

    Per-document rows use the ``key`` column's name as their ``scope``. Null keys are treated as ''.
    """
    doc = F.coalesce(F.col(key).cast("string"), F.lit(""))
    lines = explode_lines(df.select(doc.alias("doc"), F.col(text).alias("text")))
    counts = count_words_by_document(lines, rules, "doc")
    corpus_df = format_report(top_words(merge_counts(counts), k))
    return combine_reports(
        corpus_df, format_report(top_words_by_document(counts, k, "doc")), scope=key
    )


def top_words_per_row(
    df: DataFrame, rules: TokenRules, key: str, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top ``k`` words in each row's ``text``. ``key`` must be unique.

    Words are counted and ranked within each row, without a shuffle. Patterns apply to single lines, so
    if any are configured, rows are exploded into lines and ranked as regular documents.
    """
    texts = df.select(key, "text")
    if rules.patterns:
        return top_words_by_document(
            count_words_by_document(explode_lines(texts), rules, key), k, key
        )
    return (
        word_sequences(texts, rules)
        .withColumn("words", F.sort_array("words"))
        .withColumn("ends", run_ends(F.col("words")))
        .select(key, F.inline(longest_runs(F.col("words"), F.col("ends"), k)))
    )


def top_words_with_ties(file_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return each file's top ``k`` words plus all words tied with the one at rank ``k``.

    Tied words have the same ``shared_rank``, and ``in_report`` flags the first ``k``. A tie can cover most
    of a file's vocabulary, so tied words are found by joining on the cutoff row rather than by sorting.
    """
    counts = materialize(file_counts)
    shared_rank = (
        F.rank()
        .over(Window.partitionBy("file_name").orderBy(F.desc("cnt")))
        .cast("long")
    )
    top_k = materialize(
        top_words_by_document(counts, k).withColumn("shared_rank", shared_rank)
    )
    cutoff_rows = top_k.filter(F.col("rank") == k).select(
        "file_name", "cnt", "shared_rank", F.col("word").alias("last_word")
    )
    tied_words = join_lookup(counts, cutoff_rows, ["file_name", "cnt"]).filter(
        F.col("word") > F.col("last_word")
    )
    report_cols = ["file_name", "word", "cnt", "shared_rank"]
    return top_k.select(*report_cols, F.lit(True).alias("in_report")).unionByName(
        tied_words.select(*report_cols, F.lit(False).alias("in_report"))
    )


def common_top_words(file_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Count the per-file top ``k`` ``lists`` containing each top word, and flag whether it is ``in_all``.

    ``listed_cnt`` is the word's total count in those lists, and ``corpus_cnt`` is its total across all files.
    """
    counts = materialize(file_counts)
    num_files = counts.agg(F.count_distinct("file_name")).scalar()
    top_word_stats = (
        top_words_by_document(counts, k)
        .groupBy("word")
        .agg(
            F.count("*").alias("lists"),
            F.min("rank").alias("best_rank"),
            F.sum("cnt").alias("listed_cnt"),
        )
    )
    return top_word_stats.join(merge_counts(counts), "word").select(
        "word",
        "lists",
        (F.col("lists") == num_files).alias("in_all"),
        "best_rank",
        "listed_cnt",
        F.col("cnt").alias("corpus_cnt"),
    )


def top_words_by_catalog(label_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the top ``k`` words per author and genre, per author, per genre and overall.

    Expects counts grouped by ``author`` and ``genre``. Null labels become '', and columns outside a
    ``scope``'s grouping set are filled with '*'.
    """
    by_author = F.grouping("author") == 0
    by_genre = F.grouping("genre") == 0
    scope = (
        F.when(by_author & by_genre, "author_genre")
        .when(by_author, "author")
        .when(by_genre, "genre")
        .otherwise("all")
    )
    grouping_sets = [
        ["author", "genre", "word"],
        ["author", "word"],
        ["genre", "word"],
        ["word"],
    ]
    counts = (
        label_counts.fillna("", ["author", "genre"])
        .groupingSets(grouping_sets, "author", "genre", "word")
        .agg(scope.alias("scope"), F.sum("cnt").alias("cnt"))
        .fillna("*", ["author", "genre"])
    )
    return top_words(counts, k, by=["scope", "author", "genre"])


def compare_top_words(counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Given ``word, old_cnt, new_cnt``, return the words in the top ``k`` by either count, with both ranks.

    ``old_rank`` and ``new_rank`` are null when the word is outside the corresponding top ``k``.
    """

    def get_top_k(prefix: str) -> DataFrame:
        positive_counts = counts.withColumn("cnt", F.col(f"{prefix}_cnt")).filter(
            F.col("cnt") > 0
        )
        return (
            top_words(positive_counts, k)
            .withColumnRenamed("rank", f"{prefix}_rank")
            .drop("cnt")
        )

    joined_df = get_top_k("old").join(
        get_top_k("new"), ["word", "old_cnt", "new_cnt"], "full"
    )
    return joined_df.select("word", "old_rank", "new_rank", "old_cnt", "new_cnt")

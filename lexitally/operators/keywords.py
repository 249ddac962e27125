"""Extract keywords for files and authors, and find the files that use each word most."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.arithmetic import exact_product
from lexitally.functions.text import split_tokens
from lexitally.operators.counts import count_words_by_document, most_frequent_word
from lexitally.operators.joins import join_lookup
from lexitally.operators.ranking import REPORT_LENGTH, top_k_per_group
from lexitally.operators.tokens import (
    LINE_KEY,
    block_key,
    group_lines_by_block,
    normalize_lines,
)
from lexitally.rules import TokenRules
from lexitally.sources.scratch import materialize

# Scores are rounded to this many decimals for ranking, so floating-point error cannot break a tie.
SCORE_DECIMALS = 6


def tfidf_scores(file_counts: DataFrame) -> DataFrame:
    """Add the document frequency ``files`` and the TF-IDF ``score``, cnt * ln(total files / files).

    Words that appear in every file would score 0 and are excluded.
    """
    counts = materialize(file_counts)
    total_files = counts.select("file_name").distinct().count()
    doc_freqs = (
        counts.groupBy("word")
        .agg(F.count("*").alias("files"))
        .filter(F.col("files") < total_files)
    )
    score = F.col("cnt") * F.log(total_files / F.col("files"))
    return join_lookup(counts, doc_freqs, ["word"]).select(
        "file_name", "word", "cnt", "files", score.alias("score")
    )


def tfidf_keywords(file_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the ``k`` words with the highest TF-IDF score in each file."""
    return top_k_per_group(
        tfidf_scores(file_counts), _score_order(), k, by=["file_name"]
    )


def top_files_per_word(file_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` files by count for each word, with each file's ``share`` of its occurrences."""
    counts = materialize(file_counts)
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    top_files = top_k_per_group(
        counts, [F.desc("cnt"), F.asc("file_name")], k, by=["word"]
    )
    return (
        top_files.join(totals, "word")
        .withColumn("share", F.col("cnt") / F.col("total"))
        .drop("total")
    )


def distinctive_words(
    group_counts: DataFrame, key: str, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the ``k`` most overrepresented words per group, ranked by log-likelihood ratio (Dunning, 1993).

    Each group is compared with all other rows, including those with a null ``key``.
    """
    counts = materialize(group_counts)
    total = counts.agg(F.sum("cnt")).scalar()
    word_totals = counts.groupBy("word").agg(F.sum("cnt").alias("word_total"))
    group_totals = (
        counts.groupBy(key)
        .agg(F.sum("cnt").alias("group_total"))
        .withColumn("total", total)
    )
    with_totals = join_lookup(
        join_lookup(counts.dropna(subset=key), group_totals, [key]),
        word_totals,
        ["word"],
    )

    count = F.col("cnt")
    word_total = F.col("word_total")
    group_total = F.col("group_total")
    rest_count = word_total - count
    rest_total = F.col("total") - group_total
    base_rate = word_total / F.col("total")
    score = 2 * (
        _log_ratio_term(count, base_rate * group_total)
        + _log_ratio_term(rest_count, base_rate * rest_total)
    )
    overrepresented = with_totals.filter(
        exact_product(count, F.col("total")) > exact_product(word_total, group_total)
    )
    scored = overrepresented.select(
        key, "word", "cnt", rest_count.alias("rest_cnt"), score.alias("score")
    )
    return top_k_per_group(scored, _score_order(), k, by=[key])


def top_word_per_file(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Return each file's most frequent ``word``. Duplicate deliveries of a line are counted once."""
    counts = count_words_by_document(
        group_lines_by_block(lines).select("block.file_name", F.inline("lines")), rules
    )
    return counts.groupBy("file_name").agg(most_frequent_word().alias("word"))


def concordance(
    lines: DataFrame, keywords: DataFrame, rules: TokenRules, width: int = 3
) -> DataFrame:
    """Return each occurrence of a file's keyword, with up to ``width`` tokens from the same line on either side.

    ``keywords`` has columns ``file_name, word``. Positions and context refer to the unfiltered tokens. Keywords
    are joined to blocks of lines, so the shuffle of the text is reused when they come from ``top_word_per_file``.
    """
    word, tokens = F.col("word"), F.col("tokens")

    def build_context(index: Column) -> Column:
        left_width = F.least(index, F.lit(width))
        return F.struct(
            (index + 1).cast("long").alias("token_no"),
            word,
            F.array_join(
                F.slice(tokens, index - left_width + 1, left_width), " "
            ).alias("left_text"),
            F.array_join(F.slice(tokens, index + 2, width), " ").alias("right_text"),
        )

    # Plain equality would push a null filter down into one of the two scans, which prevents shuffle reuse.
    is_same_file = F.col("block.file_name").eqNullSafe(F.col("file_name"))
    block_keywords = (
        lines.select(block_key().alias("block")).distinct().join(keywords, is_same_file)
    )
    blocks = group_lines_by_block(lines).join(block_keywords.drop("file_name"), "block")
    # Patterns only replace matches with spaces, so a line without the word as a substring cannot have it as a token.
    candidates = blocks.select("block.*", word, F.inline("lines")).filter(
        F.lower("text").contains(word)
    )
    match_positions = F.array_compact(
        F.transform(tokens, lambda token, index: F.when(token == word, index))
    )
    return (
        normalize_lines(candidates, rules.patterns)
        .withColumn("tokens", split_tokens("text"))
        .select(*LINE_KEY, F.inline(F.transform(match_positions, build_context)))
    )


def _score_order() -> list[Column]:
    return [F.round("score", SCORE_DECIMALS).desc(), F.asc("word")]


def _log_ratio_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

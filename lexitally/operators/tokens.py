"""Operators for normalizing, tokenizing and filtering text.

Other columns are passed through unless an operator documents its own output schema.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.patterns import (
    build_replacement_steps,
    validate_patterns,
    filter_lowercase_patterns,
)
from lexitally.functions.text import (
    prevent_filter_pushdown,
    is_integer,
    is_in_list,
    split_at_separators,
    split_lines,
    split_tokens,
    remove_listed_words,
)
from lexitally.rules import StopWords, TokenRules

# Composite key of a line. Rows with the same key are duplicate deliveries of that line.
LINE_KEY = ("file_name", "folder", "byte_offset")
# A block contains the lines that start within the same 2**18-byte range of a file.
LINE_BLOCK_BITS = 18


def union_corpora(corpora: Sequence[DataFrame]) -> DataFrame:
    """Union the lines of multiple inputs into ``input_no, text``, preserving duplicates."""
    indexed_dfs = [
        lines.select(F.lit(index).alias("input_no"), "text")
        for index, lines in enumerate(corpora)
    ]
    return reduce(DataFrame.unionByName, indexed_dfs)


def explode_lines(texts: DataFrame, text: str = "text") -> DataFrame:
    """Explode multi-line text into one row per line, so that anchored patterns apply to single lines."""
    return texts.withColumn(text, F.explode(split_lines(F.col(text))))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines, returning the line key columns and ``text``.

    Adds ``block``, the index of the line's byte range in the file. A block's lines share a partition, so
    grouping by file and block needs no further shuffle, while a large file still spans multiple partitions.
    """
    block = F.shiftright("byte_offset", LINE_BLOCK_BITS).alias("block")
    blocks = lines.groupBy("file_name", "folder", block).agg(
        F.collect_set(F.struct("byte_offset", "text")).alias("lines")
    )
    return blocks.select("file_name", "folder", "block", F.inline("lines"))


def block_key() -> Column:
    """Return a line's block key, as a struct of ``file_name, folder, number``."""
    return F.struct(
        "file_name",
        "folder",
        F.shiftright("byte_offset", LINE_BLOCK_BITS).alias("number"),
    )


def group_lines_by_block(lines: DataFrame) -> DataFrame:
    """Collect each block's distinct ``byte_offset, text`` pairs, as ``block, lines``.

    A subsequent join on ``block`` does not reshuffle the text.
    """
    return lines.groupBy(block_key().alias("block")).agg(
        F.collect_set(F.struct("byte_offset", "text")).alias("lines")
    )


def lowercase_text(lines: DataFrame, text: str = "text") -> DataFrame:
    """Lowercase the text using locale-independent Unicode rules."""
    return lines.withColumn(text, F.lower(text))


def strip_patterns(
    lines: DataFrame, patterns: Sequence[str], text: str = "text"
) -> DataFrame:
    """Replace the matches of each pattern with spaces, in order. Raises an error if a pattern is invalid."""
    validate_patterns(patterns)
    if not patterns:
        return lines
    lines = lines.withColumn("_original", F.col(text))
    for step in build_replacement_steps(patterns, text, "_original"):
        lines = lines.withColumn(text, step)
    return lines.withColumn(text, prevent_filter_pushdown(F.col(text))).drop(
        "_original"
    )


def normalize_lines(
    lines: DataFrame, patterns: Sequence[str], text: str = "text"
) -> DataFrame:
    """Lowercase the text, then strip the patterns."""
    return strip_patterns(
        lowercase_text(lines, text), filter_lowercase_patterns(patterns), text
    )


def tokenize(lines: DataFrame, text: str = "text", punctuation: str = "") -> DataFrame:
    """Return one row per token, replacing the text column with ``word``. Null or blank text yields no rows.

    Characters in ``punctuation`` are treated as additional delimiters.
    """
    tokens = lines.withColumn("word", F.explode(split_at_separators(text, punctuation)))
    return tokens.drop(text).filter(F.col("word") != "")


def tokenize_with_positions(lines: DataFrame, text: str = "text") -> DataFrame:
    """Split text like ``tokenize`` and add ``token_no``, the token's 1-based position in its line."""
    tokens = lines.select(
        "*", F.posexplode(split_tokens(text)).alias("token_no", "word")
    )
    return tokens.drop(text).withColumn("token_no", F.col("token_no").cast("long") + 1)


def drop_short_words(words: DataFrame, min_length: int = 3) -> DataFrame:
    """Drop words shorter than ``min_length`` code points."""
    return words.filter(F.length("word") >= min_length)


def drop_integers(words: DataFrame) -> DataFrame:
    """Drop words consisting of an optional sign and ASCII digits."""
    return words.filter(~is_integer(F.col("word")))


def drop_stop_words(words: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop words that exactly match a stop word."""
    if isinstance(stop_words, DataFrame):
        return words.join(stop_words.select("word"), "word", "left_anti").select(
            *words.columns
        )
    return words.filter(~is_in_list("word", stop_words)) if stop_words else words


def mark_stop_words(words: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add a boolean ``stopped`` column indicating whether the word exactly matches a stop word."""
    if isinstance(stop_words, DataFrame):
        stop_word_lookup = stop_words.select(
            "word", F.lit(True).alias("stopped")
        ).distinct()
        return words.join(stop_word_lookup, "word", "left").fillna({"stopped": False})
    return words.withColumn("stopped", is_in_list("word", stop_words))


def filter_words(words: DataFrame, rules: TokenRules) -> DataFrame:
    """Apply the length, integer and stop-word filters to tokens or to a count table."""
    return drop_stop_words(
        words.filter(is_valid_token(F.col("word"), rules)), rules.stop_words
    )


def extract_words(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Normalize, tokenize and filter lines into one row per word, replacing ``text`` with ``word``."""
    return filter_words(tokenize(normalize_lines(lines, rules.patterns)), rules)


def word_sequences(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Replace ``text`` with ``words``, an ordered array of the words that pass ``rules``. Drops lines with none."""
    valid_tokens = F.filter(
        split_at_separators("text"), lambda token: is_valid_token(token, rules)
    )
    sequences = (
        normalize_lines(lines, rules.patterns)
        .withColumn("words", valid_tokens)
        .drop("text")
    )
    if isinstance(rules.stop_words, DataFrame):
        return _anti_join_stop_words(
            _drop_empty_sequences(sequences, F.col("words")), rules.stop_words
        )
    return _drop_empty_sequences(
        sequences,
        (
            remove_listed_words("words", rules.stop_words)
            if rules.stop_words
            else F.col("words")
        ),
    )


def is_valid_token(token: Column, rules: TokenRules) -> Column:
    """Check whether a token passes the length and integer filters."""
    meets_min_length = F.length(token) >= rules.min_length
    return (
        meets_min_length & ~is_integer(token)
        if rules.drop_integers
        else meets_min_length
    )


def _drop_empty_sequences(sequences: DataFrame, words: Column) -> DataFrame:
    return sequences.withColumn("words", prevent_filter_pushdown(words)).filter(
        F.size("words") > 0
    )


def _anti_join_stop_words(sequences: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode the sequences, remove stop words with an anti join, and rebuild the arrays in their original order."""
    passthrough_cols = [name for name in sequences.columns if name != "words"]
    tokens = (
        sequences.groupBy(*passthrough_cols, "words")
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.sha2(F.array_join("words", " "), 256))
        .select(
            *passthrough_cols,
            "digest",
            "copies",
            F.posexplode("words").alias("place", "word")
        )
    )
    return (
        drop_stop_words(tokens, stop_words)
        .groupBy(*passthrough_cols, "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*sequences.columns)
    )

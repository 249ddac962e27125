"""Line splitting, tokenization and token classification. ``*_col`` arguments are column names."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.patterns import replace_chars_with_space_sql
from lexitally.functions.sql_text import quote_identifier, string_literal

# Token separators in addition to the space. Vertical tab and Unicode spaces are not separators.
OTHER_SEPARATORS = "\t\n\r\f"
# Matches a whole token made of an optional sign and zero or more ASCII digits.
INTEGER_PATTERN = r"\A[-+]?[0-9]*\z"


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF, CR and CRLF line endings, keeping empty lines."""
    return F.when(text.contains("\r"), F.split(text, "\r\n|\r|\n")).otherwise(
        F.split(text, "\n")
    )


def split_at_separators(text_col: str, punctuation: str = "") -> Column:
    """Split text on separators and ``punctuation`` characters, keeping empty strings."""
    text_col = quote_identifier(text_col)
    return F.expr(
        f"split({replace_chars_with_space_sql(text_col, OTHER_SEPARATORS + punctuation, text_col)}, ' ')"
    )


def split_tokens(text_col: str) -> Column:
    """Split text on separators into non-empty tokens, preserving order."""
    return F.array_remove(split_at_separators(text_col), "")


def is_integer(token: Column) -> Column:
    """Check whether the token is an integer (``12``, ``-12``) or a lone sign; ``3.14`` and ``1,000`` are not."""
    # Signs and digits sort before ':', so the comparison short-circuits the regex for nearly all words.
    return (token < ":") & token.rlike(INTEGER_PATTERN)


def is_in_list(word_col: str, entries: Collection[str]) -> Column:
    """Check whether the word is in ``entries``."""
    return F.expr(_membership_sql(quote_identifier(word_col), entries))


def remove_listed_words(words_col: str, entries: Collection[str]) -> Column:
    """Remove array elements found in ``entries``, preserving the order and duplicates of the rest."""
    return F.expr(
        f"filter({quote_identifier(words_col)}, item -> NOT ({_membership_sql('item', entries)}))"
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    The optimizer pushes a filter below a plain alias by inlining the aliased expression, so an
    expensive expression would be re-evaluated for each filter. Generators are not inlined.
    """
    return F.explode(F.array(value))


def _membership_sql(operand: str, entries: Collection[str]) -> str:
    literals = sorted(string_literal(entry) for entry in entries if entry is not None)
    return f"{operand} IN ({', '.join(literals)})" if literals else "false"

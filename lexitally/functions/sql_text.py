"""Quoting helpers for expressions built as SQL strings.

An expression with hundreds of terms takes a single JVM call as a SQL string, but several calls per
term with the ``Column`` API.
"""

import re
from collections.abc import Iterable


def string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded if it contains characters the parser might interpret."""
    if re.fullmatch(r"[^'\\$\x00-\x1f]*", value):
        return f"'{value}'"
    return f"string(x'{value.encode().hex()}')"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals."""
    return f"array({', '.join(map(string_literal, values))})"


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{column.replace('`', '``')}`"

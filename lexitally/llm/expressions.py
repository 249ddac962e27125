"""Text and array column expressions that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly space, tab, LF, vertical tab, form feed and CR.
WORD_PATTERN = r"\S+"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute the cumulative sums, or maxima, of an array of non-negative integers.

    The window size doubles at each step, which takes O(n log n) time. Appending to an array
    one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(F.lit(2), step).cast("int"))
        return F.zip_with(acc, F.slice(F.concat(padding, acc), 1, F.size(acc)), combine)

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)

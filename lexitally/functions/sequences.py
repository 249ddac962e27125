"""Column functions for arrays of words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_pairs_at_distance(words: Column, distance: int = 1) -> Column:
    """Pair each word (``first_word``) with the word ``distance`` positions later, or null (``second_word``)."""
    shifted_words = F.slice(words, distance + 1, F.size(words))
    return F.arrays_zip(words.alias("first_word"), shifted_words.alias("second_word"))


def word_windows(words: Column, length: int) -> Column:
    """Return a sliding window starting at each word, as ``word_0``, ``word_1``, etc., padded with nulls."""
    return F.arrays_zip(
        *[
            F.slice(words, offset + 1, F.size(words)).alias(f"word_{offset}")
            for offset in range(length)
        ]
    )


def run_ends(sorted_words: Column) -> Column:
    """Return the 1-based end position of each run of equal words in a non-empty array."""
    positions = F.sequence(F.lit(1), F.size(sorted_words))
    return F.filter(
        positions,
        lambda pos: ~F.get(sorted_words, pos).eqNullSafe(sorted_words[pos - 1]),
    )


def longest_runs(sorted_words: Column, end_positions: Column, k: int) -> Column:
    """Return the ``k`` longest runs as ``rank, word, cnt``, breaking ties by earliest position."""

    def sort_key(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(end_positions, index - 1), F.lit(0))
        return F.struct((start - end).alias("minus_length"), end.alias("end"))

    def build_entry(run: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("long").alias("rank"),
            sorted_words[run["end"] - 1].alias("word"),
            (-run["minus_length"]).cast("long").alias("cnt"),
        )

    return F.transform(
        F.slice(F.sort_array(F.transform(end_positions, sort_key)), 1, k), build_entry
    )

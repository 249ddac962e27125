"""Read and write the stop word and pattern lists, as files and as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.patterns import validate_patterns
from lexitally.functions.text import split_lines
from lexitally.rules import StopWords, TokenRules
from lexitally.sources import filesystem

# Stop word lists up to this size are inlined in the query plan. Larger lists are applied with a join.
MAX_INLINE_STOP_WORDS = 10_000
# Patterns are always inlined in the query plan, so larger lists are rejected.
MAX_PATTERNS = 10_000


def load_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Load the distinct lines of a stop word list as ``word``, without trimming or lowercasing."""
    return _read_list(spark, path, whole=False).toDF("word").distinct()


def load_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Load the distinct non-empty lines of a pattern file as ``pos, pattern``."""
    content_df = _read_list(spark, path, whole=True)
    if len(content_df.inputFiles()) > 1:
        raise ValueError(
            f"patterns apply in order, so they must be in one file: {path}"
        )
    lines = split_lines(F.regexp_replace("value", "\\A\ufeff", ""))
    return distinct_patterns(
        content_df.select(F.posexplode(lines).alias("pos", "pattern"))
    )


def distinct_patterns(patterns: DataFrame) -> DataFrame:
    """Deduplicate ``pos, pattern`` rows, keeping the first position of each non-empty pattern."""
    return (
        patterns.filter(F.col("pattern") != "")
        .groupBy("pattern")
        .agg(F.min("pos").cast("long").alias("pos"))
        .select("pos", "pattern")
    )


def load_rules(spark: SparkSession, *, stop_words: str, patterns: str) -> TokenRules:
    """Load token rules from the stop word and pattern list paths, with all filters enabled."""
    return rules_from_tables(
        load_stop_words(spark, stop_words), load_patterns(spark, patterns)
    )


def rules_from_tables(stop_words: DataFrame, patterns: DataFrame) -> TokenRules:
    """Build token rules from a ``word`` table and a ``pos, pattern`` table, with all filters enabled."""
    return TokenRules(tuple(pattern_positions(patterns)), collect_if_small(stop_words))


def pattern_positions(patterns: DataFrame) -> dict[str, int]:
    """Map each non-empty pattern to its first position, in list order. Raise if a pattern is invalid."""
    # Collect small tables without deduplicating to avoid a shuffle.
    rows = patterns.select("pos", "pattern").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        rows = distinct_patterns(patterns).take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"a pattern list may have at most {MAX_PATTERNS} different patterns"
        )
    positions: dict[str, int] = {}
    for position, pattern in sorted(row for row in rows if row.pattern):
        positions.setdefault(pattern, position)
    validate_patterns(positions)
    return positions


def collect_if_small(stop_words: DataFrame) -> StopWords:
    """Collect the stop words into a set if there are few enough to inline; otherwise return the DataFrame."""
    rows = stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
    return (
        stop_words if len(rows) > MAX_INLINE_STOP_WORDS else {row.word for row in rows}
    )


def write_stop_words(words: DataFrame, folder: str) -> None:
    """Write the distinct words in sorted order, one per line, for ``load_stop_words`` to read.

    Nulls and words containing a line ending are dropped because they can never match a token.
    """
    sorted_df = (
        words.select("word")
        .filter(~F.col("word").rlike("[\r\n]"))
        .distinct()
        .orderBy("word")
    )
    sorted_df.write.options(**filesystem.PLAIN_LOCAL_FILES).text(folder)


def write_patterns(spark: SparkSession, patterns: Sequence[str], path: str) -> None:
    """Write the patterns in order, one per line, for ``load_patterns`` to read."""
    if any("\n" in pattern or "\r" in pattern for pattern in patterns):
        raise ValueError(
            "a pattern in a file cannot contain a line ending; write it as an escape"
        )
    filesystem.write_text(spark, path, "".join(f"{pattern}\n" for pattern in patterns))


def _read_list(spark: SparkSession, path: str, *, whole: bool) -> DataFrame:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"list not found: {path}")
    content_df = spark.read.options(**filesystem.PLAIN_LOCAL_FILES).text(
        path, wholetext=whole
    )
    if not content_df.inputFiles():
        raise FileNotFoundError(
            f"no readable list at {path}; names starting with '_' or '.' are hidden"
        )
    return content_df.select(F.validate_utf8("value").alias("value"))

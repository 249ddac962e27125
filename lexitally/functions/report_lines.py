"""Format and parse report lines: ``<rank>: <word>, <count>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line format and the regex that parses it. A word may end in a comma or contain a Unicode line separator.
LINE_FORMAT = "%s: %s, %s"
LINE_PATTERN = r"(?s)\A([0-9]+): (.+), ([0-9]+)\z"


def format_report_line(rank: Column, word: Column, count: Column) -> Column:
    """Format one report entry without escaping."""
    return F.format_string(LINE_FORMAT, rank, word, count)


def parse_report_line(line: Column) -> list[Column]:
    """Parse a line into ``rank``, ``word`` and ``cnt`` columns. Malformed lines raise an error."""
    validated_line = F.when(line.rlike(LINE_PATTERN), line).otherwise(
        F.raise_error(F.concat(F.lit("not a report line: "), line))
    )
    return [
        F.regexp_extract(validated_line, LINE_PATTERN, 1).cast("long").alias("rank"),
        F.regexp_extract(validated_line, LINE_PATTERN, 2).alias("word"),
        F.regexp_extract(validated_line, LINE_PATTERN, 3).cast("long").alias("cnt"),
    ]

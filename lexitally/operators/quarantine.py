"""Split validated rows into valid and rejected. Validation adds a ``reason`` column that is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its ``reason``."""
    return validated.filter(F.col("reason").isNotNull())

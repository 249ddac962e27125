"""Arithmetic on counts and on vectors stored as array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def vector_literal(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def manhattan_distance(left: Column, right: Column) -> Column:
    """Return the Manhattan (L1) distance between two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: F.abs(a - b)))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean (L2) distance between two arrays of equal length."""
    return F.sqrt(array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))

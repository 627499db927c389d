"""Aggregates that support map-side partial aggregation, so they stay cheap for groups of any size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def min_by_columns(order: Column | str, *columns: str) -> list[Column]:
    """Return ``columns`` from the row with the lowest ``order``, including null values.

    Uses one aggregate per column instead of a single struct, so numeric columns avoid a sort-based aggregation.
    """
    return [F.min_by(column, order).alias(column) for column in columns]


def max_by_columns(order: Column | str, *columns: str) -> list[Column]:
    """Return ``columns`` from the row with the highest ``order``, including null values."""
    return [F.max_by(column, order).alias(column) for column in columns]


def first_non_null(value: Column, order: Column) -> Column:
    """Return the non-null value with the lowest ``order``."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_known(value: Column, order: Column) -> Column:
    """Return the non-null value with the highest ``order``."""
    return F.max_by(value, F.when(value.isNotNull(), order))

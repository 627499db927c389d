"""Arithmetic on arrays that hold one value per day."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window sums up to this width are unrolled so that they benefit from Spark codegen; wider ones use F.aggregate.
_MAX_UNROLLED_WIDTH = 32


def array_sum(values: Column, element_type: str) -> Column:
    """Return the sum of the array elements, or null if any element is null."""
    return F.aggregate(values, F.lit(0).cast(element_type), lambda acc, x: acc + x)


def window_sum(counts: Column, end_index: Column, width: int) -> Column:
    """Sum the ``width`` integers ending at the zero-based ``end_index``; null if the window is incomplete."""
    if width <= _MAX_UNROLLED_WIDTH:
        return reduce(
            add, (F.get(counts, end_index - offset) for offset in range(width))
        )
    return F.when(
        end_index >= width - 1,
        array_sum(F.slice(counts, end_index + 2 - width, width), "long"),
    )


def window_sums(counts: Column, width: int) -> Column:
    """Return the rolling sum for every complete window of ``width`` integers."""
    sums = F.transform(counts, lambda _, index: window_sum(counts, index, width))
    return F.slice(sums, width, F.size(counts))


def last_elements(values: Column, n: int) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, n))

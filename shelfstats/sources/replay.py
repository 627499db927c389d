"""Replay an archived table as a series of deliveries to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_deliveries(
    df: DataFrame, column: str, n_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal-sized ranges of an integer column, in ascending order.

    Every row appears in exactly one split. Rows with the same value stay together, so a
    split is empty only if the column has too few distinct values.
    """
    probabilities = [i / n_deliveries for i in range(n_deliveries + 1)]
    quantiles = df.agg(
        F.percentile_approx(column, probabilities, 100 * n_deliveries)
    ).first()[0]
    boundaries = quantiles[1:-1] if quantiles else [0] * (n_deliveries - 1)
    splits = []
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        split_df = df if lower_bound is None else df.filter(F.col(column) > lower_bound)
        splits.append(
            split_df
            if upper_bound is None
            else split_df.filter(F.col(column) <= upper_bound)
        )
    return splits

"""Weekly closing values, used instead of reading the log outside a given date range.

For every week with log rows, there is one row per item logged by the end of that week. It holds the item's first and
last non-null value to date for each filled column of the panel.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import first_non_null, last_known
from shelfstats.functions.dates import week_start
from shelfstats.operators.panel import FILL_COLUMNS

# A seq below this magnitude can be packed into a single long together with its weekday.
_MAX_PACKABLE_SEQ = 2**59


def summarize_weeks(changes: DataFrame, packed: bool = False) -> DataFrame:
    """Aggregate the log per item and week: the first and last date, and each column's first and last non-null value.

    ``packed`` orders the rows by a single numeric key, which avoids sorting the log. The result is then valid only if
    ``is_packable`` is true on all of its rows.
    """
    is_packable = F.col("seq").between(-_MAX_PACKABLE_SEQ, _MAX_PACKABLE_SEQ - 1)
    packed_key = F.when(
        is_packable,
        F.weekday("date").cast("long") * (2 * _MAX_PACKABLE_SEQ) + F.col("seq"),
    )
    sort_key = packed_key if packed else F.struct("date", "seq")
    return changes.groupBy("itemid", week_start(F.col("date")).alias("week_start")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bool_and(packed_key.isNotNull()).alias("is_packable"),
        *(
            first_non_null(F.col(name), sort_key).alias(f"first_{name}")
            for name in FILL_COLUMNS
        ),
        *(
            last_known(F.col(name), sort_key).alias(f"last_{name}")
            for name in FILL_COLUMNS
        ),
    )


def compute_weekly_closings(
    summaries: DataFrame,
    weeks: Sequence[datetime.date],
    prior_closings: DataFrame | None,
) -> DataFrame:
    """Compute closings for the summarized ``weeks``, carrying forward the ``prior_closings`` of one earlier week."""
    weekly = summaries.drop("first_date", "last_date", "is_packable")
    weekly = weekly if prior_closings is None else weekly.unionByName(prior_closings)
    item_window = Window.partitionBy("itemid").orderBy("week_start")
    running_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    closings = weekly.select(
        "itemid",
        "week_start",
        F.lead("week_start").over(item_window).alias("next_week"),
        *(
            F.first(f"first_{name}", ignorenulls=True)
            .over(running_window)
            .alias(f"first_{name}")
            for name in FILL_COLUMNS
        ),
        *(
            F.last(f"last_{name}", ignorenulls=True)
            .over(running_window)
            .alias(f"last_{name}")
            for name in FILL_COLUMNS
        ),
    )
    weeks_to_fill = F.filter(
        F.lit(list(weeks)).cast("array<date>"),
        lambda week: (week >= F.col("week_start"))
        & (F.isnull("next_week") | (week < F.col("next_week"))),
    )
    return closings.withColumn("week_start", F.explode(weeks_to_fill)).drop("next_week")


def build_opening_rows(
    prior_closings: DataFrame, latest_closings: DataFrame, opening_date: datetime.date
) -> DataFrame:
    """Build one log row per item, dated ``opening_date``, so later days are filled as they would be from the full log.

    Each row holds the last values from ``prior_closings``, falling back to the first values from ``latest_closings``.
    """
    first_values = latest_closings.select(
        "itemid", *(f"first_{name}" for name in FILL_COLUMNS)
    )
    joined = first_values.join(
        prior_closings.select("itemid", *(f"last_{name}" for name in FILL_COLUMNS)),
        "itemid",
        "left",
    )
    values = (
        F.coalesce(f"last_{name}", f"first_{name}").alias(name) for name in FILL_COLUMNS
    )
    return joined.select(
        F.lit(0).cast("long").alias("seq"),
        "itemid",
        F.lit(opening_date).cast("date").alias("date"),
        *values,
    )

"""Derive item history from the change log: net daily changes, point-in-time states and data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import min_by_columns, max_by_columns
from shelfstats.functions.dates import date_spine
from shelfstats.functions.measures import units_sold
from shelfstats.operators.calendar import (
    Calendar,
    date_window,
    date_range_window,
    preceding_rows_window,
)
from shelfstats.operators.changes import OBSERVATION_COLUMNS, compare_with_state
from shelfstats.operators.skew import RangeSlicer, latest, scan
from shelfstats.sources import schemas

_SALT_BUCKETS_PER_DAY = 64


def compact_log(changes: DataFrame) -> DataFrame:
    """Compact the log to one net change per item-day, from the state before its first row to the state after its last."""
    daily_changes = changes.groupBy("itemid", "date").agg(
        *max_by_columns("seq", "seq", "itemsoldcntshow", "price"),
        *min_by_columns("seq", "previous_price", "previous_sold"),
        F.count("*").alias("n_changes"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    return daily_changes.select(
        *schemas.PRODUCT_CHANGES.names, "n_changes", "low_price", "high_price"
    )


def compute_weekly_states(changes: DataFrame, weekday: str = "Sunday") -> DataFrame:
    """Return every logged item's price and counter as of the end of each ``weekday`` in the log's date range.

    Before its first change, an item takes that change's previous values and has a null ``changed_on``.
    """
    calendar = Calendar.of(changes)
    item_window = date_window("itemid")
    start = F.when(F.lag("date").over(item_window).isNull(), calendar.first).otherwise(
        F.col("date")
    )
    end = F.coalesce(F.date_sub(F.lead("date").over(item_window), 1), calendar.last)
    as_of_dates = date_spine(
        F.next_day(F.date_sub("start", 1), weekday), F.col("end"), step_days=7
    )
    is_effective = F.col("date") <= F.col("as_of")
    return (
        compact_log(changes)
        .withColumns({"start": start, "end": end})
        .withColumn("as_of", F.explode(as_of_dates))
        .select(
            "itemid",
            "as_of",
            F.when(is_effective, F.col("price"))
            .otherwise(F.col("previous_price"))
            .alias("price"),
            F.when(is_effective, F.col("itemsoldcntshow"))
            .otherwise(F.col("previous_sold"))
            .alias("itemsoldcntshow"),
            F.when(is_effective, F.col("date")).alias("changed_on"),
        )
    )


def find_chain_breaks(changes: DataFrame) -> DataFrame:
    """Return the log rows whose previous values do not match the new values in the item's preceding row.

    ``replayed`` flags a break that duplicates an earlier row, for example when a run is appended twice.
    """
    rows = changes.withColumn("content", F.struct(*schemas.CHANGE.names))
    expected_state = F.struct(
        F.col("seq").alias("preceding_seq"),
        F.col("price").alias("expected_price"),
        F.col("itemsoldcntshow").alias("expected_sold"),
    )
    matches_expected = F.col("previous_price").eqNullSafe(
        F.col("before.expected_price")
    ) & (F.col("previous_sold") == F.col("before.expected_sold"))
    breaks = (
        scan(changes, ["itemid"], ["seq"], before=latest(expected_state))
        .filter(F.col("before").isNotNull() & ~matches_expected)
        .withColumn("content", F.struct(*schemas.CHANGE.names))
    )
    duplicates = (
        rows.groupBy("content")
        .agg(F.min("seq").alias("original_seq"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_replayed = F.coalesce(F.col("original_seq") < F.col("seq"), F.lit(False)).alias(
        "replayed"
    )
    return (
        RangeSlicer(rows, ["content"], ["seq"])
        .join(breaks, duplicates)
        .select(
            "seq",
            "itemid",
            "date",
            "previous_price",
            "previous_sold",
            "before.*",
            is_replayed,
        )
    )


def replay_log(changes: DataFrame) -> DataFrame:
    """Recompute each row's previous values as if the log had been observed in date order.

    An item's initial state is the previous values of its first appended row. ``changed`` flags rows that still change
    the state, ``logged`` holds the original previous values, and ``relinked`` flags rows where the recomputed ones differ.
    """
    previous_values = F.struct("previous_price", "previous_sold")
    initial_states = changes.select(
        "seq", "itemid", F.col("previous_price").alias("price"), "previous_sold"
    )
    initial_states = initial_states.withColumnRenamed(
        "previous_sold", "itemsoldcntshow"
    )
    observations = changes.select(
        "seq", *OBSERVATION_COLUMNS, previous_values.alias("logged")
    )
    return compare_with_state(observations, initial_states, ["date", "seq"]).withColumn(
        "relinked", previous_values != F.col("logged")
    )


def compute_counter_deltas(changes: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return each logged item-day's maximum counter (``top``) and the ``units`` and ``previous_sold`` of its first row.

    With ``n_tasks``, every stage uses that many tasks and the result is partitioned by item. Rows are salted and
    pre-aggregated so that a skewed item-day is not processed by a single task.
    """
    rows = changes.withColumns({"top": F.col("itemsoldcntshow"), "units": units_sold()})
    aggregations = F.max("top").alias("top"), *min_by_columns(
        "seq", "units", "previous_sold"
    )
    if n_tasks:
        salted_keys = "itemid", "date", "share"
        salted = rows.withColumn(
            "share", F.pmod(F.xxhash64("seq"), F.lit(_SALT_BUCKETS_PER_DAY))
        ).repartition(n_tasks, *salted_keys)
        rows = (
            salted.groupBy(*salted_keys)
            .agg(*aggregations, F.min("seq").alias("seq"))
            .repartition(n_tasks, "itemid")
        )
    return rows.groupBy("itemid", "date").agg(*aggregations)


def compute_corrected_sales(changes: DataFrame) -> DataFrame:
    """Compute daily units as increases in the counter's high-water mark, alongside the units reported in the facts.

    A counter that dips and recovers therefore adds no sales, and all of a day's changes are included.
    """
    initial_counter = F.first("previous_sold").over(date_window("itemid"))
    prev_high_water_mark = F.greatest(
        initial_counter, F.max("top").over(preceding_rows_window("itemid"))
    )
    high_water_mark = F.greatest("mark_before", "top")
    return (
        compute_counter_deltas(changes)
        .withColumn("mark_before", prev_high_water_mark)
        .select(
            "itemid",
            "date",
            high_water_mark.alias("high_mark"),
            (high_water_mark - F.col("mark_before")).alias("corrected_units"),
            F.greatest("units", F.lit(0)).alias("reported_units"),
        )
    )


def sales_spikes(
    changes: DataFrame, baseline_days: int = 28, factor: int = 10, min_units: int = 20
) -> DataFrame:
    """Return the item-days whose units exceed ``factor`` times the item's mean over the preceding ``baseline_days``.

    ``after_dip`` flags spikes that start below the item's previous maximum counter, and so are
    likely a rebound rather than real demand.
    """
    units = F.col("units")
    baseline_window = date_range_window("itemid", -baseline_days, -1)
    daily_sales = compute_counter_deltas(changes).withColumns(
        {
            "usual_units": F.coalesce(
                F.sum(F.greatest(units, F.lit(0))).over(baseline_window), F.lit(0)
            ),
            "earlier_top": F.max("top").over(preceding_rows_window("itemid")),
        }
    )
    return daily_sales.filter(
        (F.col("date") >= F.date_add(Calendar.of(changes).first, baseline_days))
        & (units >= min_units)
        & (units * baseline_days > factor * F.col("usual_units"))
    ).select(
        "itemid",
        "date",
        units,
        (F.col("usual_units") / baseline_days).alias("baseline"),
        F.coalesce(F.col("previous_sold") < F.col("earlier_top"), F.lit(False)).alias(
            "after_dip"
        ),
    )

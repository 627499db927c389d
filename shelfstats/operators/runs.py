"""Sparse encodings of the item series, whose size scales with an item's logged days rather than the calendar length.

An item's value is constant between two logged days. The *run-length encoding* is the array ``runs``, in which each
element holds the measures and their duration, ``n_days``. The *delta encoding* has a row for each day on which the value
changes. Deltas can be summed across items and later subtracted from that sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.arrays import array_sum
from shelfstats.operators.calendar import Calendar, date_window, fill_missing_dates
from shelfstats.operators.series import (
    collect_counter_days,
    aggregate_daily_counters,
    build_priced_days,
)

_MEASURE_FIELDS = {"itemsoldcntshow": "sold", "price": "price"}


def build_counter_runs(
    changes: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Build the run-length encoded equivalent of ``series.counter_series``."""
    calendar = calendar or Calendar.of(changes)
    first_logged = F.col("days")[0]["date"].alias("first_logged")
    return collect_counter_days(aggregate_daily_counters(changes)).select(
        "itemid", first_logged, _run_length_encode(calendar, "itemsoldcntshow")
    )


def build_item_runs(
    changes: DataFrame, calendar: Calendar | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Build the run-length encoded equivalent of ``series.item_series``."""
    calendar = calendar or Calendar.of(changes)
    return build_priced_days(changes, calendar, only).select(
        "itemid", "n_rows", _run_length_encode(calendar, *_MEASURE_FIELDS)
    )


def _run_length_encode(calendar: Calendar, *measures: str) -> Column:
    def make_run(n_days: Column, day: Column, suffix: str) -> Column:
        return F.struct(
            n_days.alias("n_days"),
            *(
                day[f"{_MEASURE_FIELDS[name]}_{suffix}"].alias(name)
                for name in measures
            ),
        )

    def encode_day(day: Column, index: Column) -> Column:
        next_date = F.coalesce(
            F.get("days", index + 1)["date"], F.date_add(calendar.last, 1)
        )
        logged_run = make_run(F.lit(1), day, "sum")
        n_filled = F.datediff(next_date, day["date"]) - 1
        return F.when(
            n_filled > 0, F.array(logged_run, make_run(n_filled, day, "closing"))
        ).otherwise(F.array(logged_run))

    first_day = F.col("days")[0]
    n_leading_days = F.datediff(first_day["date"], calendar.first)
    leading_runs = F.when(
        n_leading_days > 0, F.array(make_run(n_leading_days, first_day, "opening"))
    ).otherwise(F.array())
    return F.concat(leading_runs, F.flatten(F.transform("days", encode_day))).alias(
        "runs"
    )


def sum_series(items: DataFrame, measure: str, element_type: str) -> Column:
    """Sum a measure over all days, whether ``items`` holds runs or dense daily arrays."""
    if "runs" not in items.columns:
        return array_sum(F.col(measure), element_type)
    return F.aggregate(
        "runs",
        F.lit(0).cast(element_type),
        lambda acc, run: acc + run["n_days"] * run[measure],
    )


def expand_capped_runs(items: DataFrame, width: int) -> Column:
    """Expand runs into daily counters, capping each run at ``width`` days.

    A sliding window of that width cannot distinguish a longer run from a capped one. The result therefore has the same
    window sums, in the same order, as the fully expanded array, and omits only repeated sums.
    """
    if "runs" not in items.columns:
        return F.col("itemsoldcntshow")

    def expand_run(run: Column) -> Column:
        return F.array_repeat(
            run["itemsoldcntshow"], F.least(run["n_days"], F.lit(width))
        )

    return F.flatten(F.transform("runs", expand_run))


def filter_days_since(daily_counters: DataFrame, start_date: Column) -> DataFrame:
    """Keep the ``aggregate_daily_counters`` rows that determine an item's values from ``start_date`` onward."""
    is_superseded = F.lead("date").over(date_window("itemid")) <= start_date
    return (
        daily_counters.withColumn("superseded", is_superseded)
        .filter("superseded IS NOT TRUE")
        .drop("superseded")
    )


def delta_encode_counters(daily_counters: DataFrame, start_date: Column) -> DataFrame:
    """Delta-encode ``aggregate_daily_counters`` rows, so the running sum gives each day's counter from ``start_date`` on.

    ``n_items`` is 1 on an item's first delta, so that summing across items also yields the item count.
    """
    previous = F.col("previous")

    def make_delta(date: Column, amount: Column, n_items: Column) -> Column:
        return F.struct(
            date.alias("date"),
            amount.alias("step"),
            n_items.cast("long").alias("n_items"),
        )

    deltas = F.array(
        make_delta(
            start_date,
            F.when(previous.isNull(), F.col("sold_opening")).otherwise(0),
            previous.isNull(),
        ),
        make_delta(
            F.col("date"),
            F.col("sold_sum") - F.coalesce(previous, "sold_opening"),
            F.lit(0),
        ),
        make_delta(
            F.date_add("date", 1), F.col("sold_closing") - F.col("sold_sum"), F.lit(0)
        ),
    )
    with_previous = daily_counters.withColumn(
        "previous", F.lag("sold_closing").over(date_window("itemid"))
    )
    return with_previous.select("itemid", F.inline(deltas))


def negate_deltas(deltas: DataFrame) -> DataFrame:
    """Negate the deltas so that they cancel the originals when summed."""
    return deltas.withColumns({"step": -F.col("step"), "n_items": -F.col("n_items")})


def sum_deltas(deltas: DataFrame, key: str, start_date: Column) -> DataFrame:
    """Sum deltas per key and day, clamping earlier dates to ``start_date`` and dropping rows that net to zero."""
    grouped = deltas.groupBy(key, F.greatest("date", start_date).alias("date"))
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("step", "n_items"))
    ).filter("step <> 0 OR n_items <> 0")


def deltas_to_series(deltas: DataFrame, key: str, calendar: Calendar) -> DataFrame:
    """Return each key's summed counter for each day of ``calendar``, which must not begin before the deltas' start date."""
    daily_deltas = sum_deltas(
        deltas.filter(F.col("date") <= calendar.last), key, calendar.first
    ).drop("n_items")
    running_total = F.sum("step").over(date_window(key)).alias("itemsoldcntshow")
    return fill_missing_dates(daily_deltas, [key], calendar, filler=0).select(
        key, "date", running_total
    )

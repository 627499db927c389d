"""The panel's daily sums per item, stored as dense arrays with one element per calendar day.

An item series table has one row per item: ``itemid``, ``first_date`` (the date of the first
element), the array ``itemsoldcntshow`` and, when prices are requested, the array ``price`` and the
item's panel row count, ``n_rows``.

The log is aggregated to one row per item and day before it is grouped by item, so row size is bounded by
the calendar length however often an item changes. Gap-filled days are never sorted or shuffled. Prefer the
``runs`` module for results that do not need a value for every day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import (
    first_non_null,
    max_by_columns,
    last_known,
    sum_or_zero,
)
from shelfstats.operators.calendar import (
    Calendar,
    full_partition_window,
    preceding_rows_window,
)
from shelfstats.operators.panel import forward_fill, opening_value_aggregates


def collect_item_days(
    days: DataFrame, columns: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Collect at most one row per item and day into one row per item, with a ``days`` array sorted by date.

    Partial aggregation does not shrink lists before a shuffle, so partition the input by item first.
    """
    sorted_days = F.sort_array(F.collect_list(F.struct("date", *columns))).alias("days")
    return days.groupBy("itemid").agg(sorted_days, *extra_aggregates)


def expand_daily_values(
    calendar: Calendar,
    logged_value: Callable[[Column], Column],
    fill_value: Callable[[Column], Column],
) -> Column:
    """Expand an item's collected ``days`` into a dense array from its first logged day to the calendar's end."""

    def expand_day(day: Column, index: Column) -> Column:
        next_date = F.coalesce(
            F.get("days", index + 1)["date"], F.date_add(calendar.last, 1)
        )
        gap_values = F.array_repeat(
            fill_value(day), F.datediff(next_date, day["date"]) - 1
        )
        return F.array(F.array(logged_value(day)), gap_values)

    return F.flatten(F.flatten(F.transform("days", expand_day)))


def pad_to_start(calendar: Calendar, fill_value: Column, values: Column) -> Column:
    """Left-pad the result of :func:`expand_daily_values` back to the calendar's first day."""
    return F.concat(
        F.array_repeat(
            fill_value, F.datediff(F.col("days")[0]["date"], calendar.first)
        ),
        values,
    )


def _panel_sums(calendar: Calendar, measure: str) -> Column:
    """Build a measure's daily array: the sum of the rows on logged days, and the gap-filled value on all others."""
    values = expand_daily_values(
        calendar,
        lambda day: day[f"{measure}_sum"],
        lambda day: day[f"{measure}_closing"],
    )
    return pad_to_start(calendar, F.col("days")[0][f"{measure}_opening"], values)


def _counter_aggregates() -> dict[str, Column]:
    return {
        "sold_sum": F.sum("itemsoldcntshow"),
        "sold_opening": F.min_by("itemsoldcntshow", "seq"),
        "sold_closing": F.max_by("itemsoldcntshow", "seq"),
    }


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def aggregate_daily_counters(
    changes: DataFrame, previous_counters: DataFrame | None = None
) -> DataFrame:
    """Compute the sum, first and last counter value for each logged item and day.

    ``previous_counters`` is the result for the part of the log before ``changes``, and is merged in.
    """
    days = changes.groupBy("itemid", "date").agg(
        *_alias_aggregates(_counter_aggregates())
    )
    if previous_counters is None:
        return days
    combined = previous_counters.withColumn("part", F.lit(1)).unionByName(
        days.withColumn("part", F.lit(2))
    )
    return combined.groupBy("itemid", "date").agg(
        F.sum("sold_sum").alias("sold_sum"),
        F.min_by("sold_opening", "part").alias("sold_opening"),
        F.max_by("sold_closing", "part").alias("sold_closing"),
    )


def collect_counter_days(
    daily_counters: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Collect the rows of :func:`aggregate_daily_counters` into a ``days`` array per item."""
    by_item = (
        daily_counters.repartition(n_tasks, "itemid")
        if n_tasks
        else daily_counters.repartition("itemid")
    )
    return collect_item_days(by_item, list(_counter_aggregates()))


def counter_series(
    changes: DataFrame, calendar: Calendar | None = None, n_tasks: int | None = None
) -> DataFrame:
    """Build the item series without prices, including each item's ``first_logged`` date.

    ``calendar`` must cover the log's dates and defaults to their span. For fewer days, see :func:`build_series_for_range`.
    Items are distributed over ``n_tasks`` partitions; by default Spark chooses the number.
    """
    calendar = calendar or Calendar.of(changes)
    return collect_counter_days(aggregate_daily_counters(changes), n_tasks).select(
        "itemid",
        calendar.first.alias("first_date"),
        F.col("days")[0]["date"].alias("first_logged"),
        _panel_sums(calendar, "sold").alias("itemsoldcntshow"),
    )


def build_priced_days(
    changes: DataFrame, calendar: Calendar, only: DataFrame | None = None
) -> DataFrame:
    """Return each item's panel ``n_rows`` and its logged ``days``, with each measure's sum, opening and closing value."""
    return _collect_priced_days(_fill_within_days(changes), calendar, only)


def item_series(
    changes: DataFrame, calendar: Calendar | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Build the item series with prices, which are all null for an item that never had a price.

    If ``only``, a table with one row per ``itemid``, is given, arrays are built for those items alone.
    """
    calendar = calendar or Calendar.of(changes)
    return _build_priced_series(build_priced_days(changes, calendar, only), calendar)


def _fill_within_days(changes: DataFrame) -> DataFrame:
    return forward_fill(changes, ["itemid", "date"], ["seq"], ["price"])


def _collect_priced_days(
    filled: DataFrame, calendar: Calendar, only: DataFrame | None = None
) -> DataFrame:
    """Collect each item's daily aggregates. Remaining null prices come first in their day and get its opening price."""
    price, seq = F.col("price"), F.col("seq")
    daily_aggregates = _counter_aggregates() | {
        "price_sum": sum_or_zero(price),
        "price_opening": first_non_null(price, seq),
        "price_closing": last_known(price, seq),
    }
    row_counts = {
        "extra_rows": F.count("*") - 1,
        "unpriced_rows": F.count_if(price.isNull()),
    }
    opening_price = F.coalesce(
        F.last("price_closing", ignorenulls=True).over(preceding_rows_window("itemid")),
        F.first("price_opening", ignorenulls=True).over(
            full_partition_window("itemid")
        ),
    )
    days = filled.groupBy("itemid", "date").agg(
        *_alias_aggregates(daily_aggregates | row_counts)
    )
    priced_days = (
        (days if only is None else days.join(only, "itemid", "left_semi"))
        .withColumn("price_opening", opening_price)
        .withColumn(
            "price_sum",
            F.col("price_sum") + F.col("unpriced_rows") * F.col("price_opening"),
        )
        .withColumn("price_closing", F.coalesce("price_closing", "price_opening"))
    )
    n_rows = (F.sum("extra_rows") + calendar.n_days).alias("n_rows")
    return collect_item_days(priced_days, list(daily_aggregates), n_rows)


def _build_priced_series(priced_days: DataFrame, calendar: Calendar) -> DataFrame:
    return priced_days.select(
        "itemid",
        calendar.first.alias("first_date"),
        "n_rows",
        _panel_sums(calendar, "sold").alias("itemsoldcntshow"),
        _panel_sums(calendar, "price").alias("price"),
    )


def build_recent_item_series(changes: DataFrame, n_days: int) -> DataFrame:
    """Build the last ``n_days`` days of :func:`item_series`, at a fraction of its cost and without ``n_rows``.

    Only each item's last counter and last non-null price are needed from the earlier log.
    """
    recent = Calendar.of(changes).tail(n_days)
    extended = recent.with_eve()
    order = F.struct("date", "seq")
    opening_rows = (
        changes.filter(F.col("date") < recent.first)
        .groupBy("itemid")
        .agg(
            *max_by_columns(order, "itemsoldcntshow"),
            last_known(F.col("price"), order).alias("price"),
        )
        .withColumns({"date": extended.first, "seq": F.lit(0)})
    )
    filled = _fill_within_days(changes.filter(F.col("date") >= recent.first))
    items = _build_priced_series(
        _collect_priced_days(
            filled.unionByName(opening_rows, allowMissingColumns=True), extended
        ),
        extended,
    )
    trimmed_arrays = (
        F.slice(name, 2, recent.n_days).alias(name)
        for name in ("itemsoldcntshow", "price")
    )
    return items.select("itemid", recent.first.alias("first_date"), *trimmed_arrays)


def build_series_for_range(
    build_series: Callable[[DataFrame, Calendar], DataFrame],
    changes: DataFrame,
    date_range: Calendar,
    has_openings: bool = False,
) -> DataFrame:
    """Build :func:`counter_series` or :func:`item_series` over ``date_range``, for every item and without ``n_rows``.

    The log outside the range is reduced to one row per item, dated the day before the range. For ``has_openings``, see
    ``daily_panel``.
    """
    measures = ("itemsoldcntshow", "price")
    extended = date_range.with_eve()
    opening_source = (
        changes.filter(F.col("date") < date_range.first) if has_openings else changes
    )
    opening_rows = opening_source.groupBy("itemid").agg(
        *opening_value_aggregates(measures, date_range, has_openings)
    )
    opening_rows = opening_rows.withColumns(
        {"date": extended.first, "seq": F.lit(0)}
    ).filter(F.col("date").isNotNull())
    changes_in_range = changes.filter(
        F.col("date").between(date_range.first, date_range.last)
    )
    items = build_series(
        changes_in_range.unionByName(opening_rows, allowMissingColumns=True), extended
    )
    trimmed_arrays = (
        F.slice(name, 2, date_range.n_days).alias(name)
        for name in measures
        if name in items.columns
    )
    return items.select("itemid", date_range.first.alias("first_date"), *trimmed_arrays)


def panel_to_series(panel: DataFrame) -> DataFrame:
    """Build :func:`item_series` from a stored panel instead of the log."""
    measures = ["itemsoldcntshow", "price"]
    sums = (F.sum(name).alias(name) for name in measures)
    days = (
        panel.groupBy("itemid", "date")
        .agg(F.count("*").alias("n_rows"), *sums)
        .repartition("itemid")
    )
    return collect_item_days(
        days,
        measures,
        F.min("date").alias("first_date"),
        F.sum("n_rows").alias("n_rows"),
    ).select(
        "itemid",
        "first_date",
        "n_rows",
        *(F.col("days")[name].alias(name) for name in measures),
    )


def explode_days(series: DataFrame) -> DataFrame:
    """Explode to one row per item and day, adding ``date`` and ``day``, the index into the item's arrays."""
    indexed = series.select(
        "*", F.posexplode_outer("itemsoldcntshow").alias("day", "value")
    ).drop("value")
    return indexed.withColumn("date", F.date_add("first_date", F.col("day")))

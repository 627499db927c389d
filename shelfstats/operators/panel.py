"""Build the daily panel, which covers every logged item on every day in the change log's date range.

Unlike the sales facts, the panel keeps every log row, so multiple changes on one day all count and
counters may decrease. Missing values are forward-filled per item, then backward-filled.

This module builds the row-level panel. Forecasts only need its sums per item and day, which the
``series`` module derives directly from the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import first_non_null, last_known, sum_or_zero
from shelfstats.functions.dates import date_spine
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.skew import RangeSlicer, latest, scan, total
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources.scratch import materialize, materialize_with_metrics
from shelfstats.sources.sizes import estimate_num_tasks_by_size, estimate_num_tasks

FILL_COLUMNS = ("itemsoldcntshow", "price", "previous_price", "previous_sold")
# Number of panel rows a task can sort in memory. Writing them by date requires this sort.
ROWS_PER_TASK = 2_500_000

_LOG_BYTES_PER_TASK = 32 * 2**20


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace nulls in ``columns`` with the previous non-null value in the group."""
    scan_aggs = {f"earlier_{name}": latest(F.col(name)) for name in columns}
    filled_cols = {name: F.coalesce(name, f"earlier_{name}") for name in columns}
    return (
        scan(df, keys, order_by, **scan_aggs).withColumns(filled_cols).drop(*scan_aggs)
    )


def backward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the next non-null value in the group. ``order_by`` must name date or integer columns."""
    dtypes = dict(df.dtypes)
    reversed_order = [
        F.bitwise_not(F.unix_date(name) if dtypes[name] == "date" else name)
        for name in order_by
    ]
    return forward_fill(df, keys, reversed_order, columns)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`forward_fill` then :func:`backward_fill` in one scan. ``order_by`` columns must be non-null.

    Only leading nulls need a backward fill, so a seed row with the first non-null values is prepended to each group.
    """
    seed_rows = df.groupBy(*keys).agg(
        *(
            first_non_null(F.col(name), F.struct(*order_by)).alias(name)
            for name in columns
        )
    )
    seeded_df = df.unionByName(materialize(seed_rows), allowMissingColumns=True)
    scan_aggs = {f"earlier_{name}": latest(F.col(name)) for name in columns}
    filled_cols = {name: F.coalesce(name, f"earlier_{name}") for name in columns}
    scanned_df = RangeSlicer(df, keys, order_by).scan(seeded_df, **scan_aggs)
    return (
        scanned_df.filter(F.col(order_by[0]).isNotNull())
        .withColumns(filled_cols)
        .drop(*scan_aggs)
    )


def opening_value_aggregates(
    columns: Sequence[str], calendar: Calendar | None, all_before_calendar: bool = False
) -> list[Column]:
    """Build aggregates for an item's opening values: its last non-null value before the calendar, else its first.

    Set ``all_before_calendar`` when every row predates the calendar, to skip the first-value fallback.
    """
    sort_key = F.struct("date", "seq")

    def opening_value(value: Column) -> Column:
        if calendar is None:
            return first_non_null(value, sort_key)
        prior_value = last_known(
            F.when(F.col("date") < calendar.first, value), sort_key
        )
        return (
            prior_value
            if all_before_calendar
            else F.coalesce(prior_value, first_non_null(value, sort_key))
        )

    return [opening_value(F.col(name)).alias(name) for name in columns]


def estimate_panel_tasks(changes: DataFrame, n_items: int, calendar: Calendar) -> int:
    """Estimate the tasks needed to build the panel, whether the log is sparse or skewed toward a few item-days."""
    tasks_by_item_days = estimate_num_tasks(
        changes.sparkSession, n_items * calendar.n_days, ROWS_PER_TASK
    )
    return max(
        tasks_by_item_days, estimate_num_tasks_by_size(changes, _LOG_BYTES_PER_TASK)
    )


def align_to_calendar(grid: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all log rows, plus a null-padded row for each item and date in ``grid`` that is missing from the log."""
    gaps = grid.join(
        changes.select("itemid", "date").distinct(), ["itemid", "date"], "left_anti"
    )
    return changes.unionByName(gaps, allowMissingColumns=True)


def daily_panel(
    changes: DataFrame,
    product: DataFrame,
    calendar: Calendar | None = None,
    has_openings: bool = False,
) -> DataFrame:
    """Build the daily panel over ``calendar``, which defaults to the log's date range.

    A narrower calendar does not change any values or drop any items. ``change_no`` numbers an item's log
    rows within a day and is 0 on gap-filled rows. Set ``has_openings`` when the rows before the calendar
    contain every item and its opening values (see :func:`opening_value_aggregates`), so that only those
    rows are read to compute them.

    Only the sparse log is shuffled. Each item gets two boundary rows, just before and just after the
    calendar, with its category and opening values. After one ordered scan, each row is exploded into
    itself and the missing days that precede it. The task count scales with the panel size, so the
    result can be written without another shuffle.
    """
    date_range_aggs = F.min("date").alias("first_date"), F.max("date").alias(
        "last_date"
    )
    opening_source = (
        changes.filter(F.col("date") < calendar.first) if has_openings else changes
    )
    items = opening_source.groupBy("itemid").agg(
        *opening_value_aggregates(FILL_COLUMNS, calendar, has_openings),
        *date_range_aggs,
    )
    items = items.join(get_first_row_per_item(product, "category"), "itemid", "left")
    items, (n_items, *date_bounds) = materialize_with_metrics(
        items, F.count("*"), F.min("first_date"), F.max("last_date")
    )
    if calendar is None:
        calendar = Calendar(*date_bounds)
    else:
        changes = changes.filter(F.col("date").between(calendar.first, calendar.last))
    opening_values = items.drop("first_date", "last_date")
    boundary_rows = opening_values.withColumn(
        "date",
        F.explode(F.array(F.date_sub(calendar.first, 1), F.date_add(calendar.last, 1))),
    )
    df = changes.select("seq", "itemid", "date", *FILL_COLUMNS).unionByName(
        boundary_rows, allowMissingColumns=True
    )

    scan_aggs = {
        f"earlier_{name}": latest(F.col(name))
        for name in ("date", "category", *FILL_COLUMNS)
    }
    scan_aggs["earlier_that_day"] = total(F.lit(1)).within("date")
    df = RangeSlicer(changes, ["itemid"], ["date", "seq"]).scan(
        df, estimate_panel_tasks(changes, n_items, calendar), **scan_aggs
    )

    is_source_row = F.col("day") == F.col("date")
    days = date_spine(F.least(F.date_add("earlier_date", 1), "date"), F.col("date"))
    return (
        df.withColumn("day", F.explode(days))
        .filter(F.col("day").between(calendar.first, calendar.last))
        .select(
            "itemid",
            F.col("day").alias("date"),
            F.when(is_source_row, F.col("earlier_that_day") + 1)
            .otherwise(0)
            .alias("change_no"),
            *(
                F.coalesce(F.when(is_source_row, F.col(name)), f"earlier_{name}").alias(
                    name
                )
                for name in FILL_COLUMNS
            ),
            F.col("earlier_category").alias("category"),
        )
    )


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Aggregate a stored panel into row counts, item counts, counter sums and price sums per category and day."""
    return (
        panel.filter(F.col("category").isNotNull())
        .groupBy("category", "date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("change_no") <= 1).alias("n_items"),
            F.sum("itemsoldcntshow").alias("counter_sum"),
            sum_or_zero("price").alias("price_sum"),
        )
    )


def summarize_months(panel: DataFrame, moving_averages: DataFrame) -> DataFrame:
    """Aggregate a stored panel per item and calendar month, including the opening and closing moving averages.

    ``moving_averages`` must cover the panel's dates. Only each month's first and last dates are looked up in it.
    """
    month = F.trunc("date", "month").alias("month")
    monthly_stats = panel.groupBy("itemid", month, "category").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.sum("itemsoldcntshow").alias("counter_sum"),
        F.avg("price").alias("mean_price"),
    )
    monthly_stats, (boundary_dates,) = materialize_with_metrics(
        monthly_stats,
        F.array_union(F.collect_set("first_date"), F.collect_set("last_date")),
    )
    boundary_smas = (
        moving_averages.filter(F.col("date").isin(boundary_dates))
        .groupBy("itemid", month)
        .agg(
            F.min_by("sma", "date").alias("opening_sma"),
            F.max_by("sma", "date").alias("closing_sma"),
        )
    )
    measures = "n_rows", "counter_sum", "mean_price", "opening_sma", "closing_sma"
    return monthly_stats.join(boundary_smas, ["itemid", "month"]).select(
        "itemid", "first_date", "last_date", "category", *measures
    )

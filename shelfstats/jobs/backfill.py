"""Backfill the history of the daily panel, one date range at a time.

The first run scans the full change log once to store each item's weekly closing values. Later runs read only the log
rows for the weeks in their range, plus two weeks of closing values. When rows are appended to the log, the closing
values are recomputed starting from the week of the earliest new row.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators import forecast
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.closings import (
    build_opening_rows,
    summarize_weeks,
    compute_weekly_closings,
)
from shelfstats.operators.panel import daily_panel, estimate_panel_tasks
from shelfstats.operators.series import counter_series, build_series_for_range
from shelfstats.sources import tables
from shelfstats.sources.scratch import materialize, materialize_with_metrics
from shelfstats.sources.store import Commit, Store

PANEL = "panel_history"
SERIES = "series_history"
CLOSING_VALUES = "weekly_closings"

# Commit metadata key for the source of the closing values: the store's root and version, and its log's date range.
_CLOSINGS_LOG_MARK = "weekly_closings_of"


def backfill_panel(
    store: Store,
    output: Store,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
    window: int = forecast.WINDOW,
) -> None:
    """Overwrite the panel and item series from ``start_date`` to ``end_date`` inclusive (default: all dates).

    The bounds do not affect computed values: gap filling and moving averages still use log rows outside the range, so
    ranges may overlap and run in any order. Dates outside the log's own date range are not written.
    """

    def is_in_range(partition: dict[str, str]) -> bool:
        return (
            str(start_date or datetime.date.min)
            <= partition["date"]
            <= str(end_date or datetime.date.max)
        )

    with output.commit() as commit:
        log_range = _update_closing_values(store, commit)
        target_range = log_range.clip(start_date, end_date)
        range_with_lookback = log_range.clip(
            start_date and start_date - datetime.timedelta(window - 1), end_date
        )
        is_opening = F.col("date") < range_with_lookback.from_monday().first
        changes, (n_items,) = materialize_with_metrics(
            _read_log_for_dates(store, commit, range_with_lookback),
            F.count_if(is_opening),
        )
        n_tasks = estimate_panel_tasks(changes, n_items, target_range)
        item_series = build_series_for_range(
            partial(counter_series, n_tasks=n_tasks),
            changes,
            range_with_lookback,
            has_openings=True,
        )
        moving_averages = forecast.item_moving_average(item_series, window)
        rebuilt_tables = {
            PANEL: daily_panel(
                changes, tables.scan_products(store), target_range, has_openings=True
            ),
            SERIES: moving_averages.filter(F.col("date") >= target_range.first),
        }
        for table_name, df in rebuilt_tables.items():
            commit.drop_partitions(table_name, is_in_range)
            commit.append(table_name, df, partition_by=["date"], gather=False)


def _update_closing_values(store: Store, commit: Commit) -> Calendar:
    """Update the weekly closing values from the store's change log and return the log's date range."""
    root, version, saved_range = commit.marks.get(_CLOSINGS_LOG_MARK, (None, 0, None))
    current_writes = set(store.writes(tables.LOG))
    processed_writes = (
        set(Store(store.spark, root, version).writes(tables.LOG))
        if root == store.root
        else None
    )
    if processed_writes == current_writes:
        return Calendar.parse(saved_range)

    changes, recompute_from, previous_closings = (
        tables.scan_changes(store),
        datetime.date.min,
        None,
    )
    if processed_writes is None or not processed_writes < current_writes:
        saved_range = None
    elif (added_range := Calendar.of(store.read_added(tables.LOG, version))).n_days:
        recompute_from = added_range.from_monday().first_day
        changes = changes.filter(F.col("date") >= recompute_from)
        previous_closings = _read_previous_closing_values(commit, recompute_from)
    else:
        return Calendar.parse(saved_range)

    metrics = (
        F.count_if(~F.col("is_packable")),
        F.collect_set("week_start"),
        F.min("first_date"),
        F.max("last_date"),
    )
    summaries, (n_unpackable, weeks, *date_bounds) = materialize_with_metrics(
        summarize_weeks(changes, packed=True), *metrics
    )
    if n_unpackable:
        summaries = materialize(summarize_weeks(changes))
    commit.drop_partitions(
        CLOSING_VALUES, lambda partition: partition["week_start"] >= str(recompute_from)
    )
    commit.append(
        CLOSING_VALUES,
        compute_weekly_closings(summaries, weeks, previous_closings),
        partition_by=["week_start"],
    )
    log_range = Calendar(*date_bounds).union(Calendar.parse(saved_range))
    commit.mark(_CLOSINGS_LOG_MARK, (store.root, store.version, log_range.as_text()))
    return log_range


def _read_previous_closing_values(
    commit: Commit, week_start: datetime.date
) -> DataFrame:
    """Read the closing values of the latest stored week before ``week_start``; empty if there is no such week."""
    weeks = (partition["week_start"] for partition in commit.partitions(CLOSING_VALUES))
    previous_week = max(
        (week for week in weeks if week < str(week_start)), default=None
    )
    return commit.read_partitions(
        CLOSING_VALUES, lambda partition: partition["week_start"] == previous_week
    )


def _read_log_for_dates(
    store: Store, commit: Commit, date_range: Calendar
) -> DataFrame:
    """Read the log rows for the weeks in ``date_range`` plus one opening row per item, yielding the same panel as the full log."""
    aligned_range = date_range.from_monday()
    changes = tables.scan_changes(store)
    if not aligned_range.n_days:
        return changes.limit(0)
    previous_closings, latest_closings = (
        _read_previous_closing_values(commit, cutoff)
        for cutoff in (aligned_range.first_day, datetime.date.max)
    )
    opening_rows = build_opening_rows(
        previous_closings, latest_closings, aligned_range.with_eve().first_day
    )
    return changes.filter(
        F.col("date").between(aligned_range.first, aligned_range.last)
    ).unionByName(opening_rows)

"""Incremental updates of derived tables from new change log rows, writing only the affected data.

Each job stores the highest merged ``seq`` as a high-water mark. It accepts the full log or any increment of it, and
does not count previously merged rows twice. It also stores the log's ``generation``, which changes when rows are
retracted. Given a different generation and the full log, it rebuilds its table from scratch.
"""

import datetime
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import first_non_null, max_by_columns, sum_or_zero
from shelfstats.jobs.tracking import filter_after_high_water_mark
from shelfstats.operators.calendar import Calendar, cross_join_calendar, list_weeks
from shelfstats.operators.panel import FILL_COLUMNS, daily_panel
from shelfstats.operators.sales import merge_weekly_sales
from shelfstats.operators.skew import RangeSlicer
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources.layers import read_latest_rows, upsert_rows
from shelfstats.sources.scratch import materialize, materialize_with_metrics
from shelfstats.sources.store import Commit, Store

WEEKLY_SALES = "weekly_sales"
PANEL = "daily_panel"

# State tables of the panel job: the log rows merged so far, each item's category and first non-null
# date per fill column, and the dates from which a later layer overrides an item's panel rows.
_MERGED_LOG = "daily_panel_log"
_ITEMS = "daily_panel_items"
_OVERRIDES = "daily_panel_overrides"

# Metadata keys: each table's high-water mark, the panel's date range, and its number of overridden item-days.
_WEEKLY_SEQ = "weekly_sales_seq"
_PANEL_SEQ = "daily_panel_seq"
_PANEL_DAYS = "daily_panel_days"
_OVERRIDDEN_DAYS = "daily_panel_overridden_days"

_ONE_DAY = datetime.timedelta(days=1)
# Broadcast threshold for revised items (one id and one date each). Larger sets use a shuffle join.
_MOST_ITEMS_TO_BROADCAST = 3_000_000


class _RevisedItems(NamedTuple):
    """The result of :func:`_find_revised_items`, its row count, and the earliest affected date (``since``)."""

    items: DataFrame
    n_items: int
    since: datetime.date | None


def update_weekly_sales(output: Store, changes: DataFrame, generation: int = 0) -> None:
    """Merge new log rows into the weekly sales partitions for their dates."""
    store = _resolve_base_store(output, WEEKLY_SALES, generation)
    new_changes, last_seq = filter_after_high_water_mark(store, _WEEKLY_SEQ, changes)
    if last_seq is None and store.has(WEEKLY_SALES):
        return
    existing_sales = store.read_if_present(WEEKLY_SALES)
    if existing_sales is not None:
        existing_sales = existing_sales.filter(
            F.col("week_start").isin(list_weeks(new_changes))
        )
    with output.commit() as commit:
        _reset_on_generation_change(commit, generation, WEEKLY_SALES)
        commit.replace_partitions(
            WEEKLY_SALES,
            merge_weekly_sales(new_changes, existing_sales),
            partition_by=["week_start"],
        )
        commit.mark(_WEEKLY_SEQ, last_seq)


def read_weekly_sales(store: Store) -> DataFrame:
    """Return the fact count, units and revenue per item and week, excluding weeks without facts."""
    return store.read(WEEKLY_SALES).filter(F.col("n_days") > 0).drop("seen_days")


def update_panel(
    output: Store, changes: DataFrame, product: DataFrame, generation: int = 0
) -> None:
    """Update the stored daily panel with new days, new items, late-arriving rows and category changes.

    New days are written for all items. Existing days are rewritten only for the affected items, and the new rows
    override the old ones when the panel is read with :func:`read_panel`. The table is compacted once more than half
    of it has been overridden.
    """
    store = _resolve_base_store(output, PANEL, generation)
    merged_seq = store.mark(_PANEL_SEQ)
    stored = Calendar.parse(store.mark(_PANEL_DAYS))
    new_changes = (
        changes if merged_seq is None else changes.filter(F.col("seq") > merged_seq)
    )
    summary, last_seq = filter_after_high_water_mark(
        store, _PANEL_SEQ, materialize(_summarize_new_changes(new_changes))
    )
    calendar = Calendar.of(
        summary.withColumn("date", F.explode(F.array("date", "last_date")))
    ).union(stored)
    items = _find_revised_items(
        summary, product, read_latest_rows(store, _ITEMS), stored, calendar
    )
    stale_days = F.when(
        F.col("was_stored"),
        F.datediff(stored.last, F.greatest("since", stored.first)) + 1,
    )
    items, (n_revised, since, n_stale) = materialize_with_metrics(
        items, F.count("*"), F.min("since"), sum_or_zero(stale_days)
    )
    if last_seq is None and not n_revised and store.has(PANEL):
        return

    revised = _RevisedItems(items, n_revised, since)
    seeded_changes = _prepend_initial_values(new_changes, summary, calendar)
    layer = F.lit(output.version + 1)
    n_overridden = store.mark(_OVERRIDDEN_DAYS, 0) + n_stale
    with output.commit() as commit:
        _reset_on_generation_change(
            commit, generation, PANEL, _MERGED_LOG, _ITEMS, _OVERRIDES
        )
        commit.append(_MERGED_LOG, new_changes)
        upsert_rows(commit, _ITEMS, items.select("itemid", "category", *FILL_COLUMNS))
        if stored.n_days:
            parts = list(
                _build_added_days(
                    store, seeded_changes, product, revised, stored, calendar
                )
            )
            parts += (
                [
                    _recompute_revised_days(
                        commit.read(_MERGED_LOG), product, revised, calendar
                    )
                ]
                if n_revised
                else []
            )
        else:
            parts = [daily_panel(seeded_changes, product, calendar, has_openings=True)]
        commit.append(
            PANEL,
            reduce(DataFrame.unionByName, parts).withColumn("layer", layer),
            ["date"],
            gather=False,
        )
        if n_stale:
            commit.append(
                _OVERRIDES,
                items.filter("was_stored").select(
                    "itemid", "since", layer.alias("layer")
                ),
            )
        if (
            n_stale
            and 2 * n_overridden
            > read_latest_rows(commit, _ITEMS).count() * calendar.n_days
        ):
            commit.replace(
                PANEL, read_panel(commit).withColumn("layer", layer), ["date"]
            )
            commit.drop_writes(_OVERRIDES, commit.writes(_OVERRIDES))
            n_overridden = 0
        commit.mark(_OVERRIDDEN_DAYS, n_overridden)
        commit.mark(_PANEL_SEQ, merged_seq if last_seq is None else last_seq)
        commit.mark(_PANEL_DAYS, calendar.as_text())


def read_panel(state: Store | Commit, days: Calendar | None = None) -> DataFrame:
    """Read the panel maintained by :func:`update_panel`, optionally limited to ``days``, excluding overridden rows."""
    panel = state.read(PANEL)
    if days is not None:
        panel = panel.filter(F.col("date").between(days.first, days.last))
    if not state.n_writes(_OVERRIDES):
        return panel.drop("layer")

    def overrides_row(layer: Column, since: Column) -> Column:
        return (layer > F.col("layer")) & (since <= F.col("date"))

    overrides = state.read(_OVERRIDES)
    override_col = F.col("later")
    if overrides.count() <= _MOST_ITEMS_TO_BROADCAST:
        overrides = F.broadcast(
            overrides.select(
                F.col("itemid").alias("item"), F.col("layer").alias("later"), "since"
            )
        )
        is_overridden = (F.col("item") == F.col("itemid")) & overrides_row(
            override_col, F.col("since")
        )
        return panel.join(overrides, is_overridden, "left_anti").drop("layer")
    overrides = overrides.groupBy("itemid").agg(
        F.collect_list(F.struct("layer", "since")).alias("later")
    )
    joined = RangeSlicer(panel, ["itemid"], ["date", "change_no"]).join(
        panel, overrides
    )
    is_overridden = F.exists(
        override_col,
        lambda override: overrides_row(override["layer"], override["since"]),
    )
    return joined.filter(override_col.isNull() | ~is_overridden).drop("layer", "later")


def _resolve_base_store(output: Store, table: str, generation: int) -> Store:
    """Return the current store, or its empty version 0 if the table was built from a different log generation."""
    return (
        output
        if output.mark(f"{table}_edition", 0) == generation
        else Store(output.spark, output.root, version=0)
    )


def _reset_on_generation_change(
    commit: Commit, generation: int, table: str, *state_tables: str
) -> None:
    if commit.marks.get(f"{table}_edition", 0) != generation:
        for name in filter(commit.has, (table, *state_tables)):
            commit.drop_writes(name, commit.writes(name))
        commit.mark(f"{table}_edition", generation)


def _summarize_new_changes(new_changes: DataFrame) -> DataFrame:
    """Aggregate the new log rows in a single pass into the statistics needed before filling the panel.

    Returns, per item, the highest ``seq``, the first ``date``, the ``last_date``, and the first non-null value of each
    fill column together with its date.
    """
    return new_changes.groupBy("itemid").agg(
        F.max("seq").alias("seq"),
        F.min("date").alias("date"),
        F.max("date").alias("last_date"),
        *(
            F.min(F.when(F.col(name).isNotNull(), F.col("date"))).alias(name)
            for name in FILL_COLUMNS
        ),
        *(
            first_non_null(F.col(name), F.struct("date", "seq")).alias(f"first_{name}")
            for name in FILL_COLUMNS
        ),
    )


def _prepend_initial_values(
    new_changes: DataFrame, summary: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add one seed row per item to the new log rows, holding its first values and dated the day before the calendar."""
    initial_values = (F.col(f"first_{name}").alias(name) for name in FILL_COLUMNS)
    seed_rows = summary.select(
        "seq", "itemid", F.date_sub(calendar.first, 1).alias("date"), *initial_values
    )
    return new_changes.select(*seed_rows.columns).unionByName(seed_rows)


def _find_revised_items(
    summary: DataFrame,
    product: DataFrame,
    stored_items: DataFrame | None,
    stored: Calendar,
    calendar: Calendar,
) -> DataFrame:
    """Return the items whose rows change on already stored days, with the first affected date as ``since``.

    ``since`` is the date of the item's earliest late-arriving row. It is the calendar's first day if the item is new,
    changed category, or has an earlier first value in any column, because first values are backfilled.
    """
    rows = summary.select(
        "itemid",
        "date",
        F.lit(False).alias("was_stored"),
        F.lit(None).alias("category"),
        *FILL_COLUMNS,
    )
    if stored_items is not None:
        rows = rows.unionByName(
            stored_items.withColumn("was_stored", F.lit(True)), allowMissingColumns=True
        )
    previous_state = (
        F.min(F.when(F.col("was_stored"), F.col(name))).alias(name)
        for name in (*FILL_COLUMNS, "category")
    )
    merged = rows.groupBy("itemid").agg(
        *(F.min(name).alias(name) for name in (*FILL_COLUMNS, "date")),
        F.bool_or("was_stored").alias("was_stored"),
        F.struct(*previous_state).alias("before"),
    )
    needs_rebuild = F.struct(*FILL_COLUMNS, "category") != F.col("before")
    since = F.when(needs_rebuild, calendar.first).when(
        F.col("date") <= stored.last, F.col("date")
    )
    enriched = merged.join(
        get_first_row_per_item(product, "category"), "itemid", "left"
    ).withColumn("since", since)
    return enriched.filter(F.col("since").isNotNull()).drop("date", "before")


def _join_revised(
    df: DataFrame,
    revised: _RevisedItems,
    how: str,
    spread_by: list[str],
    like: DataFrame,
) -> DataFrame:
    """Join to the revised items. If there are too many to broadcast, split the keys that are skewed in ``like``."""
    items = revised.items.select("itemid", "since")
    if revised.n_items <= _MOST_ITEMS_TO_BROADCAST:
        return df.join(F.broadcast(items), "itemid", how)
    return RangeSlicer(like, ["itemid"], spread_by).join(df, items, how)


def _recompute_revised_days(
    log: DataFrame, product: DataFrame, revised: _RevisedItems, calendar: Calendar
) -> DataFrame:
    """Recompute the panel rows of each revised item from its first affected date onward."""
    revised_log = materialize(
        _join_revised(log, revised, "left_semi", ["seq"], like=log)
    )
    panel = daily_panel(revised_log, product, calendar.clip(revised.since, None))
    skew_reference = revised_log.withColumnRenamed("seq", "change_no")
    joined = _join_revised(
        panel, revised, "left", ["date", "change_no"], like=skew_reference
    )
    return joined.filter(F.col("date") >= F.col("since")).drop("since")


def _build_added_days(
    store: Store,
    seeded_changes: DataFrame,
    product: DataFrame,
    revised: _RevisedItems,
    stored: Calendar,
    calendar: Calendar,
) -> Iterator[DataFrame]:
    """Yield the unrevised items' rows before and after the stored date range, derived from its first and last day.

    ``seeded_changes`` holds the new log rows, as returned by :func:`_prepend_initial_values`.
    """

    def exclude_revised(df: DataFrame, spread_by: str) -> DataFrame:
        return _join_revised(df, revised, "left_anti", [spread_by], like=df)

    if calendar.first_day < stored.first_day:
        opening_rows = read_panel(store, stored.clip(None, stored.first_day)).filter(
            F.col("change_no") <= 1
        )
        opening_rows = exclude_revised(opening_rows, "change_no").withColumn(
            "change_no", F.lit(0).cast("long")
        )
        yield cross_join_calendar(
            opening_rows, Calendar(calendar.first_day, stored.first_day - _ONE_DAY)
        )
    if calendar.last_day > stored.last_day:
        closing_rows = read_panel(store, stored.tail(1)).groupBy("itemid", "date")
        closing_rows = closing_rows.agg(
            F.max("change_no").alias("seq"), *max_by_columns("change_no", *FILL_COLUMNS)
        )
        unrevised_log = materialize(
            exclude_revised(seeded_changes.unionByName(closing_rows), "seq")
        )
        yield daily_panel(
            unrevised_log,
            product,
            calendar.clip(stored.last_day + _ONE_DAY, None),
            has_openings=True,
        )

"""Streaming jobs that incrementally update sales aggregates and forecasts from the change log.

``seq`` must increase across micro-batches; dates may be arbitrarily late. Each micro-batch looks up
categories in the latest snapshot in ``store`` and publishes to ``output``. The leaderboard and the
forecasts are updated from the items that are in the micro-batch or were recategorized.

A micro-batch may also contain retractions (see ``corrections``). When a stream's own state is not enough to apply
them, it rereads the affected dates or items from the change log in ``store``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats.functions.aggregates import min_by_columns
from shelfstats.operators import forecast, runs
from shelfstats.operators.calendar import Calendar, list_dates, list_weeks
from shelfstats.operators.corrections import Correction, is_retraction, has_retractions
from shelfstats.operators.rankings import merge_board
from shelfstats.operators.sales import first_changes_to_facts, build_item_facts
from shelfstats.operators.series import aggregate_daily_counters
from shelfstats.sources import schemas, tables
from shelfstats.sources.landing import stream_table
from shelfstats.sources.layers import read_latest_rows, replace_groups, upsert_rows
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store
from shelfstats.streaming.categories import (
    get_affected_categories,
    track_category_changes,
    has_category_changed,
    items_of,
)
from shelfstats.streaming.sink import (
    add_to_daily_totals,
    add_to_item_totals,
    clear_daily_totals,
    deduplicate_across_batches,
    start_file_commit_sink,
    start_commit_sink,
)

DAILY_SALES = "category_daily_sales"
LEADERBOARD = "best_sellers"
FORECASTS = "category_forecasts"

_DAILY_SALES_LOOKUP = "category_daily_sales_directory"
_ITEM_SALES = "item_sales"
_LEADERBOARD_LOOKUP = "best_sellers_directory"
_RECENT_COUNTERS = "recent_counters"
_CATEGORY_STEPS = "category_steps"
_FORECAST_LOOKUP = "category_forecasts_directory"


def stream_facts(commit: Commit, stream_name: str, batch_df: DataFrame) -> DataFrame:
    """Extract facts from a change-log micro-batch. Each is emitted once, and again as ``withdrawn`` if retracted.

    Item-days already seen are tracked under ``stream_name``. A row that the feed explicitly flags as a first change
    gets its own deduplication key, since its item-day may have been seen before.
    """
    opens_day = F.col("opens_day")
    dedup_keys = {
        "named_seq": F.when(opens_day, F.col("seq")),
        "withdrawn": is_retraction(),
    }
    candidates = batch_df.filter(opens_day | opens_day.isNull()).withColumns(
        {**dedup_keys, "day": F.unix_date("date")}
    )
    aggs = *min_by_columns("seq", "itemsoldcntshow", "previous_sold", "price"), F.min(
        "seq"
    ).alias("seq")
    first_changes = deduplicate_across_batches(
        commit, stream_name, candidates, ["itemid", *dedup_keys], "day", *aggs
    )
    return first_changes_to_facts(
        first_changes.withColumn("date", F.date_from_unix_date("day")).drop("day")
    )


def start_daily_sales(
    store: Store, output: Store, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals per date and category; read them with :func:`read_daily_sales`.

    A sale is attributed to its item's category at processing time. That attribution is not stored, so a date with a
    retracted sale is recomputed from the change log using the categories in effect at the time of the retraction.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        facts = stream_facts(commit, DAILY_SALES, batch_df)
        if retracted_dates := list_dates(facts.filter(is_retraction())):
            correction = Correction.of(facts, tables.scan_changes(store.latest()))
            clear_daily_totals(commit, DAILY_SALES, "date", retracted_dates)
            valid_changes = correction.earlier.filter(
                F.col("date").isin(retracted_dates)
            ).drop("previous_price")
            facts = materialize(correction.continued(build_item_facts(valid_changes)))
        item_categories = track_category_changes(
            commit, _DAILY_SALES_LOOKUP, store.latest(), facts
        ).dropna(subset="category")
        increments = facts.join(item_categories, "itemid").select(
            "date",
            "category",
            F.lit(1).alias("n_items"),
            F.col("diff_sales").alias("sales"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.col("price").alias("price_sum"),
            F.col("price").isNotNull().cast("int").alias("n_prices"),
        )
        add_to_daily_totals(
            commit, DAILY_SALES, increments, "date", "category", list_weeks(facts)
        )

    return start_commit_sink(
        output,
        DAILY_SALES,
        stream_table(store.spark, landing, schemas.LOG_FEED),
        process_batch,
        interval,
    )


def read_daily_sales(output: Store) -> DataFrame:
    """Read the fact count, units sold, revenue and average price per date and category as of the last micro-batch."""
    avg_price = F.try_divide("price_sum", "n_prices").alias("avg_price")
    return output.read(DAILY_SALES).select(
        "date", "category", "n_items", "sales", "revenue", avg_price
    )


def start_best_sellers(
    store: Store, output: Store, landing: str, interval: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain a leaderboard of the top ``k`` items by sales in each category; read it with :func:`read_board`.

    Running totals are stored for all items, net of retracted sales. Items in a micro-batch are ranked against the
    existing leaderboard of their categories. A category is fully reranked only if an item on its leaderboard has a
    retracted sale or was recategorized, or if ``k`` has changed.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        facts = stream_facts(commit, LEADERBOARD, batch_df)
        sign = F.when(is_retraction(), -1).otherwise(1)
        increments = facts.select(
            "itemid", (sign * F.col("diff_sales")).alias("sales"), sign.alias("n_facts")
        )
        add_to_item_totals(commit, _ITEM_SALES, increments)
        item_categories = track_category_changes(
            commit, _LEADERBOARD_LOOKUP, store.latest(), facts
        )
        categories = get_affected_categories(item_categories)
        candidates = item_categories.select("category", "itemid")
        leaderboard = read_latest_rows(commit, LEADERBOARD, among=categories)
        invalidated_items = (
            item_categories.filter(has_category_changed())
            .select("itemid")
            .union(facts.filter(is_retraction()).select("itemid"))
        )
        if (
            rerank_categories := _find_categories_to_rerank(
                commit, leaderboard, invalidated_items, k
            )
        ) is not None:
            categories = categories.union(rerank_categories).distinct()
            candidates = materialize(
                candidates.unionByName(
                    items_of(commit, _LEADERBOARD_LOOKUP, rerank_categories)
                ).distinct()
            )
        candidates = candidates.join(
            read_latest_rows(commit, _ITEM_SALES, among=candidates), "itemid"
        )
        candidates = candidates.withColumn(
            "category", F.when(F.col("n_facts") > 0, F.col("category"))
        )
        replace_groups(
            commit, LEADERBOARD, categories, merge_board(leaderboard, candidates, k)
        )
        commit.mark(f"{LEADERBOARD}_size", k)

    return start_commit_sink(
        output,
        LEADERBOARD,
        stream_table(store.spark, landing, schemas.LOG_FEED),
        process_batch,
        interval,
    )


def read_board(output: Store) -> DataFrame | None:
    """Read each category's current best sellers, or return ``None`` before the first micro-batch."""
    return read_latest_rows(output, LEADERBOARD)


def _find_categories_to_rerank(
    commit: Commit, leaderboard: DataFrame | None, invalidated_items: DataFrame, k: int
) -> DataFrame | None:
    """Return the categories that need a full rerank because a top-``k`` position may have opened up, if any."""
    if leaderboard is None:
        return None
    if commit.marks[f"{LEADERBOARD}_size"] != k:
        return read_latest_rows(commit, LEADERBOARD).select("category").distinct()
    categories = (
        leaderboard.join(invalidated_items, "itemid", "left_semi")
        .select("category")
        .distinct()
    )
    return None if categories.isEmpty() else categories


def start_forecasts(
    store: Store,
    output: Store,
    landing: str,
    interval: str | None = None,
    window: int = forecast.WINDOW,
    horizon: int = forecast.HORIZON,
) -> StreamingQuery:
    """Maintain each category's counter forecast; read it with :func:`read_forecasts`.

    A forecast uses only the panel's last ``window + 1`` days. An item's state therefore holds only its logged days in
    that range plus the one forward-filled into it, and ``window`` cannot increase across restarts. A category's state
    is the sum of its items' deltas (see ``runs``). A micro-batch subtracts its items' old deltas and adds their new
    ones. The sums remain valid as the window advances, so no other items need to be read.

    For retractions, the affected items' deltas are recomputed from the change log. If the log's last date also moves
    back, the window covers days that are no longer in the state, so the state is rebuilt from the full log.
    """

    def process_batch(commit: Commit, changes: DataFrame) -> None:
        serialized_calendar, *previous_params = output.mark(
            f"{FORECASTS}_published", (None, window, horizon)
        )
        if window > previous_params[0]:
            raise ValueError(
                f"The state was kept for a window of {previous_params[0]} days"
            )
        before = Calendar.parse(serialized_calendar)
        update_state = (
            _apply_retractions_to_steps
            if has_retractions(changes)
            else _merge_changes_into_steps
        )
        calendar, stale_categories = update_state(
            commit, store.latest(), changes, before, window
        )
        recent_days = calendar.tail(window + 1)
        if (recent_days, [window, horizon]) != (
            before.tail(window + 1),
            previous_params,
        ):
            stale_categories = stale_categories.union(
                read_latest_rows(commit, _CATEGORY_STEPS).select("category")
            ).distinct()
        daily_series = runs.deltas_to_series(
            read_latest_rows(commit, _CATEGORY_STEPS, among=stale_categories),
            "category",
            recent_days,
        )
        _, forecasts = forecast.forecast_categories(
            forecast.unpivot_measures(daily_series, ["itemsoldcntshow"]),
            window,
            horizon,
        )
        replace_groups(commit, FORECASTS, stale_categories, forecasts.drop("measure"))
        commit.mark(f"{FORECASTS}_published", (calendar.as_text(), window, horizon))

    return start_file_commit_sink(
        output, FORECASTS, landing, schemas.LOG_FEED, process_batch, interval
    )


def read_forecasts(output: Store) -> DataFrame | None:
    """Read each category's current forecasts, or return ``None`` before the first micro-batch."""
    return read_latest_rows(output, FORECASTS)


def _merge_changes_into_steps(
    commit: Commit, store: Store, changes: DataFrame, before: Calendar, window: int
) -> tuple[Calendar, DataFrame]:
    """Merge log rows into per-item daily counters. Return the log's calendar and the categories whose sums changed."""
    calendar = Calendar.of(changes).union(before)
    item_categories = track_category_changes(commit, _FORECAST_LOOKUP, store, changes)
    window_start = F.date_sub(calendar.last, window)
    old_counters = read_latest_rows(commit, _RECENT_COUNTERS, among=item_categories)
    new_counters = aggregate_daily_counters(
        changes, read_latest_rows(commit, _RECENT_COUNTERS, among=changes)
    )
    upsert_rows(
        commit, _RECENT_COUNTERS, runs.filter_days_since(new_counters, window_start)
    )
    return calendar, _replace_item_contributions(
        commit, item_categories, old_counters, window_start
    )


def _apply_retractions_to_steps(
    commit: Commit, store: Store, delivered: DataFrame, before: Calendar, window: int
) -> tuple[Calendar, DataFrame]:
    """Like :func:`_merge_changes_into_steps`, but for micro-batches that contain retractions."""
    correction = Correction.of(delivered, tables.scan_changes(store))
    corrected_log = correction.continued(correction.earlier)
    calendar = Calendar.of(corrected_log)
    if calendar.last_day != calendar.union(before).last_day:
        for table in (_RECENT_COUNTERS, _CATEGORY_STEPS, FORECASTS):
            commit.drop_partitions(table, lambda _: True)
        return _merge_changes_into_steps(commit, store, corrected_log, calendar, window)
    affected_items = correction.items
    window_start = F.date_sub(calendar.last, window)
    item_categories = track_category_changes(
        commit, _FORECAST_LOOKUP, store, affected_items
    )
    old_counters = read_latest_rows(commit, _RECENT_COUNTERS, among=item_categories)
    new_counters = aggregate_daily_counters(
        correction.continued(correction.earlier_of_items())
    )
    replace_groups(
        commit,
        _RECENT_COUNTERS,
        affected_items,
        runs.filter_days_since(new_counters, window_start),
    )
    return calendar, _replace_item_contributions(
        commit, item_categories, old_counters, window_start
    )


def _replace_item_contributions(
    commit: Commit,
    item_categories: DataFrame,
    old_counters: DataFrame | None,
    window_start: Column,
) -> DataFrame:
    """Replace the items' old deltas in the category sums with their current ones. Return the affected categories."""

    def compute_deltas(counters: DataFrame, category_col: str) -> DataFrame:
        items = item_categories.select(
            "itemid", F.col(category_col).alias("category")
        ).dropna()
        return (
            runs.delta_encode_counters(counters, window_start)
            .join(items, "itemid")
            .drop("itemid")
        )

    deltas = compute_deltas(
        read_latest_rows(commit, _RECENT_COUNTERS, among=item_categories), "category"
    )
    categories = get_affected_categories(item_categories)
    if old_counters is not None:
        old_sums = read_latest_rows(commit, _CATEGORY_STEPS, among=categories)
        deltas = deltas.unionByName(
            runs.negate_deltas(compute_deltas(old_counters, "old_category"))
        ).unionByName(old_sums)
    replace_groups(
        commit,
        _CATEGORY_STEPS,
        categories,
        runs.sum_deltas(deltas, "category", window_start),
    )
    return categories

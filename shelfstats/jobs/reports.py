"""Jobs that publish report tables.

Each job reads a single version of ``store`` and atomically overwrites its tables in ``output``, which
is also a store and may be the same one. Single-term reports are written to separate tables prefixed
with ``term_``, where they overwrite only that term's partition.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.functions.dates import DateLike
from shelfstats.jobs.tracking import track_observations
from shelfstats.operators import forecast, periods, rankings, sales
from shelfstats.operators.calendar import Gaps
from shelfstats.operators.runs import build_item_runs
from shelfstats.operators.series import item_series
from shelfstats.operators.skew import RangeSlicer, skew_join
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.operators.watchlist import (
    flag_tracked_items,
    keep_tracked,
    reported_categories,
)
from shelfstats.sources import tables
from shelfstats.sources.scratch import materialize
from shelfstats.sources.sizes import estimate_size_bytes
from shelfstats.sources.store import Commit, Store

# Logs of at least this size are pre-filtered to the tracked items if those are below this fraction of all items.
# Neither threshold affects the results.
PICKING_BYTES = 32 * 2**20
PICKING_SHARE = 0.25

_FOR_ONE_TERM = "term_"
_FACT_COLUMNS = (
    "seq",
    "itemid",
    "date",
    "itemsoldcntshow",
    "price",
    "diff_sales",
    "revenue",
)


def refresh_dashboard(store: Store, output: Store) -> None:
    """Publish ``category_sales``, ``daily_sales``, ``daily_price`` and ``top_products``."""
    products = tables.scan_products(store)
    facts = materialize(
        sales.build_item_facts(tables.scan_changes(store)).select(
            "itemid", "date", "price", "diff_sales"
        )
    )
    # Keep the null-category group, since uncategorized items count towards daily sales.
    daily_df = materialize(
        sales.with_item_details(facts, products)
        .groupBy("date", "category")
        .agg(F.sum("diff_sales").alias("diff_sales"), F.avg("price").alias("price"))
    )
    categorized_df = daily_df.filter(F.col("category").isNotNull())
    with output.commit() as commit:
        commit.replace(
            "category_sales",
            categorized_df.groupBy("category").agg(F.sum("diff_sales").alias("sales")),
        )
        commit.replace("daily_sales", sales.sum_sales_by_day(daily_df))
        commit.replace(
            "daily_price", categorized_df.select("date", "category", "price")
        )
        commit.replace("top_products", rankings.top_products(facts, products))


def refresh_category_tracker(
    store: Store, output: Store, as_of: DateLike = None, term: str | None = None
) -> None:
    """Publish ``tracker_cards``, ``tracker_daily_sales`` and ``tracker_top_sales``, for all tracked terms or one."""
    with output.commit() as commit:
        _write_tracker(commit, _ReportScope(store, term), as_of)


def refresh_future_trends(
    store: Store,
    output: Store,
    window: int = forecast.WINDOW,
    horizon: int = forecast.HORIZON,
    term: str | None = None,
) -> None:
    """Publish ``trend_history``, ``trend_forecasts`` and ``trend_top_items``, for all tracked terms or one."""
    with output.commit() as commit:
        _write_trends(commit, _ReportScope(store, term), window, horizon)


def report_on_term(
    store: Store,
    output: Store,
    term: str,
    as_of: DateLike = None,
    window: int = forecast.WINDOW,
    horizon: int = forecast.HORIZON,
) -> None:
    """Publish both the tracker and trend reports for one term, filtering the log only once."""
    scope = _ReportScope(store, term)
    with output.commit() as commit:
        _write_tracker(commit, scope, as_of)
        _write_trends(commit, scope, window, horizon)


def read_term_reports(output: Store, name: str) -> DataFrame:
    """Read the report table ``name`` for all terms that have a single-term report."""
    return output.read(f"{_FOR_ONE_TERM}{name}").drop("term_key")


class _ReportScope:
    """The inputs of a report on either all tracked terms or a single term, which need not be tracked.

    For a single term, or a watchlist that covers a small fraction of all items, the log is pre-filtered to the
    matching items. Dates always come from the full log, so the filter does not affect the results.
    """

    def __init__(self, store: Store, term: str | None):
        self.term = term
        self.whole_log = self.changes = tables.scan_changes(store)
        self.product = tables.scan_products(store)
        items = get_first_row_per_item(self.product, "seq", "category", "name")
        if term is None:
            self.watchlist = tables.scan_watchlist(store)
            if estimate_size_bytes(self.whole_log) >= PICKING_BYTES:
                self._pick_tracked_if_few(items)
        else:
            self.watchlist = store.spark.range(1).select(F.lit(term).alias("term"))
            # A tracker card may refer to a category that differs from its term in case.
            self._pick(
                materialize(
                    sales.lookup_category(items, term).union(
                        sales.filter_category(items, term)
                    )
                )
            )

    def _pick_tracked_if_few(self, items: DataFrame) -> None:
        categories = reported_categories(self.product, self.watchlist)
        if (
            categories.agg(sum_or_zero("n_rows")).first()[0]
            < PICKING_SHARE * self.product.count()
        ):
            slicer = RangeSlicer(self.product, ["category"], ["itemid"])
            self._pick(
                materialize(
                    slicer.join(items, categories.select("category"), "left_semi")
                )
            )

    def _pick(self, items: DataFrame) -> None:
        self.product, item_ids = items, items.select("itemid").distinct()
        self.changes = materialize(
            skew_join(
                self.whole_log, item_ids, "itemid", spread_by="seq", how="left_semi"
            )
        )

    def publish(self, commit: Commit, name: str, df: DataFrame) -> DataFrame:
        """Overwrite this scope's rows in a table and return them as read back from storage."""
        if self.term is None:
            commit.replace(name, df)
            return commit.read(name)
        name = f"{_FOR_ONE_TERM}{name}"
        term_key = f"t{hashlib.sha256(self.term.encode()).hexdigest()[:32]}"
        commit.drop_partitions(
            name, lambda partition: partition["term_key"] == term_key
        )
        commit.append(
            name, df.withColumn("term_key", F.lit(term_key)), partition_by=["term_key"]
        )
        return commit.read(name).filter(F.col("term_key") == term_key).drop("term_key")


def _write_tracker(commit: Commit, scope: _ReportScope, as_of: DateLike) -> None:
    items = flag_tracked_items(scope.product, scope.watchlist)
    facts = materialize(
        sales.build_item_facts(scope.changes)
        .select(*_FACT_COLUMNS)
        .join(items, "itemid")
    )
    daily_df = materialize(sales.summarize_categories_daily(facts))
    comparison = periods.compare_periods(daily_df, scope.whole_log, as_of)
    reports = {
        "tracker_cards": periods.compute_category_kpis(
            sales.category_totals(facts), comparison, scope.watchlist
        ),
        "tracker_daily_sales": _rename_category_to_term(
            keep_tracked(daily_df, scope.watchlist)
        ).select("term", "date", "sales"),
        "tracker_top_sales": _rename_category_to_term(
            rankings.rank_within_categories(facts.filter("tracked"))
        ),
    }
    for name, df in reports.items():
        scope.publish(commit, name, df)


def _write_trends(
    commit: Commit, scope: _ReportScope, window: int, horizon: int
) -> None:
    tracked_ids = (
        flag_tracked_items(scope.product, scope.watchlist)
        .filter("tracked")
        .select("itemid")
    )
    gaps = Gaps.of(scope.whole_log)
    series_df = materialize(
        item_series(gaps.close(scope.changes), gaps.closed_calendar, only=tracked_ids)
    )
    history, _ = forecast.forecast_categories(
        gaps.reopen(forecast.build_category_series(series_df, scope.product)), window
    )
    history = scope.publish(commit, "trend_history", _rename_category_to_term(history))
    scope.publish(
        commit,
        "trend_forecasts",
        forecast.forecast_linear(history, ["term", "measure"], horizon),
    )
    if gaps.stretches:
        series_df = build_item_runs(scope.changes, gaps.calendar, only=tracked_ids)
    candidates = forecast.build_forecast_candidates(
        series_df, scope.product, ["price"], window, horizon
    )
    scope.publish(
        commit,
        "trend_top_items",
        _rename_category_to_term(forecast.top_forecast_items(candidates)),
    )


def catch_up_and_report(store: Store, output: Store, observations: DataFrame) -> None:
    """Process pending observations, then publish ``category_totals`` from the updated log.

    ``new_sales`` is the portion of each category's sales added by this call.
    """
    version_before = store.version
    track_observations(store, observations)
    first_new_seq = (
        store.read_added(tables.LOG, version_before).agg(F.min("seq")).first()[0]
    )
    new_sales = sum_or_zero(
        F.when(F.col("seq") >= first_new_seq, F.col("diff_sales"))
    ).alias("new_sales")
    facts = sales.build_sales_facts(
        tables.scan_changes(store), tables.scan_products(store)
    )
    output.publish("category_totals", sales.category_totals(facts, new_sales))


def _rename_category_to_term(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("category", "term")

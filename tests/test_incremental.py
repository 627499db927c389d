"""Incrementally updated tables match a full rebuild, and unchanged data is not rewritten."""

import datetime
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfstats import cli
from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.jobs import backfill, incremental, log_upkeep
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.forecast import item_moving_average
from shelfstats.operators.panel import daily_panel, summarize_months
from shelfstats.operators.sales import build_item_facts
from shelfstats.operators.series import (
    counter_series,
    item_series,
    build_series_for_range,
)
from shelfstats.operators.skew import SLICE_ROWS_SETTING
from shelfstats.sources import tables
from shelfstats.sources.folder import read_table
from shelfstats.sources.store import Store
from tests.compare import assert_same_rows
from tests.rows import day, table, values


def test_incremental_weekly_sales_match_full_rebuild(spark, output, awkward_dir):
    log = read_table(spark, awkward_dir, "product_changes")
    for predicate in (
        "seq < 20",
        "seq BETWEEN 20 AND 4001",
        "seq BETWEEN 20 AND 4001",
        "seq > 3000",
    ):
        incremental.update_weekly_sales(output, log.filter(predicate))
    by_week = build_item_facts(log).groupBy(
        "itemid", F.date_sub("date", F.weekday("date")).alias("week_start")
    )
    expected = by_week.agg(
        F.count("*").alias("n_days"),
        F.sum("diff_sales").alias("sales"),
        sum_or_zero("revenue").alias("revenue"),
    )
    assert_same_rows(incremental.read_weekly_sales(output), expected)


def test_weekly_update_keeps_dropped_days_excluded_and_skips_unchanged_weeks(
    spark, output
):
    rows = [(day(1), 5), (day(8), -1), (day(8), 50), (day(9), 2)]
    log = table(spark, "product_changes", "date itemsoldcntshow", rows)
    incremental.update_weekly_sales(output, log.filter("seq <= 2"))
    incremental.update_weekly_sales(output, log)
    assert values(incremental.read_weekly_sales(output), "week_start n_days sales") == [
        (day(1), 1, 5),
        (day(8), 1, 2),
    ]
    assert values(
        output.read_added(incremental.WEEKLY_SALES, since_version=1), "week_start"
    ) == [day(8)]


STORED_ROWS = [
    (1, day(2), 1.0),
    (1, day(3), 2.0),
    (1, day(3), 3.0),
    (1, day(6), None),
    (2, day(5), 4.0),
    (3, day(2), None),
]


def _make_change_log(spark, rows: list[tuple]):
    rows_with_counter = [(*row, 10 * index) for index, row in enumerate(rows)]
    return table(
        spark, "product_changes", "itemid date price itemsoldcntshow", rows_with_counter
    )


@pytest.mark.parametrize(
    ("appended", "n_rows_written"),
    [
        pytest.param([(1, day(9), None)], 3 * 3, id="new days after a gap"),
        pytest.param([(4, day(7), 9.0)], 3 + 6, id="a new item"),
        pytest.param(
            [(1, day(4), 9.0)], 3, id="a late row that revises a filled price"
        ),
        pytest.param(
            [(1, day(6), 9.0), (2, day(7), 1.0)],
            2 + 3,
            id="a second run on the last day",
        ),
        pytest.param([(2, day(4), 9.0)], 5, id="a late row before an item's first"),
        pytest.param([(3, day(6), 9.0)], 5, id="an item's first price"),
        pytest.param([(2, day(1), 9.0)], 6 + 2, id="a row before the first day"),
    ],
)
def test_incremental_panel_matches_full_rebuild(
    spark, output, appended, n_rows_written
):
    log = _make_change_log(spark, STORED_ROWS + appended)
    product = table(spark, "product", "itemid", [(1,), (4,)])
    for increment in (log.filter(F.col("seq") <= len(STORED_ROWS)), log, log):
        incremental.update_panel(output, increment, product)
    assert_same_rows(incremental.read_panel(output), daily_panel(log, product))
    assert (
        output.read_added(incremental.PANEL, since_version=1).count() == n_rows_written
    )
    assert output.version == 2


def test_panel_update_avoids_extra_log_scan_for_bounds(spark, output, tmp_path, scans):
    _make_change_log(
        spark, [*STORED_ROWS, (1, day(9), None), (4, day(7), 9.0)]
    ).write.parquet(path := str(tmp_path / "log"))
    log = spark.read.parquet(path)
    product = table(spark, "product", "itemid", [(1,)])
    incremental.update_panel(
        output, log.filter(F.col("seq") <= len(STORED_ROWS)), product
    )
    scans.clear()
    incremental.update_panel(output, log, product)
    assert not any(location.endswith(path) for location in scans["fetch"])
    # One scan each to aggregate the rows per item, store them, and fill the new days.
    assert sum(location.endswith(path) for location in scans["write"]) == 3


def test_panel_update_handles_empty_increments_duplicates_and_null_keys(spark, output):
    stored = [(1, day(2), None), (2, day(2), 2.0), (2, day(2), 2.0), (2, None, 5.0)]
    log = _make_change_log(
        spark, [*stored, (1, None, 7.0), (None, day(3), 8.0), (3, None, 9.0)]
    )
    for increment in (log.limit(0), log.filter(F.col("seq") <= len(stored)), log):
        incremental.update_panel(
            output, increment, table(spark, "product", "itemid", [(1,)])
        )
    assert values(incremental.read_panel(output), "itemid date change_no price") == [
        (None, day(3), 1, 8.0),
        (1, day(2), 1, None),
        (1, day(3), 0, 7.0),
        (2, day(2), 1, 2.0),
        (2, day(2), 2, 2.0),
        (2, day(3), 0, 2.0),
        (3, day(3), 0, 9.0),
    ]


def test_category_changes_apply_to_all_days_and_superseded_rows_are_compacted(
    spark, output
):
    log = _make_change_log(spark, STORED_ROWS)
    row_counts = []
    for item_categories in ([(1, "a")], [(1, "a"), (2, "c")], [(2, "c")]):
        product = table(spark, "product", "itemid category", item_categories)
        incremental.update_panel(output, log, product)
        assert_same_rows(incremental.read_panel(output), daily_panel(log, product))
        row_counts.append(output.read(incremental.PANEL).count())
    assert row_counts == [16, 16 + 5, 16]


def test_rolled_back_rows_are_removed_from_weekly_sales_and_panel(spark, tmp_path):
    store = tables.create_store(spark, str(tmp_path))
    log = _make_change_log(spark, [*STORED_ROWS, (4, day(9), 9.0), (1, day(4), 9.0)])
    log_upkeep.append_to_log(store, log)
    for command in (
        "update-weekly-sales",
        "update-panel",
        "undo --from-seq 7",
        "update-weekly-sales",
        "update-panel",
    ):
        cli.main([*command.split(), "--store", store.root])
    store = store.latest()
    assert_same_rows(
        incremental.read_panel(store),
        daily_panel(log.filter("seq < 7"), tables.scan_products(store)),
    )
    assert values(incremental.read_weekly_sales(store), "itemid sales") == [
        (1, 40),
        (2, 40),
        (3, 50),
    ]
    cli.main(["update-weekly-sales", "--store", store.root])
    assert store.latest().version == store.version


def test_backfill_overwrites_only_its_range_and_preserves_values(spark, store, output):
    log = tables.scan_changes(store)
    product = tables.scan_products(store)
    mid_date = Calendar.of(log).first_day + datetime.timedelta(20)
    backfill.backfill_panel(store, output)
    backfill.backfill_panel(store, output, mid_date, mid_date)
    assert_same_rows(output.read(backfill.PANEL), daily_panel(log, product))
    assert_same_rows(
        output.read(backfill.SERIES), item_moving_average(counter_series(log))
    )
    for name in (backfill.PANEL, backfill.SERIES):
        assert set(values(output.read_added(name, since_version=1), "date")) == {
            mid_date
        }


@pytest.fixture
def log_scans(spark, monkeypatch) -> list[list[str]]:
    """Record the dates in the pushed-down filters of each scan of the adopted log, across all jobs."""
    scans = []

    def spy_on(cls: type, action: str, get_df) -> None:
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plan = spark._jvm.PythonSQLUtils.explainString(
                get_df(self)._jdf.queryExecution(), "formatted"
            )
            nodes = (
                node for node in plan.split("\n\n") if "product_changes.parquet" in node
            )
            scans.extend(re.findall(r"\(date,([0-9-]+)\)", node) for node in nodes)
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on(type(spark.range(0)), "collect", lambda df: df)
    return scans


def test_backfill_scans_full_log_only_for_first_range(store, output, log_scans):
    backfill.backfill_panel(store, output, day(61), day(62))
    assert log_scans == [[], [str(day(57)), str(day(62))]]
    log_scans.clear()
    backfill.backfill_panel(store, output.latest(), day(38), day(44))
    assert log_scans == [[str(day(29)), str(day(44))]]


def test_backfill_avoids_extra_scans_for_counts_and_dates(
    spark, output, tmp_path, scans
):
    store = tables.create_store(spark, str(tmp_path / "store"))
    log_upkeep.append_to_log(store, _make_change_log(spark, STORED_ROWS))
    scans.clear()
    backfill.backfill_panel(store, output, day(3), day(5))
    summarize_months(output.read(backfill.PANEL), output.read(backfill.SERIES))
    assert scans["write"] and not scans["fetch"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param([], [], id="an empty log"),
        pytest.param([(1, None, 1.0)], [], id="no dated row"),
        pytest.param(
            [
                (1, day(2), 1.0),
                (1, day(2), 1.0),
                (None, day(3), 2.0),
                (2, day(3), None),
            ],
            [(1, day(2), day(3), 3, 20, 1.0), (2, day(2), day(3), 2, 60, None)],
            id="repeats and nulls",
        ),
    ],
)
def test_backfill_handles_edge_case_logs_and_empty_ranges(
    spark, output, tmp_path, rows, expected
):
    store = tables.create_store(spark, str(tmp_path / "store"))
    with store.commit() as commit:
        tables.append_changes(commit, _make_change_log(spark, rows))
    backfill.backfill_panel(store, output)
    backfill.backfill_panel(store, output, day(30), day(31))
    months = summarize_months(output.read(backfill.PANEL), output.read(backfill.SERIES))
    assert (
        values(months, "itemid first_date last_date n_rows counter_sum mean_price")
        == expected
    )


def test_backfill_reflects_appended_and_rolled_back_rows(spark, output, tmp_path):
    weekly_rows = [
        (item, day(7 * date.day), price) for item, date, price in STORED_ROWS
    ]
    log = _make_change_log(
        spark, [*weekly_rows, (1, day(29), 9.0), (3, day(60), 8.0), (4, day(61), 7.0)]
    )
    store = tables.create_store(spark, str(tmp_path / "store"))

    def assert_backfilled(date_range: Calendar) -> None:
        backfill.backfill_panel(
            store, output, date_range.first_day, date_range.last_day
        )
        full_log = tables.scan_changes(store)
        in_range = F.col("date").between(date_range.first, date_range.last)
        panel = daily_panel(full_log, tables.scan_products(store))
        averages = item_moving_average(counter_series(full_log))
        assert_same_rows(
            output.read(backfill.PANEL).filter(in_range), panel.filter(in_range)
        )
        assert_same_rows(
            output.read(backfill.SERIES).filter(in_range), averages.filter(in_range)
        )

    log_upkeep.append_to_log(store, log.filter("seq <= 6"))
    assert_backfilled(Calendar(day(27), day(28)))
    log_upkeep.append_to_log(store, log)
    assert_backfilled(Calendar(day(54), day(55)))
    assert set(values(output.read_added(backfill.CLOSING_VALUES, 1), "week_start")) == {
        day(29),
        day(36),
        day(57),
    }
    log_upkeep.rollback_changes(store, 7)
    assert_backfilled(Calendar(day(41), day(55)))


def test_item_series_for_range_matches_slice_of_full_series(spark):
    series = build_series_for_range(
        item_series, _make_change_log(spark, STORED_ROWS), Calendar(day(3), day(4))
    )
    assert values(series, "itemid first_date itemsoldcntshow price") == [
        (1, day(3), [30, 20], [5.0, 3.0]),
        (2, day(3), [40, 40], [4.0, 4.0]),
        (3, day(3), [50, 50], [None, None]),
    ]


def test_backfill_writes_filled_days_without_shuffle(store, output, write_plans):
    backfill.backfill_panel(store, output, day(38), day(44))
    for name in (backfill.PANEL, backfill.SERIES):
        downstream_plan, generate_node, _ = write_plans[name][0].partition("Generate")
        assert generate_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize("limit", [2**59, 2**63])
def test_backfill_orders_week_by_date_first_with_extreme_seq_values(
    spark, output, tmp_path, limit
):
    rows = [
        (limit - 1, day(6), 1.0),
        (-limit, day(7), 2.0),
        (1 - limit, day(7), 3.0),
        (0, day(20), 4.0),
    ]
    store = tables.create_store(spark, str(tmp_path / "store"))
    log_upkeep.append_to_log(
        store, table(spark, "product_changes", "seq date price", rows)
    )
    backfill.backfill_panel(store, output, day(19), day(20))
    assert values(output.read(backfill.PANEL), "price", "date") == [3.0, 4.0]


@pytest.mark.parametrize("has_many_revised", [False, True])
def test_panel_is_shuffled_only_when_revised_items_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, write_plans, has_many_revised
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "8")
    if has_many_revised:
        monkeypatch.setattr(incremental, "_MOST_ITEMS_TO_BROADCAST", 0)
    log = _make_change_log(
        session, [*STORED_ROWS, *30 * [(1, day(4), 9.0)], (4, day(7), 8.0)]
    )
    output = Store(session, str(tmp_path))
    product = table(session, "product", "itemid", [(1,), (4,)])
    for increment in (log.filter(F.col("seq") <= len(STORED_ROWS)), log):
        incremental.update_panel(output, increment, product)
    panel = incremental.read_panel(output)
    assert "Exchange" not in write_plans[incremental.PANEL][0].partition("Generate")[0]
    assert (
        "Exchange hashpartitioning"
        in panel._jdf.queryExecution().executedPlan().toString()
    ) == has_many_revised
    assert_same_rows(panel, daily_panel(log, product))

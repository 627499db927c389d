"""Check the physical plan properties that queries need in order to scale."""

import re

import pytest

from shelfstats.operators import sales
from shelfstats.operators.panel import daily_panel
from shelfstats.operators.skew import SLICE_ROWS_SETTING
from shelfstats.plans import catalog
from shelfstats.sources.folder import read_tables

QUERIES = catalog.get_queries()


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session that plans as if tables were large: auto-broadcast is off and the skew threshold is low."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(SLICE_ROWS_SETTING, "64")
    return session


@pytest.fixture
def plan_of(at_scale, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](at_scale, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("classify_responses", 1),
        ("extract_listings", 1),
        ("normalize_listings", 1),
        ("item_forecast", 2),
        ("item_moving_average", 2),
        ("item_forecast_backtest", 2),
        ("item_smoothed_forecast", 2),
        ("forecast_window_selection", 2),
        ("corrected_item_sales", 2),
        ("sales_spikes", 2),
        ("category_totals", 4),
        ("price_elasticity", 4),
        ("weekly_revenue_bridge", 4),
        ("advertised_discount_audit", 3),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert plan.count("Exchange hashpartitioning") == n_shuffles


def test_category_totals_use_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("category_totals")
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "category" in read_schemas and not re.search(
        "name|previous_price|discount", read_schemas
    )
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["log_chain_breaks"])
def test_row_level_windows_are_partitioned_by_slice(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all("_slice" in window for window in windows)


def test_fill_scans_full_log_once_and_rescans_only_skewed_items(
    at_scale, awkward_dir, capsys
):
    log, product = read_tables(at_scale, awkward_dir, "product_changes", "product")
    for filled in (
        daily_panel(log, product),
        QUERIES["filled_log_prices"](at_scale, awkward_dir),
    ):
        filled.explain()
        scans = [
            line
            for line in capsys.readouterr().out.splitlines()
            if "product_changes.parquet" in line
        ]
        assert [
            bool(re.search(r"PushedFilters: .*(In|EqualTo)\(itemid", scan))
            for scan in scans
        ] == [False, True]


def test_forecast_arrays_are_computed_once_per_item(plan_of):
    plan = plan_of("top_forecast_items")
    assert plan.count("array_distinct") == plan.count("array_repeat") == 1

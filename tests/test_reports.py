"""Tests for the detail tables that report jobs publish alongside their main table."""

from shelfstats.jobs import reports
from shelfstats.plans.forecasts import CATEGORY_FORECAST_SQL, TOP_FORECAST_ITEMS_SQL
from shelfstats.plans.sales import TRACKED_DAILY_SALES_SQL
from shelfstats.sources.store import Store
from shelfstats.sources.tables import create_store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import day, make_data_dir, values

_DETAIL_TABLES = (
    "tracker_daily_sales",
    "tracker_top_sales",
    "trend_history",
    "trend_forecasts",
    "trend_top_items",
)


def _filter_to_tracked_terms(sql: str) -> str:
    return f"SELECT * RENAME (category AS term) FROM ({sql}) WHERE category IN (SELECT term FROM watchlist)"


def test_trends_refresh_publishes_forecasts_and_top_items_in_one_commit(
    store, output, awkward_dir
):
    reports.refresh_future_trends(store, output)
    assert output.version == 1
    top_by_price_sql = (
        _filter_to_tracked_terms(TOP_FORECAST_ITEMS_SQL) + " AND rank_by = 'price'"
    )
    assert_matches_sql(
        output.read("trend_forecasts"),
        _filter_to_tracked_terms(CATEGORY_FORECAST_SQL),
        awkward_dir,
    )
    assert_matches_sql(output.read("trend_top_items"), top_by_price_sql, awkward_dir)


def test_short_watchlist_prefilters_items_without_changing_results(
    sliced, tmp_path, monkeypatch
):
    # Only untracked items define the date range bounds, and the "lamps" KPI card maps to the category "Lamps".
    log = [
        (9, day(1), 1),
        (1, day(2), 4),
        (1, day(3), 9),
        (2, day(3), 6),
        (3, day(4), 2),
        (9, day(8), 3),
    ]
    product = [
        (1, "lamps"),
        (2, "Lamps"),
        (3, None),
        (3, "lamps"),
        *((item, "mugs") for item in range(4, 40)),
    ]
    input_dir = make_data_dir(
        tmp_path,
        product_changes=("itemid date itemsoldcntshow", log),
        product=("itemid category", product),
        watchlist=("term", [("lamps",), ("desks",)]),
    )
    store = create_store(sliced, str(tmp_path / "store"), input_dir)
    unfiltered, prefiltered = (
        Store(sliced, str(tmp_path / name)) for name in ("whole", "picked")
    )
    for output, min_bytes, expected_items in [
        (unfiltered, 2**40, {1, 2, 3, 9}),
        (prefiltered, 0, {1, 2}),
    ]:
        monkeypatch.setattr(reports, "PICKING_BYTES", min_bytes)
        assert (
            set(values(reports._ReportScope(store, None).changes, "itemid"))
            == expected_items
        )
        reports.refresh_category_tracker(store, output)
        reports.refresh_future_trends(store, output)
    for name in ("tracker_cards", *_DETAIL_TABLES):
        assert_same_rows(prefiltered.read(name), unfiltered.read(name))


def test_term_report_matches_full_report_and_preserves_other_terms(
    spark, tmp_path, output
):
    # The "mugs" rows alone define the date range bounds and the two most recent dates.
    log = [
        (2, day(1), 1),
        (1, day(2), 4),
        (1, day(3), 9),
        (2, day(7), 2),
        (2, day(8), 3),
    ]
    input_dir = make_data_dir(
        tmp_path,
        product_changes=("itemid date itemsoldcntshow", log),
        product=("itemid category", [(1, "lamps"), (2, "mugs"), (2, "lamps")]),
        watchlist=("term", [("lamps",), ("mugs",)]),
    )
    store = create_store(spark, str(tmp_path / "store"), input_dir)
    reports.refresh_category_tracker(store, output)
    reports.refresh_future_trends(store, output)
    reports.refresh_category_tracker(store, output, term="lamps", as_of=day(3))
    reports.refresh_category_tracker(store, output, term="a/b = c")
    reports.report_on_term(store, output, "lamps")

    cards = reports.read_term_reports(output, "tracker_cards")
    assert values(cards, "term sales_text") == [
        ("a/b = c", "Not Available"),
        ("lamps", "13.00"),
    ]
    assert values(cards, "sales_change") == [None, None]
    for name in _DETAIL_TABLES:
        assert_same_rows(
            reports.read_term_reports(output, name),
            output.read(name).filter("term = 'lamps'"),
        )

"""Test the catalog queries on small tables with hand-computed results. Dates are written as day numbers."""

import datetime

import pytest

from shelfstats.operators.panel import backward_fill
from shelfstats.plans import catalog
from tests.rows import make_response_body, day, make_data_dir, table, values

QUERIES = catalog.get_queries()

LOG_COLUMNS = "itemid date previous_sold itemsoldcntshow previous_price price"
MARKET_TABLES = {
    "product_changes": (
        LOG_COLUMNS,
        [
            (1, 1, 10, 12, 10, 10),
            (1, 1, 12, 15, 10, 12),  # second change on the same day
            (2, 2, 0, 10, 20, None),
            (1, 3, 15, 12, 12, 12),  # product return
            (4, 3, 0, 1, 5, 5),  # not in the snapshot
            (1, 7, 12, 20, 12, 8),  # a Sunday
            (3, 8, 6, 6, 5, 4),
            (1, 7, 12, 20, 12, 8),  # duplicate row
        ],
    ),
    "product": (
        "itemid category name price itemsoldcntshow",
        [
            (1, "lamps", "Desk", 8, 20),
            (2, "lamps", "Floor", None, 10),
            (3, "mugs", "Mug", 4, 0),
            (1, "mugs", "Desk again", 99, 99),
            (5, None, "Unfiled", 1, 1),
        ],
    ),
    "watchlist": ("term", [("lamps",), ("Mugs",)]),
}
LAMPS = ("itemid", [(item,) for item in range(1, 13)])


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables (default: MARKET_TABLES) and assert the selected columns match the expected rows."""

    def convert_dates(columns: str, rows: list[tuple]) -> tuple[str, list[tuple]]:
        names = columns.split()
        return columns, [
            tuple(
                day(cell) if name == "date" else cell for name, cell in zip(names, row)
            )
            for row in rows
        ]

    def to_day_number(value):
        return (value - day(0)).days if isinstance(value, datetime.date) else value

    def assert_query_result(
        query: str, columns: str, expected: list[tuple], **tables
    ) -> list[tuple]:
        data_dir = make_data_dir(
            tmp_path,
            **{
                name: convert_dates(*spec)
                for name, spec in (tables or MARKET_TABLES).items()
            }
        )
        rows = [
            tuple(map(to_day_number, row))
            for row in values(QUERIES[query](spark, data_dir), columns)
        ]
        assert rows == [pytest.approx(row) for row in expected]
        return rows

    return assert_query_result


def test_compaction_returns_net_change_per_item_and_day(check):
    expected = [
        (1, 1, 2, 10, 15, 10, 12, 10, 12, 2),
        (1, 3, 4, 15, 12, 12, 12, 12, 12, 1),
        (1, 7, 8, 12, 20, 12, 8, 8, 8, 2),
        (2, 2, 3, 0, 10, 20, None, None, None, 1),
        (3, 8, 7, 6, 6, 5, 4, 4, 4, 1),
        (4, 3, 5, 0, 1, 5, 5, 5, 5, 1),
    ]
    columns = "itemid date seq previous_sold itemsoldcntshow previous_price price low_price high_price n_changes"
    assert sum(
        row[-1] for row in check("compact_change_log", columns, expected)
    ) == len(MARKET_TABLES["product_changes"][1])


def test_end_of_week_state_uses_latest_change_or_initial_values(check):
    expected = [
        (1, 7, 8, 20, 7),
        (2, 7, None, 10, 2),
        (3, 7, 5, 6, None),
        (4, 7, 5, 1, 3),
    ]
    check("item_state_as_of", "itemid as_of price itemsoldcntshow changed_on", expected)


def test_chain_breaks_flag_missing_or_duplicate_rows_with_null_safe_equality(check):
    log = [
        (1, 1, 0, 1, 5, None),
        (1, 2, 1, 2, None, None),
        (1, 2, 1, 2, None, None),
        (1, 1, 2, 3, 5, 5),
    ]
    columns = "seq preceding_seq expected_price expected_sold replayed"
    expected = [(3, 2, None, 2, True), (4, 3, None, 2, False)]
    check("log_chain_breaks", columns, expected, product_changes=(LOG_COLUMNS, log))


def test_repaired_log_is_ordered_by_date_and_units_reconcile(check):
    log = [
        (1, 1, 10, 12, 5, 5),
        (1, 3, 12, 30, 5, 5),
        (1, 2, 30, 20, 5, 5),
        (1, 3, 12, 30, 5, 5),
    ]
    log += [(2, 1, 0, 0, None, None)]
    expected = [
        (1, 1, 1, 10, 12, False),
        (1, 2, 3, 12, 20, True),
        (1, 3, 2, 20, 30, True),
        (2, 1, 5, 0, 0, False),
    ]
    columns = "itemid change_no seq previous_sold itemsoldcntshow relinked"
    rows = check(
        "repair_change_log", columns, expected, product_changes=(LOG_COLUMNS, log)
    )
    assert sum(row[4] - row[3] for row in rows) == 30 - 10


def test_corrected_sales_count_units_above_high_water_mark_once(check):
    expected = [(1, 1, 15, 5, 2), (1, 3, 15, 0, 0), (1, 7, 20, 5, 8)]
    expected += [(2, 2, 10, 10, 10), (3, 8, 6, 0, 0), (4, 3, 1, 1, 1)]
    check(
        "corrected_item_sales",
        "itemid date high_mark corrected_units reported_units",
        expected,
    )


def test_spike_requires_four_weeks_of_history_and_over_ten_times_baseline(check):
    log = [
        *[(1, 1, 0, 56), (1, 29, 56, 76)],  # exactly ten times the baseline
        *[(2, 1, 0, 56), (2, 29, 50, 71)],
        *[
            (3, 1, 0, 900),
            (3, 30, 900, 920),
        ],  # the first sale is 29 days earlier, outside the window
        *[
            (4, 28, 0, 500),
            (5, 29, 0, 19),
        ],  # insufficient history (item 4), too few units (item 5)
    ]
    changes = ("itemid date previous_sold itemsoldcntshow", log)
    expected = [(2, 29, 21, 2, True), (3, 30, 20, 0, False)]
    check(
        "sales_spikes",
        "itemid date units baseline after_dip",
        expected,
        product_changes=changes,
    )


def test_price_intervals_merge_equal_closing_prices_and_skip_nulls(check):
    log = ("date price", [(1, 9), (1, 5), (2, None), (4, 5), (5, 0), (5, None), (9, 5)])
    expected = [(1, 5, 5), (5, 9, 0), (9, None, 5)]
    check(
        "price_history_intervals",
        "valid_from valid_to price",
        expected,
        product_changes=log,
    )


@pytest.mark.parametrize("scale", [1, 30])
def test_price_index_is_scale_invariant_geometric_mean(check, scale):
    log = [(1, 1, 10 * scale), (2, 2, 7), (1, 3, 40 * scale), (2, 3, None), (2, 4, 0)]
    expected = [(1, 0, 100), (2, 1, 100), (3, 2, 200), (4, 2, 200)]
    tables = {"product_changes": ("itemid date price", log), "product": LAMPS}
    check("category_price_index", "date n_items price_index", expected, **tables)


def test_price_cut_response_requires_full_week_before_and_after(check):
    log = [
        (1, 1, 1, 20, 20),
        (1, 7, 2, 20, 10),
        (1, 8, 4, 10, 8),
        (1, 9, 8, 8, 4),
        (1, 14, 16, 4, 4),
    ]
    log += [(2, 8, 1, None, 1)]
    changes = ("itemid date itemsoldcntshow previous_price price", log)
    columns = "itemid date cut_percent units_before units_after"
    check("price_cut_response", columns, [(1, 8, 20, 3, 28)], product_changes=changes)


@pytest.mark.parametrize("scale", [1, 30])
def test_elasticity_averages_per_item_slopes(check, scale):
    log = [
        *[
            (1, 1, 1 * scale, 8),
            (1, 2, 2 * scale, 1),
            (1, 3, None, 9),
            (1, 4, 5, 0),
        ],  # a slope of -3
        *[(2, 1, 50, 2), (2, 2, 100, 1)],  # a slope of -1
        *[(3, 1, 7, 1), (3, 2, 7, 90)],  # only one distinct price
    ]
    tables = {
        "product_changes": ("itemid date price itemsoldcntshow", log),
        "product": LAMPS,
    }
    check("price_elasticity", "n_items n_facts elasticity", [(2, 4, -2)], **tables)


def test_discount_bands_sum_counter_increases_between_consecutive_days(check):
    observations = [
        (1, 1, 0, 10),
        (1, 2, 19, 14),
        (1, 2, 50, 99),
        (1, 3, 10, 14),
        (1, 4, 10, 9),
        (1, 6, 10, 50),
    ]
    observations += [(2, 1, 0, 0), (2, 2, 20, 3)]
    columns = "band item_days n_items sales units_per_day"
    expected = [(10, 2, 1, 4, 2), (20, 1, 1, 3, 3)]
    check(
        "discount_band_sales",
        columns,
        expected,
        observations=("itemid date discount itemsoldcntshow", observations),
    )


def test_cleaning_audit_accounts_for_every_log_row(check):
    columns = "date log_rows repeat_rows negative_rows fact_rows"
    columns += " unpriced_facts uncategorized_facts fact_units net_units"
    expected = [
        (1, 2, 1, 0, 1, 0, 0, 2, 5),
        (2, 1, 0, 0, 1, 1, 0, 10, 10),
        (3, 2, 0, 1, 1, 0, 1, 1, -2),
        (7, 2, 1, 0, 1, 0, 0, 8, 16),
        (8, 1, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert all(
        row[1] == sum(row[2:5])
        for row in check("fact_cleaning_audit", columns, expected)
    )


def test_category_backtest_starts_on_sixth_day(check):
    # The lamps' daily counter totals are 37, 25, 22, 22, 22, 22, 50, 30. Forecasts: 19.6 and 16.6 from day 6, 32.6 from day 7.
    expected = [
        ("lamps", 1, 2, 16.5, -13.9, 24),
        ("lamps", 2, 1, 13.4, -13.4, 8),
        ("mugs", 1, 2, 0, 0, 0),
        ("mugs", 2, 1, 0, 0, 0),
    ]
    check(
        "category_forecast_backtest",
        "category step n_origins mae bias naive_mae",
        expected,
    )


def test_item_backtest_holds_out_last_five_days(check):
    log = (
        "itemid date itemsoldcntshow",
        [(1, 1, 10), (1, 6, 20), (1, 11, 30), (2, 6, 4), (3, 7, 9)],
    )
    expected = [(1, 60 + 3 * 10, 110, -20), (2, 20, 20, 0)]
    columns = "itemid forecasted_value actual_value forecast_error"
    check("item_forecast_backtest", columns, expected, product_changes=log)


def test_selects_smallest_window_with_lowest_mae(check):
    # Only day 16 is evaluated. With 35 units on day 15, the candidate windows forecast 70/3, 14, 10 and 5.
    log = (
        "itemid date itemsoldcntshow",
        [(1, 15, 35), (1, 16, 10), (2, 1, 14), (3, 15, 35), (3, 16, 12)],
    )
    expected = [(1, 7, 0, 4), (2, 3, 0, 0), (3, 5, 2, 2)]
    check(
        "forecast_window_selection",
        "itemid best_window best_mae default_mae",
        expected,
        product_changes=log,
    )


def test_refetches_expected_pages_without_valid_response(check):
    pages = [(1, page, 200, make_response_body()) for page in range(3, 50)] + [
        (1, 1, None, None),
        (1, 2, 200, "{"),
        (7, 1, 503, ""),
    ]
    pages += [(1, 51, 503, "")]
    tables = {
        "responses": ("term_pos page status body", pages),
        "watchlist": ("term", [("mugs",)]),
    }
    expected = [
        ("mugs", 1, "request_error"),
        ("mugs", 2, "bad_json"),
        ("mugs", 50, "not_landed"),
    ]
    check("pages_to_refetch", "term page reason", expected, **tables)


def test_manifest_lists_fifty_pages_per_term(check):
    expected = [
        (term_pos, term, page)
        for term_pos, term in ((1, "lamps"), (2, "Mugs"))
        for page in range(1, 51)
    ]
    check("page_manifest", "term_pos term page", expected)


def test_period_comparison_backfill_is_point_in_time_correct(check):
    expected = [
        (1, "lamps", None, 2, None, None, None),
        (2, "lamps", None, 12, None, None, None),
        (3, "lamps", 2, 10, -400, 100, None),
        (7, "lamps", 12, 8, 100 / 3, -220, 2),
        (8, "lamps", 12, 8, 100 / 3, -220, 2),
        (8, "mugs", None, 0, None, None, None),
    ]
    columns = "as_of category prior_sales recent_sales sales_change revenue_change price_change"
    check("period_comparison_backfill", columns, expected)


def test_every_log_row_is_enriched_once_from_first_snapshot_row(check):
    expected = [
        (1, "lamps", "Desk", 2, 0),
        (2, "lamps", "Desk", 3, 2),
        (3, "lamps", "Floor", 10, None),
        (4, "lamps", "Desk", -3, 0),
        (5, None, None, 1, 0),
        (6, "lamps", "Desk", 8, -4),
        (7, "mugs", "Mug", 0, -1),
        (8, "lamps", "Desk", 8, -4),
    ]
    check("enrich_changes", "seq category name diff_sales diff_price", expected)


def test_item_scores_aggregate_all_panel_rows(check):
    rows = [(1, 1, 1, 8), (1, 1, 5, 4), (2, 3, 6, None), (3, 2, 6, 7), (99, 1, 1, 1)]
    log = ("itemid date itemsoldcntshow price", rows)
    expected = [(1, 16, 20, 5, 3, 2), (2, 18, 0, None, 1, 3), (3, 18, 21, 7, 2, 1)]
    columns = "itemid sold_score price_score mean_price sold_rank price_rank"
    check("item_panel_ranking", columns, expected, product_changes=log, product=LAMPS)


@pytest.mark.parametrize("last_day", [6, 5])
def test_demand_forecast_requires_six_days_and_allows_negative_values(check, last_day):
    log = ("date itemsoldcntshow price", [(1, 10, 2), (last_day, 5, None)])
    forecasts = {"revenue": [-4, -8, -12, -16, -20], "sales": [0, -1, -2, -3, -4]}
    expected = [
        (measure, last_day + step, value if last_day == 6 else None)
        for measure, series in forecasts.items()
        for step, value in enumerate(series, 1)
    ]
    check(
        "daily_demand_forecast",
        "measure date forecast",
        expected,
        product_changes=log,
        product=LAMPS,
    )


def test_calendar_aligned_log_adds_null_rows_for_days_without_changes(check):
    log = ("itemid date price", [(1, 1, 5), (1, 1, None), (2, 3, 7)])
    expected = [(1, 1, 1, 5), (1, 1, 2, None), (1, 2, None, None), (1, 3, None, None)]
    expected += [(2, 1, None, None), (2, 2, None, None), (2, 3, 3, 7)]
    check(
        "calendar_aligned_log", "itemid date seq price", expected, product_changes=log
    )


def test_null_prices_are_forward_filled_then_backward_filled(spark, check):
    log = [(1, 3, None), (1, 2, 5), (1, 2, 6), (1, 1, None), (1, 4, 9), (2, 1, None)]
    expected = [(1, 6), (2, 5), (3, 6), (4, 5), (5, 9), (6, None)]
    check(
        "filled_log_prices",
        "seq price",
        expected,
        product_changes=("itemid date price", log),
    )
    changes_df = table(
        spark,
        "product_changes",
        "itemid date price",
        [(item, day(date), price) for item, date, price in log],
    )
    assert values(
        backward_fill(changes_df, ["itemid"], ["date", "seq"], ["price"]),
        "price",
        "seq",
    ) == [9, 5, 6, 5, 9, None]


def test_reserve_items_exclude_zero_forecasts_regardless_of_score(check):
    log = [(1, 1, 0, 900), *((item, 5, item, 100 - item) for item in range(2, 9))]
    tables = {
        "product_changes": ("itemid date itemsoldcntshow price", log),
        "product": LAMPS,
    }
    expected = [
        ("itemsoldcntshow", 1, 3, 15),
        ("itemsoldcntshow", 2, 2, 10),
        ("price", 1, 7, 35),
        ("price", 2, 8, 40),
    ]
    check(
        "reserve_forecast_items",
        "rank_by item_rank itemid forecasted_value",
        expected,
        **tables
    )


def test_revenue_bridge_reconciles_week_over_week_change(check):
    log = [
        (1, 7, 2, 10),
        (1, 8, 3, 12),
        (2, 3, 1, 7),
        (3, 14, 4, 5),
        (2, 9, 5, None),
        (1, 15, 0, 12),
    ]
    tables = {
        "product_changes": ("itemid date itemsoldcntshow price", log),
        "product": LAMPS,
    }
    columns = "week_start revenue prior_revenue volume_effect price_effect gained_revenue lost_revenue"
    rows = check(
        "weekly_revenue_bridge",
        columns,
        [(8, 56, 27, 10, 6, 20, 7), (15, 0, 56, 0, 0, 0, 56)],
        **tables
    )
    assert all(row[1] == pytest.approx(sum(row[2:6]) - row[6]) for row in rows)


def test_discount_audit_uses_thirty_day_lookback_including_price_at_window_start(check):
    log = [(1, 1, 500), (1, 9, 400), (1, 10, 90), (1, 39, 0), (1, 40, 999), (3, 39, 50)]
    observations = [
        (1, 9, 100, 0),
        (1, 40, 80, 50),
        (2, 40, 5, 99),
        (3, 40, 60, 1),
        (4, 39, 9, 30),
        (4, 40, 9, 0),
    ]
    tables = {
        "product_changes": ("itemid date price", log),
        "observations": ("itemid date price discount", observations),
    }
    expected = [(1, 90, 100, 20, 30), (2, None, None, None, None), (3, 50, 50, -20, 21)]
    check(
        "advertised_discount_audit",
        "itemid low_price high_price real_discount overstated_by",
        expected,
        **tables
    )

"""Tests for the daily panel and forecasts against hand-computed series."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfstats.operators import forecast, panel, runs, series
from shelfstats.operators.calendar import Gaps
from shelfstats.sources.folder import read_tables
from tests.compare import assert_same_rows
from tests.rows import day, table, values


def _make_change_log(spark, counters: list[int]):
    rows = [
        (day(day_number), counter) for day_number, counter in enumerate(counters, 1)
    ]
    return table(spark, "product_changes", "date itemsoldcntshow", rows)


def test_panel_forward_fills_then_backfills_and_keeps_same_day_changes(spark):
    rows = [
        (1, day(2), 10),
        (1, day(4), 16),
        (2, day(1), 3),
        (2, day(5), 9),
        (3, day(3), 5),
        (3, day(3), 7),
    ]
    log = table(spark, "product_changes", "itemid date itemsoldcntshow", rows)
    assert values(series.counter_series(log), "itemsoldcntshow", "itemid") == [
        [10, 10, 10, 16, 16],
        [3, 3, 3, 3, 9],
        [5, 5, 12, 7, 7],
    ]
    rows = panel.daily_panel(log, table(spark, "product", "itemid", []))
    assert values(
        rows.filter("itemid = 3"), "change_no itemsoldcntshow", "date change_no"
    ) == [
        (0, 5),
        (0, 5),
        (1, 5),
        (2, 7),
        (0, 7),
        (0, 7),
    ]


def test_series_from_log_match_series_from_panel(spark, awkward_dir):
    log, product = read_tables(spark, awkward_dir, "product_changes", "product")
    assert_same_rows(
        series.item_series(log), series.panel_to_series(panel.daily_panel(log, product))
    )


@pytest.mark.parametrize(
    ("counters", "window", "category_steps", "item_tail", "item_total"),
    [
        ([10, 20, 30, 40, 50, 60, 70], 5, [60, 70, 80, 90, 100], [30, 40, 50], 400),
        ([10, 20, 30, 40, 50, 60], 5, [50, 60, 70, 80, 90], [30, 40], 350),
        ([10, 20, 30, 40, 50], 5, [None] * 5, [30], 150),
        ([10, 20, 30, 40], 5, [None] * 5, [], 0),
        ([10] * 5 + [20] * 6, 5, [20] * 5, [12, 14, 16, 18, 20], 130),
        ([1, 2, 3, 2], 1, [1, 0, -1, -2, -3], [1, 2, 3], 30),
        ([4, 3], 1, [2, 1, 0, -1, -2], [4, 3], 0),
        ([7], 1, [7] * 5, [7], 35),
        ([0] * 40 + [40], 40, [2, 3, 4, 5, 6], [0, 1], 20),
    ],
)
def test_forecasts_extrapolate_moving_average(
    spark, counters, window, category_steps, item_tail, item_total
):
    item_series = series.counter_series(_make_change_log(spark, counters))
    daily = forecast.build_category_series(
        item_series, table(spark, "product", "itemid", [(1,)]), ["itemsoldcntshow"]
    )
    _, forecasts = forecast.forecast_categories(daily, window)
    dates = [day(len(counters) + step) for step in range(1, 6)]
    assert values(forecasts, "date forecast") == list(zip(dates, category_steps))
    for series_df in (
        item_series,
        runs.build_counter_runs(_make_change_log(spark, counters)),
    ):
        item_forecast = forecast.item_forecast(series_df, window).first()
        assert (item_forecast.distinct_sma_values, item_forecast.forecasted_value) == (
            item_tail,
            item_total,
        )


def test_runs_encode_each_logged_day_and_following_gap(spark):
    rows = [
        (1, day(3), 5),
        (1, day(3), 7),
        (1, day(4), 8),
        (2, day(1), 3),
        (2, day(30), 9),
    ]
    log = table(spark, "product_changes", "itemid date itemsoldcntshow", rows)
    assert values(runs.build_counter_runs(log), "runs", "itemid") == [
        [(2, 5), (1, 12), (1, 8), (26, 8)],
        [(1, 3), (28, 3), (1, 9)],
    ]


@pytest.mark.parametrize("window", [1, 5, 40])
def test_runs_stay_bounded_and_match_dense_results_with_outlier_date(
    spark, awkward_dir, window
):
    log, product = read_tables(spark, awkward_dir, "product_changes", "product")
    log = log.union(
        table(
            spark, "product_changes", "seq date", [(10**6, datetime.date(1970, 1, 1))]
        )
    )
    sparse = runs.build_item_runs(log)
    dense = series.item_series(log)
    assert min(values(dense.select(F.size("itemsoldcntshow").alias("n")), "n")) > 19_000
    assert (
        max(
            values(
                sparse.select(
                    F.size(runs.expand_capped_runs(sparse, window)).alias("n")
                ),
                "n",
            )
        )
        < 100
    )
    assert Gaps.of(log).closed_calendar.n_days == 2 + 45
    assert_same_rows(
        *(
            forecast.build_forecast_candidates(series_df, product, window=window)
            for series_df in (sparse, dense)
        )
    )


def test_top_item_selection_skips_zero_forecasts(spark):
    counters = dict(enumerate([1, 0, 3, 4, 5, 6, 7], 1))
    rows = [
        (item_id, day(day_number), 80.0 - 10 * item_id, sold)
        for item_id, sold in counters.items()
        for day_number in (1, 6)
    ]
    log = table(spark, "product_changes", "itemid date price itemsoldcntshow", rows)
    product = table(spark, "product", "itemid", [(item_id,) for item_id in counters])
    candidates = forecast.build_forecast_candidates(series.item_series(log), product)
    top_items = forecast.top_forecast_items(candidates)
    assert values(top_items, "itemid forecasted_value", "rank_by item_rank") == [
        *[(7, 35), (6, 30), (5, 25), (4, 20), (3, 15)],
        *[(1, 5), (3, 15), (4, 20), (5, 25), (6, 30)],
    ]
    assert values(
        forecast.exclude_chosen_candidates(candidates, top_items),
        "itemid",
        "rank_by itemid",
    ) == [1, 2, 2, 7]


def test_holt_smoothing_preserves_constant_series(spark):
    smoothed = forecast.forecast_holt_linear(_make_change_log(spark, [12] * 9))
    assert values(smoothed, "n_days level forecast") == [(9, 12.0, 12.0)]


def test_moving_average_rejects_zero_window(spark):
    with pytest.raises(ValueError, match="window must be at least 1"):
        forecast.with_moving_average(
            _make_change_log(spark, [1]), ["itemid"], "price", window=0
        )

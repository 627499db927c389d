"""Backtest the moving-average forecasts against actuals."""

import math
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.arrays import array_sum, last_elements, window_sum
from shelfstats.functions.measures import extrapolate, snap_to_zero
from shelfstats.operators import forecast
from shelfstats.operators.calendar import Calendar, date_window
from shelfstats.operators.forecast import HORIZON, SERIES_KEY, WINDOW
from shelfstats.operators.runs import build_counter_runs, expand_capped_runs
from shelfstats.operators.series import (
    expand_daily_values,
    collect_item_days,
    pad_to_start,
)


def backtest_category_forecast(
    series: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Compute forecast errors per series and step, using every past day as a forecast origin.

    ``naive_mae`` is the error of the baseline that repeats the last value.
    """
    series_window = date_window(*SERIES_KEY)
    future_actuals = F.array(
        *(F.lead("actual", step).over(series_window) for step in range(1, horizon + 1))
    )
    origins = forecast.with_moving_average(
        series, SERIES_KEY, "actual", window
    ).withColumns(
        {
            "trend": F.col("sma") - F.lag("sma").over(series_window),
            "outcomes": future_actuals,
        }
    )
    error = extrapolate(F.col("sma"), F.col("trend"), F.col("step")) - F.col("outcome")
    return (
        origins.select("*", F.posexplode("outcomes").alias("index", "outcome"))
        .filter(F.col("trend").isNotNull() & F.col("outcome").isNotNull())
        .withColumn("step", F.col("index") + 1)
        .groupBy(*SERIES_KEY, "step")
        .agg(
            F.count("*").alias("n_origins"),
            snap_to_zero(F.avg(F.abs(error))).alias("mae"),
            snap_to_zero(F.avg(error)).alias("bias"),
            F.avg(F.abs(F.col("actual") - F.col("outcome"))).alias("naive_mae"),
        )
    )


def backtest_item_forecast(
    changes: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Compare each item's forecast total, in whole units, with its actual total over the log's last ``horizon`` days.

    Items first logged within that holdout period have no forecast and are excluded.
    """
    calendar = Calendar.of(changes)
    items = build_counter_runs(changes, calendar)
    sold = F.col("sold")
    history = (
        items.filter(F.col("first_logged") <= F.date_sub(calendar.last, horizon))
        .withColumn("sold", expand_capped_runs(items, window + horizon))
        .select(
            "itemid",
            F.slice(sold, 1, F.size(sold) - horizon).alias("itemsoldcntshow"),
            array_sum(last_elements(sold, horizon), "long").alias("actual_value"),
        )
    )
    rounded_forecast = F.round("forecasted_value").cast("long")
    return forecast.compute_distinct_sma_trend(
        forecast.with_distinct_sma_tail(history, window), window, horizon
    ).select(
        "itemid",
        rounded_forecast.alias("forecasted_value"),
        "actual_value",
        (rounded_forecast - F.col("actual_value")).alias("forecast_error"),
    )


def select_window(
    facts: DataFrame,
    calendar: Calendar,
    windows: Sequence[int] = (3, 5, 7, 14),
    default_window: int = WINDOW,
) -> DataFrame:
    """Select, per item, the window size with the lowest mean absolute error in forecasting the next day's units.

    All windows are scored on the same days. Errors are scaled to integers by a common
    denominator, so ties are exact and resolve to the smaller window.
    """
    windows = sorted({*windows, default_window})
    windows_lcm = math.lcm(*windows)
    units, day = F.col("units"), F.col("day")

    def scaled_error(window: int) -> Column:
        trend = F.get(units, day - 1) - F.get(units, day - 1 - window)
        error = extrapolate(
            window_sum(units, day - 1, window), trend, 1
        ) - window * F.col("actual")
        return F.sum(F.abs(error)) * (windows_lcm // window)

    zero = F.lit(0).cast("long")
    series = pad_to_start(
        calendar,
        zero,
        expand_daily_values(calendar, itemgetter("diff_sales"), lambda _: zero),
    )
    error_totals = (
        collect_item_days(facts.repartition("itemid"), ["diff_sales"])
        .select("itemid", series.alias("units"))
        .select("*", F.posexplode_outer(units).alias("day", "actual"))
        .filter(day > windows[-1])
        .groupBy("itemid")
        .agg(
            (F.count("*") * windows_lcm).alias("scale"),
            *(scaled_error(size).alias(f"error_{size}") for size in windows),
        )
    )
    best = F.least(
        *(
            F.struct(
                F.col(f"error_{window}").alias("error"), F.lit(window).alias("window")
            )
            for window in windows
        )
    )
    return error_totals.select(
        "itemid",
        best["window"].alias("best_window"),
        (best["error"] / F.col("scale")).alias("best_mae"),
        (F.col(f"error_{default_window}") / F.col("scale")).alias("default_mae"),
    )

"""Moving-average forecasts for all categories and items at once.

Forecasts extrapolate linearly from the last moving average (the *level*), using its latest change
as the slope (the *trend*). Category series have one row per day and measure. Items are far more
numerous, so they are passed as ``items``: array-valued series from the ``series`` module that can be
processed without a shuffle. Item forecasts and totals also accept the sparse tables of the ``runs`` module.
"""

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import max_by_columns, sum_or_zero
from shelfstats.functions.arrays import last_elements, window_sum, window_sums
from shelfstats.functions.dates import forecast_date
from shelfstats.functions.measures import extrapolate, forecast_total, snap_to_zero
from shelfstats.operators.calendar import (
    Calendar,
    Gaps,
    date_window,
    fill_missing_dates,
)
from shelfstats.operators.runs import expand_capped_runs, sum_series
from shelfstats.operators.series import (
    counter_series,
    expand_daily_values,
    collect_item_days,
    item_series,
    explode_days,
)
from shelfstats.operators.skew import RangeSlicer, with_row_number, top_k_per_group
from shelfstats.operators.snapshot import inner_join_category
from shelfstats.sources.scratch import materialize

WINDOW = 5
HORIZON = 5
MEASURES = ("itemsoldcntshow", "price")
SERIES_KEY = ("category", "measure")

_SCORE_COLUMNS = {"itemsoldcntshow": "sold_score", "price": "price_score"}


def _require_positive(**sizes: int) -> None:
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")


def with_moving_average(
    series: DataFrame, keys: Sequence[str], measure: str, window: int = WINDOW
) -> DataFrame:
    """Add ``sma``, the mean over each key's last ``window`` days; null unless all of those days have values."""
    _require_positive(window=window)
    window_spec = date_window(*keys).rowsBetween(1 - window, 0)
    is_full_window = F.count(measure).over(window_spec) == window
    return series.withColumn(
        "sma", F.when(is_full_window, F.sum(measure).over(window_spec) / window)
    )


def compute_sma_trend(averages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``date``, ``level`` and ``trend`` of each series. A single-day series has zero trend."""
    window_spec = date_window(*keys)
    previous_sma = F.when(
        F.row_number().over(window_spec) == 1, F.col("sma")
    ).otherwise(F.lag("sma").over(window_spec))
    trends = averages.withColumns(
        {"level": F.col("sma"), "trend": F.col("sma") - previous_sma}
    )
    return trends.groupBy(*keys).agg(*max_by_columns("date", "date", "level", "trend"))


def forecast_linear(
    averages: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Return dated forecasts for steps 1 to ``horizon``; null where a series is too short to have a trend."""
    _require_positive(horizon=horizon)
    step = F.col("step")
    return (
        compute_sma_trend(averages, keys)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *keys,
            step,
            forecast_date(F.col("date"), step).alias("date"),
            snap_to_zero(extrapolate(F.col("level"), F.col("trend"), step)).alias(
                "forecast"
            ),
        )
    )


def unpivot_measures(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the measure columns to one row per category, date and ``measure``, with the value in ``actual``."""
    value_columns = [F.col(name).cast("double").alias(name) for name in measures]
    return daily.unpivot(["category", "date"], value_columns, "measure", "actual")


def build_category_series(
    items: DataFrame, product: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the daily sum of each measure per category as ``actual``. Prices are summed too."""
    # Shuffle items by category while they are still compact arrays, and explode them into days afterwards.
    by_category = RangeSlicer(product, ["category"], ["itemid"]).cluster(
        inner_join_category(items, product)
    )
    sums = [sum_or_zero(F.get(name, "day")).alias(name) for name in measures]
    return unpivot_measures(
        explode_days(by_category).groupBy("category", "date").agg(*sums), measures
    )


def build_category_history(
    changes: DataFrame, product: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Run :func:`build_category_series` on the full change log, filling long gaps per category rather than per item."""
    gaps = Gaps.of(changes)
    build_series = item_series if "price" in measures else counter_series
    return gaps.reopen(
        build_category_series(
            build_series(gaps.close(changes), gaps.closed_calendar), product, measures
        )
    )


def build_demand_series(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each category's units and revenue for every calendar day, with 0 on days without facts."""
    measures = ["sales", "revenue"]
    filled = fill_missing_dates(
        daily.select("category", "date", *measures), ["category"], calendar, filler=0
    )
    return unpivot_measures(filled, measures)


def forecast_categories(
    series: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Return the series with their moving averages, and their forecasts.

    The forecasts depend on the last ``window + 1`` days only, so a caller that needs no history
    can pass just those.
    """
    history = with_moving_average(series, SERIES_KEY, "actual", window).select(
        *SERIES_KEY, "date", "actual", "sma"
    )
    return history, forecast_linear(history, SERIES_KEY, horizon)


def item_moving_average(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per item and day with the summed counter (``sold``) and its moving average (``sma``)."""
    _require_positive(window=window)
    sold, day = F.col("itemsoldcntshow"), F.col("day")
    sma = window_sum(sold, day, window) / window
    return explode_days(items).select(
        "itemid", "date", F.get(sold, day).alias("sold"), sma.alias("sma")
    )


def with_distinct_sma_tail(
    items: DataFrame, window: int = WINDOW, n: int = 5
) -> DataFrame:
    """Add ``tail``: the last ``n`` distinct window sums of the counter, in order of first appearance.

    Integer sums are used instead of averages so that equality comparisons are exact.
    """
    _require_positive(window=window)
    # Store the array in a column so it is built once; an inline expression would be re-evaluated on every element access.
    with_counters = items.withColumn("counters", expand_capped_runs(items, window))
    distinct_sums = F.array_distinct(window_sums(F.col("counters"), window))
    return with_counters.withColumn("tail", last_elements(distinct_sums, n)).drop(
        "counters"
    )


def compute_distinct_sma_trend(
    sma_tails: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Replace ``tail`` with its moving averages, ``level``, ``trend`` and the forecast total over the horizon."""
    _require_positive(horizon=horizon)
    level = F.coalesce(F.try_element_at("tail", F.lit(-1)), F.lit(0))
    trend = F.coalesce(level - F.try_element_at("tail", F.lit(-2)), F.lit(0))
    return sma_tails.withColumns(
        {
            "distinct_sma_values": F.transform("tail", lambda total: total / window),
            "level": level / window,
            "trend": trend / window,
            "forecasted_value": forecast_total(level, trend, horizon) / window,
        }
    ).drop("tail")


def item_forecast(
    items: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each item's counter, summed over the horizon; 0 for items without a full window.

    Only distinct averages are used, so an item whose counter stopped changing keeps its last trend.
    """
    forecasts = compute_distinct_sma_trend(
        with_distinct_sma_tail(items, window), window, horizon
    )
    return forecasts.select(
        "itemid", "distinct_sma_values", "level", "trend", "forecasted_value"
    )


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Replace the array columns with their sums (``sold_score`` and ``price_score``) and ``mean_price``."""
    price_sum = F.col("prices")
    return (
        items.withColumn("prices", sum_series(items, "price", "double"))
        .withColumns(
            {
                "sold_score": sum_series(items, "itemsoldcntshow", "long"),
                # Round so that floating-point summation order cannot break ties.
                "price_score": F.coalesce(F.round(price_sum, 2), F.lit(0.0)),
                "mean_price": price_sum / F.col("n_rows"),
            }
        )
        .drop("first_date", "n_rows", "prices", "runs", *MEASURES)
    )


def rank_all_items(totals: DataFrame, product: DataFrame) -> DataFrame:
    """Add each item's category and its rank within that category for both :func:`compute_item_totals` scores."""
    items = materialize(inner_join_category(totals, product))
    by_sold = with_row_number(
        items, ["category"], [-F.col("sold_score"), "itemid"], "sold_rank"
    )
    by_price = with_row_number(
        items, ["category"], [-F.col("price_score"), "itemid"], "price_rank"
    )
    ranked = by_sold.join(by_price.select("itemid", "price_rank"), "itemid")
    return ranked.select(
        "itemid",
        "category",
        "sold_score",
        "price_score",
        "mean_price",
        "sold_rank",
        "price_rank",
    )


def build_forecast_candidates(
    items: DataFrame,
    product: DataFrame,
    rank_by: Sequence[str] = MEASURES,
    window: int = WINDOW,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return one row per categorized item and ``rank_by`` measure, with its ``score``, forecast and price."""
    scored = compute_item_totals(
        compute_distinct_sma_trend(
            with_distinct_sma_tail(items, window), window, horizon
        )
    )
    id_columns = ["category", "itemid", "forecasted_value", "mean_price"]
    score_columns = [
        F.col(_SCORE_COLUMNS[name]).cast("double").alias(name) for name in rank_by
    ]
    candidates = inner_join_category(scored, product).unpivot(
        id_columns, score_columns, "rank_by", "score"
    )
    return candidates.withColumnRenamed("mean_price", "price")


def rank_items(
    candidates: DataFrame, k: int = 5, eligible: Column | None = None
) -> DataFrame:
    """Return the ``k`` highest-scoring ``eligible`` candidates per category and ``rank_by``."""
    eligible = F.lit(True) if eligible is None else eligible
    # Rank ineligible rows last and filter them out afterwards. Spark would push an earlier filter down
    # into the array expressions that compute the candidates, and evaluate those several times.
    order_by = [eligible.desc(), F.desc("score"), "itemid"]
    top_items = top_k_per_group(
        candidates, ["category", "rank_by"], order_by, k, "item_rank"
    ).filter(eligible)
    return top_items.select(
        "category", "rank_by", "item_rank", "itemid", "forecasted_value", "price"
    )


def top_forecast_items(candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` candidates with a non-zero forecast, including negative forecasts."""
    return rank_items(candidates, k, eligible=F.col("forecasted_value") != 0)


def exclude_chosen_candidates(candidates: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the candidates that were not chosen for the same ``rank_by``."""
    return candidates.join(chosen, ["rank_by", "itemid"], "left_anti")


def forecast_holt_linear(
    changes: DataFrame,
    level_weight: float = 0.5,
    trend_weight: float = 0.3,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each item's counter ``horizon`` days ahead using Holt's linear smoothing of its daily closing values.

    The recurrence runs inside Spark, over an array of at most one value per calendar day.
    """
    daily_closes = changes.groupBy("itemid", "date").agg(
        *max_by_columns("seq", "itemsoldcntshow")
    )
    get_counter = itemgetter("itemsoldcntshow")
    values = expand_daily_values(Calendar.of(changes), get_counter, get_counter).cast(
        "array<double>"
    )
    series = collect_item_days(
        daily_closes.repartition("itemid"), ["itemsoldcntshow"]
    ).withColumn("values", values)

    def update_state(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    # The level starts at the first value, so the first update leaves the state unchanged.
    initial_state = F.struct(
        F.get("values", 0).alias("level"), F.lit(0.0).alias("trend")
    )
    level = F.col("state.level")
    trend = F.col("state.trend")
    return series.withColumn(
        "state", F.aggregate("values", initial_state, update_state)
    ).select(
        "itemid",
        F.size("values").cast("long").alias("n_days"),
        snap_to_zero(level).alias("level"),
        snap_to_zero(extrapolate(level, trend, horizon)).alias("forecast"),
    )

"""Queries for the daily panel and the moving-average forecasts derived from it."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs import backfill, incremental
from shelfstats.operators import backtest, forecast, panel, runs, sales, series
from shelfstats.operators.calendar import (
    Calendar,
    get_distinct_items,
    cross_join_calendar,
)
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import (
    create_empty_store,
    load_log_and_snapshot,
    create_seeded_store,
)
from shelfstats.sources.folder import read_table
from shelfstats.sources.replay import split_into_deliveries
from shelfstats.sources.scratch import materialize

# Default date range to rebuild after a backfill.
REBUILT_DAYS = Calendar.parse("2024-01-24/2024-02-14")

_AVERAGES = """
averages AS (
    SELECT *, if(count(*) OVER five = 5, sum(actual) OVER five / 5, NULL) AS sma
    FROM series WINDOW five AS (PARTITION BY category, measure ORDER BY date ROWS 4 PRECEDING)),
trends AS (SELECT *, sma - lag(sma) OVER (PARTITION BY category, measure ORDER BY date) AS trend FROM averages)"""

_CATEGORY_AVERAGES = f"""{sql.PANEL_CTE},
series AS (
    SELECT category, measure, date, coalesce(sum(if(measure = 'price', price, itemsoldcntshow)), 0) AS actual
    FROM panel, (VALUES ('itemsoldcntshow'), ('price')) m(measure)
    WHERE category IS NOT NULL GROUP BY category, measure, date), {_AVERAGES}"""

_FORECASTS = """
SELECT category, measure, step::INT AS step, date + step::INT AS date, sma + step * trend AS forecast
FROM trends, bounds, generate_series(1, 5) s(step) WHERE trends.date = last_date"""

_ITEM_SUMS = f"""{sql.PANEL_CTE},
item_sums AS (
    SELECT *, if(count(*) OVER five = 5, sum(sold) OVER five, NULL)::BIGINT AS five_days
    FROM (SELECT itemid, date, sum(itemsoldcntshow)::BIGINT AS sold FROM panel GROUP BY itemid, date)
    WINDOW five AS (PARTITION BY itemid ORDER BY date ROWS 4 PRECEDING))"""


def _item_forecasts_cte(source: str) -> str:
    return f"""
item_forecasts AS (
    SELECT itemid, coalesce(list(five_days ORDER BY first_seen) FILTER (five_days IS NOT NULL), []) AS sums,
           coalesce(sums[-1], 0) AS last_sum, coalesce(sums[-1] - sums[-2], 0) AS rise,
           last_sum + 3 * rise AS forecasted_value
    FROM (SELECT itemid, five_days, min(date) AS first_seen FROM {source} GROUP BY itemid, five_days)
    GROUP BY itemid)"""


_ITEM_SCORES = """
scores AS (
    SELECT itemid, category, sum(itemsoldcntshow)::BIGINT AS sold_score,
           coalesce(round(sum(price), 2), 0) AS price_score, avg(price) AS mean_price
    FROM panel WHERE category IS NOT NULL GROUP BY itemid, category)"""


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill the change log to cover every logged item on every day and write it partitioned by date."""
    panel_df = panel.daily_panel(*load_log_and_snapshot(spark, data_dir))
    return create_empty_store(spark).publish(
        "daily_panel", panel_df, partition_by=["date"]
    )


DAILY_PANEL_SQL = f"WITH {sql.PANEL_CTE} SELECT * FROM panel"


def incremental_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel incrementally from two halves of the change log and aggregate it by category and day."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    store = create_empty_store(spark)
    for increment in split_into_deliveries(changes, "seq", 2):
        incremental.update_panel(store, increment, product)
    return panel.summarize_panel(incremental.read_panel(store))


INCREMENTAL_PANEL_SQL = f"""WITH {sql.PANEL_CTE}
SELECT category, date, count(*) AS n_rows, count(DISTINCT itemid) AS n_items,
       sum(itemsoldcntshow)::BIGINT AS counter_sum, coalesce(sum(price), 0) AS price_sum
FROM panel WHERE category IS NOT NULL GROUP BY category, date"""


def panel_range_backfill(
    spark: SparkSession, data_dir: str, rebuilt: Calendar = REBUILT_DAYS
) -> DataFrame:
    """Backfill the panel and item series by month, rerun the ``rebuilt`` range, and aggregate by item and month."""
    source_store = create_seeded_store(spark, data_dir)
    output_store = create_empty_store(spark)
    for date_range in [
        *reversed(Calendar.of(read_table(spark, data_dir, "product_changes")).months()),
        rebuilt,
    ]:
        backfill.backfill_panel(
            source_store, output_store, date_range.first_day, date_range.last_day
        )
    return panel.summarize_months(
        output_store.read(backfill.PANEL), output_store.read(backfill.SERIES)
    )


PANEL_RANGE_BACKFILL_SQL = f"""WITH {_ITEM_SUMS}
SELECT itemid, min(date) AS first_date, max(date) AS last_date, category, count(*) AS n_rows,
       sum(itemsoldcntshow)::BIGINT AS counter_sum, avg(price) AS mean_price,
       first(five_days ORDER BY date) / 5 AS opening_sma, last(five_days ORDER BY date) / 5 AS closing_sma
FROM panel JOIN item_sums USING (itemid, date) GROUP BY itemid, category, date_trunc('month', date)"""


def calendar_aligned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the change log to the calendar, adding a null-valued row for each missing item and date."""
    changes = read_table(spark, data_dir, "product_changes")
    return panel.align_to_calendar(
        cross_join_calendar(get_distinct_items(changes), Calendar.of(changes)), changes
    )


CALENDAR_ALIGNED_LOG_SQL = (
    f"WITH {sql.PANEL_CTE} SELECT seq, {sql.CHANGE_COLUMNS} FROM aligned"
)


def filled_log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, each item's null prices in the change log."""
    prices = read_table(spark, data_dir, "product_changes").select(
        "seq", "itemid", "date", "price"
    )
    return panel.fill_gaps(prices, ["itemid"], ["date", "seq"], ["price"])


FILLED_LOG_PRICES_SQL = (
    f"SELECT seq, itemid, date, {sql.fill_nulls_sql('price')} FROM product_changes"
)


def category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily sold counter and price totals with their five-day moving averages."""
    history, _ = forecast.forecast_categories(
        forecast.build_category_history(*load_log_and_snapshot(spark, data_dir))
    )
    return history


CATEGORY_MOVING_AVERAGE_SQL = f"WITH {_CATEGORY_AVERAGES} SELECT * FROM averages"


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's sold counter and price totals for the next five days."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    item_series = series.build_recent_item_series(changes, forecast.WINDOW + 1)
    _, forecasts = forecast.forecast_categories(
        forecast.build_category_series(item_series, product)
    )
    return forecasts


CATEGORY_FORECAST_SQL = f"WITH {_CATEGORY_AVERAGES} {_FORECASTS}"


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily units and revenue for the next five days."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    daily_sales = sales.summarize_categories_daily(
        sales.build_sales_facts(changes, product)
    )
    recent_days = Calendar.of(changes).tail(forecast.WINDOW + 1)
    _, forecasts = forecast.forecast_categories(
        forecast.build_demand_series(daily_sales, recent_days)
    )
    return forecasts


DAILY_DEMAND_FORECAST_SQL = f"""WITH {sql.DAILY_CTE}, {sql.BOUNDS_CTE},
series AS (
    SELECT category, measure, date, coalesce(if(measure = 'sales', sales, revenue), 0) AS actual
    FROM (FROM (SELECT DISTINCT category FROM daily), days, (VALUES ('sales'), ('revenue')) m(measure))
    LEFT JOIN daily USING (category, date)), {_AVERAGES} {_FORECASTS}"""


def category_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the category sold counter forecast, using every past day as a forecast origin."""
    counters = forecast.build_category_history(
        *load_log_and_snapshot(spark, data_dir), ["itemsoldcntshow"]
    )
    return backtest.backtest_category_forecast(counters).drop("measure")


CATEGORY_FORECAST_BACKTEST_SQL = f"""WITH {_CATEGORY_AVERAGES}
SELECT category, (target.date - origin.date)::INT AS step, count(*) AS n_origins,
       avg(abs(sma + step * trend - target.actual)) AS mae, avg(sma + step * trend - target.actual) AS bias,
       avg(abs(origin.actual - target.actual)) AS naive_mae
FROM trends origin JOIN series target USING (category, measure)
WHERE measure = 'itemsoldcntshow' AND trend IS NOT NULL AND step BETWEEN 1 AND 5 GROUP BY category, step"""


def item_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily sold counter with its five-day moving average."""
    return forecast.item_moving_average(
        series.counter_series(read_table(spark, data_dir, "product_changes"))
    )


ITEM_MOVING_AVERAGE_SQL = (
    f"WITH {_ITEM_SUMS} SELECT itemid, date, sold, five_days / 5 AS sma FROM item_sums"
)


def item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's sold counter, summed over the next five days."""
    return forecast.item_forecast(
        runs.build_counter_runs(read_table(spark, data_dir, "product_changes"))
    )


ITEM_FORECAST_SQL = f"""WITH {_ITEM_SUMS}, {_item_forecasts_cte("item_sums")}
SELECT itemid, [total / 5 FOR total IN sums[greatest(len(sums) - 4, 1):]] AS distinct_sma_values,
       last_sum / 5 AS level, rise / 5 AS trend, forecasted_value::DOUBLE AS forecasted_value
FROM item_forecasts"""


def item_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's forecast against actuals, holding out the last five days of the change log."""
    return backtest.backtest_item_forecast(
        read_table(spark, data_dir, "product_changes")
    )


ITEM_FORECAST_BACKTEST_SQL = f"""
WITH {_ITEM_SUMS}, {_item_forecasts_cte("(FROM item_sums, bounds WHERE date <= last_date - 5)")}
SELECT itemid, forecasted_value, sum(sold)::BIGINT AS actual_value, forecasted_value - actual_value AS forecast_error
FROM item_forecasts JOIN item_sums USING (itemid), bounds
WHERE date > last_date - 5 AND itemid IN (SELECT itemid FROM product_changes, bounds WHERE date <= last_date - 5)
GROUP BY itemid, forecasted_value"""


def item_panel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items within each category by sold counter and by price, both summed over the panel."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    return forecast.rank_all_items(
        forecast.compute_item_totals(runs.build_item_runs(changes)), product
    )


ITEM_PANEL_RANKING_SQL = f"""WITH {sql.PANEL_CTE}, {_ITEM_SCORES}
SELECT *, row_number() OVER (PARTITION BY category ORDER BY sold_score DESC, itemid) AS sold_rank,
       row_number() OVER (PARTITION BY category ORDER BY price_score DESC, itemid) AS price_rank
FROM scores"""


def top_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five items with a non-zero forecast, ranked by price and by sold counter."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    return forecast.top_forecast_items(
        forecast.build_forecast_candidates(runs.build_item_runs(changes), product)
    )


_CANDIDATES = f"""{_ITEM_SUMS}, {_item_forecasts_cte("item_sums")}, {_ITEM_SCORES},
candidates AS (
    SELECT *, if(rank_by = 'price', price_score, sold_score) AS score
    FROM scores JOIN item_forecasts USING (itemid), (VALUES ('itemsoldcntshow'), ('price')) r(rank_by))"""

_LEADING_FIVE = """
SELECT category, rank_by,
       (row_number() OVER (PARTITION BY category, rank_by ORDER BY score DESC, itemid))::INT AS item_rank,
       itemid, forecasted_value::DOUBLE AS forecasted_value, mean_price AS price
FROM candidates WHERE {condition} QUALIFY item_rank <= 5"""

TOP_FORECAST_ITEMS_SQL = (
    f"WITH {_CANDIDATES} {_LEADING_FIVE.format(condition='forecasted_value <> 0')}"
)


def reserve_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's next five items with a non-zero forecast after excluding the top five."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    candidates = materialize(
        forecast.build_forecast_candidates(runs.build_item_runs(changes), product)
    )
    top_items = forecast.top_forecast_items(candidates)
    return forecast.top_forecast_items(
        forecast.exclude_chosen_candidates(candidates, top_items)
    )


_NOT_CHOSEN = "forecasted_value <> 0 AND (rank_by, itemid) NOT IN (SELECT (rank_by, itemid) FROM chosen)"

RESERVE_FORECAST_ITEMS_SQL = f"""WITH {_CANDIDATES},
chosen AS ({_LEADING_FIVE.format(condition="forecasted_value <> 0")})
{_LEADING_FIVE.format(condition=_NOT_CHOSEN)}"""


def forecast_window_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each item's moving-average window with the lowest mean absolute error on next-day units."""
    changes = read_table(spark, data_dir, "product_changes")
    return backtest.select_window(sales.build_item_facts(changes), Calendar.of(changes))


FORECAST_WINDOW_SELECTION_SQL = f"""WITH {sql.FACTS_CTE}, {sql.BOUNDS_CTE},
series AS (
    SELECT itemid, width, date, coalesce(units, 0) AS units
    FROM (FROM (SELECT DISTINCT itemid FROM facts), days, (VALUES (3), (5), (7), (14)) w(width))
    LEFT JOIN facts USING (itemid, date)),
misses AS (
    SELECT *, 2 * sum(units) OVER (ordered ROWS BETWEEN width PRECEDING AND 1 PRECEDING)
              - sum(units) OVER (ordered ROWS BETWEEN width + 1 PRECEDING AND 2 PRECEDING)
              - width * units AS miss
    FROM series WINDOW ordered AS (PARTITION BY itemid, width ORDER BY date)),
errors AS (
    SELECT itemid, width, sum(abs(miss)) / (width * count(*)) AS mae
    FROM misses, bounds WHERE date >= first_date + 15 GROUP BY itemid, width)
SELECT itemid, first(width ORDER BY mae, width) AS best_window, min(mae) AS best_mae,
       min(mae) FILTER (width = 5) AS default_mae
FROM errors GROUP BY itemid"""


def item_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's sold counter five days ahead using Holt's linear exponential smoothing."""
    return forecast.forecast_holt_linear(read_table(spark, data_dir, "product_changes"))


ITEM_SMOOTHED_FORECAST_SQL = f"""WITH RECURSIVE {sql.BOUNDS_CTE},
closings AS (SELECT itemid, date, arg_max(itemsoldcntshow, seq)::DOUBLE AS x FROM product_changes GROUP BY ALL),
smoothed(itemid, date, n_days, x, level, trend) AS (
    SELECT itemid, min(date), 1::BIGINT, arg_min(x, date), arg_min(x, date), 0::DOUBLE FROM closings GROUP BY itemid
    UNION ALL
    SELECT s.itemid, s.date + 1, n_days + 1, coalesce(c.x, s.x) AS value,
           0.5 * value + 0.5 * (level + trend) AS next_level, 0.3 * (next_level - level) + 0.7 * trend
    FROM smoothed s LEFT JOIN closings c ON c.itemid = s.itemid AND c.date = s.date + 1
    WHERE s.date < (SELECT last_date FROM bounds))
SELECT itemid, n_days, level, level + 5 * trend AS forecast FROM smoothed, bounds WHERE date = last_date"""

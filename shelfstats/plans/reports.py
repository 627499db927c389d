"""Queries that run the report jobs and return their main published tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions.dates import DateLike
from shelfstats.jobs import reports
from shelfstats.operators.listings import union_batches
from shelfstats.operators.periods import CHANGE_COLUMNS
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import create_empty_store, create_seeded_store
from shelfstats.plans.forecasts import (
    CATEGORY_FORECAST_SQL,
    CATEGORY_MOVING_AVERAGE_SQL,
    TOP_FORECAST_ITEMS_SQL,
)
from shelfstats.plans.rankings import TOP_CATEGORY_CHANGES_SQL
from shelfstats.plans.sales import (
    CATEGORY_TOTALS_SQL,
    COMPARISON_ON_DAY,
    TRACKED_DAILY_SALES_SQL,
)
from shelfstats.sources.folder import read_table
from shelfstats.sources.store import Store

# Default as-of date for the tracker; fixed so that results are reproducible.
TRACKER_DAY = "2024-03-10"

_SECTION_COLUMNS = {
    "term": "string",
    "section": "string",
    "measure": "string",
    "date": "date",
    "itemid": "long",
    "place": "long",
    "value": "double",
}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return the union of its four tables, labeled by section."""
    output = create_empty_store(spark)
    reports.refresh_dashboard(create_seeded_store(spark, data_dir), output)
    sections = ("category_sales", "daily_sales", "daily_price", "top_products")
    combined_df = union_batches(
        *(output.read(name).withColumn("section", F.lit(name)) for name in sections)
    )
    return combined_df.select(
        "section", "date", "category", "itemid", "name", "sales", "price"
    )


DASHBOARD_REFRESH_SQL = f"""WITH {sql.FACTS_CTE}
SELECT 'top_products' AS section, NULL::DATE AS date, category, itemid, name, sum(units)::BIGINT AS sales,
       arg_max(price, facts.date) AS price
FROM facts GROUP BY category, itemid, name
UNION ALL BY NAME
SELECT 'category_sales' AS section, category, sum(units)::BIGINT AS sales
FROM facts WHERE category IS NOT NULL GROUP BY category
UNION ALL BY NAME
SELECT 'daily_sales' AS section, date, sum(units)::BIGINT AS sales FROM facts GROUP BY date
UNION ALL BY NAME
SELECT 'daily_price' AS section, date, category, avg(price) AS price
FROM facts WHERE category IS NOT NULL GROUP BY date, category"""


def category_tracker_refresh(
    spark: SparkSession, data_dir: str, as_of: DateLike = TRACKER_DAY
) -> DataFrame:
    """Publish the category tracker for ``as_of`` and return the summary card of each tracked term."""
    output = create_empty_store(spark)
    reports.refresh_category_tracker(
        create_seeded_store(spark, data_dir), output, as_of
    )
    return output.read("tracker_cards").drop(
        *(f"{name}_text" for name in CHANGE_COLUMNS)
    )


CATEGORY_TRACKER_REFRESH_SQL = f"""WITH comparison_day AS (SELECT DATE '{TRACKER_DAY}'), {COMPARISON_ON_DAY}
SELECT term, category, sales, revenue, avg_price, sales_change, revenue_change, price_change,
       coalesce(format('{{:,.2f}}', sales::DOUBLE), 'Not Available') AS sales_text,
       coalesce(format('{{:,.2f}}', revenue), 'Not Available') AS revenue_text,
       coalesce(format('{{:,.2f}}', avg_price), 'Not Available') AS avg_price_text
FROM watchlist LEFT JOIN (FROM ({CATEGORY_TOTALS_SQL}) JOIN comparison USING (category)) ON lower(category) = term
QUALIFY row_number() OVER (PARTITION BY term ORDER BY category) = 1"""


def future_trends_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend tables for all tracked terms and return the trend history."""
    output = create_empty_store(spark)
    reports.refresh_future_trends(create_seeded_store(spark, data_dir), output)
    return output.read("trend_history")


FUTURE_TRENDS_REFRESH_SQL = f"""
SELECT term, measure, date, actual, sma FROM ({CATEGORY_MOVING_AVERAGE_SQL}) JOIN watchlist ON term = category"""


def chosen_term_report(
    spark: SparkSession, data_dir: str, as_of: DateLike = TRACKER_DAY
) -> DataFrame:
    """Run the reports for the first and last watchlist terms and return their union, labeled by section."""
    store = create_seeded_store(spark, data_dir)
    output = create_empty_store(spark)
    terms_df = read_table(spark, data_dir, "watchlist").agg(
        F.min_by("term", "term_pos"), F.max_by("term", "term_pos")
    )
    terms = [term for term in dict.fromkeys(terms_df.first()) if term is not None]
    for term in terms:
        reports.report_on_term(store, output, term, as_of)
    empty_df = spark.range(0).select(
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in _SECTION_COLUMNS.items()
        )
    )
    return union_batches(empty_df, *(_term_sections(output) if terms else ()))


def _term_sections(output: Store) -> list[DataFrame]:
    def build_section(
        name: str, df: DataFrame, *columns: str, **aliases: str
    ) -> DataFrame:
        aliased_columns = (
            F.col(source).alias(alias) for alias, source in aliases.items()
        )
        return df.select(
            "term", F.lit(name).alias("section"), *columns, *aliased_columns
        )

    read = partial(reports.read_term_reports, output)
    cards = read("tracker_cards").unpivot(
        "term", ["sales", "revenue", "avg_price", *CHANGE_COLUMNS], "measure", "value"
    )
    return [
        build_section("card", cards, "measure", "value"),
        build_section(
            "daily_sales", read("tracker_daily_sales"), "date", value="sales"
        ),
        build_section(
            "ranked_sales",
            read("tracker_top_sales"),
            "date",
            "itemid",
            place="sales_rank",
            value="sales",
        ),
        *(
            build_section(name, read("trend_history"), "measure", "date", value=name)
            for name in ("actual", "sma")
        ),
        build_section(
            "forecast",
            read("trend_forecasts"),
            "measure",
            "date",
            place="step",
            value="forecast",
        ),
        build_section(
            "top_items",
            read("trend_top_items"),
            "itemid",
            place="item_rank",
            value="forecasted_value",
        ),
    ]


CHOSEN_TERM_REPORT_SQL = f"""
WITH sections(term, section, measure, date, itemid, place, value) AS (
    SELECT term, 'card', unnest(['sales', 'revenue', 'avg_price', 'sales_change', 'revenue_change', 'price_change']),
           NULL::DATE, NULL::BIGINT, NULL::BIGINT,
           unnest([sales::DOUBLE, revenue, avg_price, sales_change, revenue_change, price_change])
    FROM ({CATEGORY_TRACKER_REFRESH_SQL})
    UNION ALL SELECT category, 'daily_sales', NULL, date, NULL, NULL, sales FROM ({TRACKED_DAILY_SALES_SQL})
    UNION ALL SELECT category, 'ranked_sales', NULL, date, itemid, sales_rank, sales FROM ({TOP_CATEGORY_CHANGES_SQL})
    UNION ALL SELECT category, unnest(['actual', 'sma']), measure, date, NULL, NULL, unnest([actual, sma])
    FROM ({CATEGORY_MOVING_AVERAGE_SQL})
    UNION ALL SELECT category, 'forecast', measure, date, NULL, step, forecast FROM ({CATEGORY_FORECAST_SQL})
    UNION ALL SELECT category, 'top_items', NULL, NULL, itemid, item_rank, forecasted_value
    FROM ({TOP_FORECAST_ITEMS_SQL}) WHERE rank_by = 'price')
FROM sections WHERE term IN (SELECT unnest([arg_min(term, term_pos), arg_max(term, term_pos)]) FROM watchlist)"""


def catch_up_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending observations, then aggregate sales by category over the updated change log."""
    output = create_empty_store(spark)
    reports.catch_up_and_report(
        create_seeded_store(spark, data_dir),
        output,
        read_table(spark, data_dir, "observations"),
    )
    return output.read("category_totals")


CATCH_UP_AND_REPORT_SQL = f"""WITH {sql.OBSERVATION_CHANGE_CTES},
extended AS (
    SELECT false AS is_new, seq, {sql.CHANGE_COLUMNS} FROM product_changes
    UNION ALL SELECT true, seq, {sql.CHANGE_COLUMNS} FROM compared WHERE known AND changed),
firsts AS (
    SELECT *, itemsoldcntshow - previous_sold AS units FROM extended
    QUALIFY row_number() OVER (PARTITION BY itemid, date ORDER BY is_new, seq) = 1)
SELECT category, sum(units)::BIGINT AS sales, coalesce(sum(f.price * units), 0) AS revenue,
       avg(f.price) AS avg_price, sum(if(is_new, units, 0))::BIGINT AS new_sales
FROM firsts f JOIN items USING (itemid) WHERE units >= 0 AND category IS NOT NULL GROUP BY category"""

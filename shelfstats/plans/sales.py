"""Queries on the sales facts: the first change per item and day, unless it decreased the sold counter."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.dates import DateLike
from shelfstats.operators import audits, periods, sales
from shelfstats.operators.watchlist import keep_tracked
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import (
    load_sales_facts,
    create_empty_store,
    load_log_and_snapshot,
)
from shelfstats.sources.folder import read_table

# Default as-of date for the period comparison; fixed so that results are reproducible.
COMPARISON_DAY = "2024-02-15"


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table used by all reports, with units and revenue, partitioned by date."""
    return create_empty_store(spark).publish(
        "sales_facts", load_sales_facts(spark, data_dir), partition_by=["date"]
    )


SALES_FACTS_SQL = (
    f"WITH {sql.FACTS_CTE} SELECT * RENAME (units AS diff_sales) FROM facts"
)


def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full change log with categories, names, and sales and price deltas, partitioned by date."""
    enriched_df = sales.enrich_changes(*load_log_and_snapshot(spark, data_dir))
    return create_empty_store(spark).publish(
        "enriched_changes", enriched_df, partition_by=["date"]
    )


ENRICH_CHANGES_SQL = f"""WITH {sql.ITEMS_CTE}
SELECT c.seq, itemid, c.date, category, name, c.price, c.itemsoldcntshow,
       c.itemsoldcntshow - previous_sold AS diff_sales, c.price - previous_price AS diff_price
FROM product_changes c LEFT JOIN items USING (itemid)"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units, total revenue and average price per category."""
    return sales.category_totals(load_sales_facts(spark, data_dir))


CATEGORY_TOTALS_SQL = f"""WITH {sql.FACTS_CTE}
SELECT category, sum(units)::BIGINT AS sales, coalesce(sum(revenue), 0) AS revenue, avg(price) AS avg_price
FROM facts WHERE category IS NOT NULL GROUP BY category"""


def category_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, average price and the summed sold counter per category and day."""
    return sales.summarize_categories_daily(load_sales_facts(spark, data_dir))


CATEGORY_DAILY_SUMMARY_SQL = (
    f"WITH {sql.DAILY_CTE} SELECT * EXCLUDE (n_items) FROM daily"
)


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold per day across all items."""
    return sales.sum_sales_by_day(
        sales.build_item_facts(read_table(spark, data_dir, "product_changes"))
    )


SALES_BY_DAY_SQL = f"WITH {sql.FACTS_CTE} SELECT date, sum(units)::BIGINT AS sales FROM facts GROUP BY date"


def tracked_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold per tracked category and day."""
    daily_df = category_daily_summary(spark, data_dir).select(
        "category", "date", "sales"
    )
    return keep_tracked(daily_df, read_table(spark, data_dir, "watchlist"))


TRACKED_DAILY_SALES_SQL = f"""WITH {sql.DAILY_CTE}
SELECT category, date, sales FROM daily WHERE category IN (SELECT term FROM watchlist)"""


def fact_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change log rows and units excluded from the sales facts, by day and reason."""
    return audits.fact_cleaning_audit(*load_log_and_snapshot(spark, data_dir))


FACT_CLEANING_AUDIT_SQL = f"""WITH {sql.ITEMS_CTE},
assessed AS (
    SELECT c.date, c.price, category, c.itemsoldcntshow - previous_sold AS units,
           row_number() OVER (PARTITION BY itemid, c.date ORDER BY c.seq) = 1 AS is_first,
           is_first AND units >= 0 AS is_fact
    FROM product_changes c LEFT JOIN items USING (itemid))
SELECT date, count(*) AS log_rows, count(*) FILTER (NOT is_first) AS repeat_rows,
       count(*) FILTER (is_first AND units < 0) AS negative_rows, count(*) FILTER (is_fact) AS fact_rows,
       count(*) FILTER (is_fact AND price IS NULL) AS unpriced_facts,
       count(*) FILTER (is_fact AND category IS NULL) AS uncategorized_facts,
       sum(if(is_fact, units, 0))::BIGINT AS fact_units, sum(units)::BIGINT AS net_units
FROM assessed GROUP BY date"""


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: DateLike = COMPARISON_DAY
) -> DataFrame:
    """Compare the last two change log dates on or before ``as_of`` with all other dates, per category."""
    changes_df = read_table(spark, data_dir, "product_changes")
    return periods.compare_periods(
        category_daily_summary(spark, data_dir), changes_df, as_of
    )


_PERIOD_MEASURES = """
       (sum(sales) FILTER (NOT recent))::BIGINT AS prior_sales,
       (sum(sales) FILTER (recent))::BIGINT AS recent_sales,
       sum(revenue) FILTER (NOT recent) AS prior_revenue, sum(revenue) FILTER (recent) AS recent_revenue,
       avg(avg_price) FILTER (NOT recent) AS prior_price, avg(avg_price) FILTER (recent) AS recent_price,
       100 * (prior_sales - recent_sales) / nullif(prior_sales, 0) AS sales_change,
       100 * (prior_revenue - recent_revenue) / nullif(prior_revenue, 0) AS revenue_change,
       prior_price - recent_price AS price_change"""

# Requires a ``comparison_day`` CTE that provides the as-of date.
COMPARISON_ON_DAY = f"""{sql.DAILY_CTE},
recent_dates AS (
    SELECT DISTINCT date FROM product_changes WHERE date <= (FROM comparison_day) ORDER BY date DESC LIMIT 2),
comparison AS (
    SELECT category, {_PERIOD_MEASURES}
    FROM (SELECT *, date IN (FROM recent_dates) AS recent FROM daily) GROUP BY category)"""

PERIOD_COMPARISON_SQL = f"""WITH comparison_day AS (SELECT DATE '{COMPARISON_DAY}'), {COMPARISON_ON_DAY}
SELECT * FROM comparison"""


def period_comparison_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time period comparison for every date in the change log."""
    changes_df = read_table(spark, data_dir, "product_changes")
    history_df = periods.build_period_comparison_history(
        category_daily_summary(spark, data_dir), changes_df
    )
    return history_df.select(
        "as_of", "category", "prior_sales", "recent_sales", *periods.CHANGE_COLUMNS
    )


PERIOD_COMPARISON_BACKFILL_SQL = f"""WITH {sql.DAILY_CTE},
moments AS (
    SELECT date AS as_of, lag(date, 1, date) OVER (ORDER BY date) AS recent_from
    FROM (SELECT DISTINCT date FROM product_changes)),
comparisons AS (
    SELECT as_of, category, {_PERIOD_MEASURES}
    FROM (SELECT *, date >= recent_from AS recent FROM moments JOIN daily ON date <= as_of)
    GROUP BY as_of, category)
SELECT as_of, category, prior_sales, recent_sales, sales_change, revenue_change, price_change FROM comparisons"""

"""Queries on prices, discounts and their effect on sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import pricing
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.sales import build_item_facts
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import load_log_and_snapshot
from shelfstats.sources.folder import read_table, read_tables


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's price validity intervals (SCD Type 2) from the change log."""
    return pricing.build_price_intervals(read_table(spark, data_dir, "product_changes"))


PRICE_HISTORY_INTERVALS_SQL = """
WITH closings AS (
    SELECT itemid, date, arg_max(price, seq) AS price
    FROM product_changes WHERE price IS NOT NULL GROUP BY itemid, date),
starts AS (FROM closings QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY itemid ORDER BY date))
SELECT itemid, date AS valid_from, lead(date) OVER (PARTITION BY itemid ORDER BY date) AS valid_to, price
FROM starts"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index for each category from its items' day-over-day price ratios."""
    return pricing.category_price_index(*load_log_and_snapshot(spark, data_dir))


CATEGORY_PRICE_INDEX_SQL = f"""WITH {sql.ITEMS_CTE}, {sql.BOUNDS_CTE},
closings AS (
    SELECT itemid, date, arg_max(price, seq) AS price FROM product_changes WHERE price > 0 GROUP BY itemid, date),
ratios AS (
    SELECT itemid, date, price / lag(price) OVER (PARTITION BY itemid ORDER BY date) AS ratio
    FROM (FROM (SELECT DISTINCT itemid FROM closings), days) ASOF LEFT JOIN closings USING (itemid, date))
SELECT category, r.date, count(ratio) AS n_items,
       100 * product(coalesce(geomean(ratio), 1)) OVER (PARTITION BY category ORDER BY r.date) AS price_index
FROM ratios r JOIN items USING (itemid) WHERE category IS NOT NULL GROUP BY category, r.date"""


def price_cut_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold in the week before each price cut with the week starting on the day of the cut."""
    changes = read_table(spark, data_dir, "product_changes")
    return pricing.price_cut_response(build_item_facts(changes), Calendar.of(changes))


PRICE_CUT_RESPONSE_SQL = f"""WITH {sql.FACTS_CTE}, {sql.BOUNDS_CTE}
SELECT itemid, cut.date, cut.previous_price, cut.price,
       100 * (cut.previous_price - cut.price) / cut.previous_price AS cut_percent,
       sum(if(f.date - cut.date BETWEEN -7 AND -1, f.units, 0))::BIGINT AS units_before,
       sum(if(f.date - cut.date BETWEEN 0 AND 6, f.units, 0))::BIGINT AS units_after
FROM facts cut JOIN facts f USING (itemid), bounds
WHERE cut.price > 0 AND cut.price < cut.previous_price AND cut.date BETWEEN first_date + 7 AND last_date - 6
GROUP BY itemid, cut.date, cut.previous_price, cut.price"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity: the percent change in units for a 1% change in price."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    return pricing.price_elasticity(build_item_facts(changes), product)


PRICE_ELASTICITY_SQL = f"""WITH {sql.FACTS_CTE},
centred AS (
    SELECT category, itemid, ln(price) - avg(ln(price)) OVER w AS x, ln(units) - avg(ln(units)) OVER w AS y
    FROM facts WHERE category IS NOT NULL AND units > 0 AND price > 0
    WINDOW w AS (PARTITION BY itemid) QUALIFY count(DISTINCT price) OVER w > 1)
SELECT category, count(DISTINCT itemid) AS n_items, count(*) AS n_facts, sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY category"""


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units by category and advertised discount band."""
    return pricing.discount_band_sales(read_table(spark, data_dir, "observations"))


DISCOUNT_BAND_SALES_SQL = """
WITH firsts AS (FROM observations QUALIFY row_number() OVER (PARTITION BY itemid, date ORDER BY seq) = 1),
moves AS (
    SELECT f.*, f.itemsoldcntshow - eve.itemsoldcntshow AS units
    FROM firsts f JOIN firsts eve ON eve.itemid = f.itemid AND eve.date = f.date - 1)
SELECT category, floor(discount / 10)::BIGINT * 10 AS band, count(*) AS item_days,
       count(DISTINCT itemid) AS n_items, sum(units)::BIGINT AS sales, avg(units) AS units_per_day
FROM moves WHERE units >= 0 GROUP BY category, band"""


def weekly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's week-over-week revenue change into volume, price, gained-item and lost-item effects."""
    changes, product = load_log_and_snapshot(spark, data_dir)
    return pricing.weekly_revenue_bridge(
        build_item_facts(changes), product, Calendar.of(changes)
    )


WEEKLY_REVENUE_BRIDGE_SQL = f"""WITH {sql.FACTS_CTE}, {sql.BOUNDS_CTE},
weeks AS (
    SELECT category, itemid, date_trunc('week', date)::DATE AS week_start, sum(units) AS q, sum(revenue) AS r
    FROM facts WHERE units > 0 AND price IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
before AS (SELECT category, itemid, week_start + 7 AS week_start, q AS q0, r AS r0 FROM weeks)
SELECT category, week_start, coalesce(sum(r0), 0) AS prior_revenue, coalesce(sum(r), 0) AS revenue,
       coalesce(sum((q - q0) * r0 / q0), 0) AS volume_effect, coalesce(sum((r / q - r0 / q0) * q), 0) AS price_effect,
       coalesce(sum(r) FILTER (q0 IS NULL), 0) AS gained_revenue,
       coalesce(sum(r0) FILTER (q IS NULL), 0) AS lost_revenue
FROM weeks FULL JOIN before USING (category, itemid, week_start), bounds
WHERE week_start BETWEEN date_trunc('week', first_date) + INTERVAL 7 DAY AND last_date GROUP BY category, week_start"""


def advertised_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each item's advertised discount against its prices over the previous 30 days."""
    return pricing.audit_discounts(
        *read_tables(spark, data_dir, "observations", "product_changes")
    )


ADVERTISED_DISCOUNT_AUDIT_SQL = """
WITH offers AS (
    SELECT itemid, date, category, price, discount FROM observations
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY date DESC, seq DESC) = 1
        AND price > 0 AND discount BETWEEN 1 AND 99),
history AS (
    SELECT itemid, date, 0 AS turn, seq, price FROM product_changes
    UNION ALL SELECT itemid, date, 1, seq, price FROM observations),
earlier AS (
    SELECT itemid, h.price AS was FROM history h JOIN offers o USING (itemid) WHERE h.price > 0 AND h.date < o.date
    QUALIFY o.date - h.date <= 30
        OR row_number() OVER (PARTITION BY itemid, o.date - h.date <= 30 ORDER BY h.date DESC, turn DESC, seq DESC) = 1)
SELECT *, 100 * (high_price - price) / high_price AS real_discount, discount - real_discount AS overstated_by
FROM offers LEFT JOIN (SELECT itemid, min(was) AS low_price, max(was) AS high_price FROM earlier GROUP BY itemid)
USING (itemid)"""

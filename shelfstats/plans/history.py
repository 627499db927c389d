"""Queries that derive per-item history from the change log."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs import repair
from shelfstats.operators import history
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import create_empty_store, create_seeded_store
from shelfstats.sources.folder import read_table


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to one net change per item and day and write it partitioned by date."""
    compacted = history.compact_log(read_table(spark, data_dir, "product_changes"))
    return create_empty_store(spark).publish(
        "compacted_changes", compacted, partition_by=["date"]
    )


COMPACT_CHANGE_LOG_SQL = """
SELECT max(seq) AS seq, itemid, date, last(itemsoldcntshow ORDER BY seq) AS itemsoldcntshow,
       last(price ORDER BY seq) AS price, first(previous_price ORDER BY seq) AS previous_price,
       first(previous_sold ORDER BY seq) AS previous_sold, count(*) AS n_changes,
       min(price) AS low_price, max(price) AS high_price
FROM product_changes GROUP BY itemid, date"""


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with previous values recomputed in date order, so late or duplicate runs do not inflate sales."""
    output_store = create_empty_store(spark)
    repair.repair_log(create_seeded_store(spark, data_dir), output_store)
    return output_store.read(repair.REPAIRED_LOG)


REPAIR_CHANGE_LOG_SQL = """
WITH starts AS (
    SELECT itemid, first(previous_price ORDER BY seq) AS start_price, first(previous_sold ORDER BY seq) AS start_sold
    FROM product_changes GROUP BY itemid),
replayed AS (
    SELECT *, lag(price, 1, start_price) OVER w AS was_price, lag(itemsoldcntshow, 1, start_sold) OVER w AS was_sold
    FROM product_changes JOIN starts USING (itemid) WINDOW w AS (PARTITION BY itemid ORDER BY date, seq))
SELECT seq, itemid, row_number() OVER (PARTITION BY itemid ORDER BY date, seq) AS change_no, date, itemsoldcntshow,
       price, was_price AS previous_price, was_sold AS previous_sold,
       was_price IS DISTINCT FROM r.previous_price OR was_sold <> r.previous_sold AS relinked
FROM replayed r WHERE coalesce(price <> was_price OR itemsoldcntshow <> was_sold, true)"""


def log_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose previous values do not match the item's preceding row, indicating lost or duplicate writes."""
    return history.find_chain_breaks(read_table(spark, data_dir, "product_changes"))


LOG_CHAIN_BREAKS_SQL = f"""
SELECT seq, itemid, date, previous_price, previous_sold, lag(seq) OVER w AS preceding_seq,
       lag(price) OVER w AS expected_price, lag(itemsoldcntshow) OVER w AS expected_sold,
       seq > min(seq) OVER (PARTITION BY {sql.CHANGE_COLUMNS}) AS replayed
FROM product_changes WINDOW w AS (PARTITION BY itemid ORDER BY seq)
QUALIFY preceding_seq IS NOT NULL
    AND (previous_sold <> expected_sold OR previous_price IS DISTINCT FROM expected_price)"""


def item_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged item's price and sold counter as of every Sunday in the log's date range."""
    return history.compute_weekly_states(read_table(spark, data_dir, "product_changes"))


ITEM_STATE_AS_OF_SQL = f"""WITH {sql.BOUNDS_CTE},
openings AS (FROM product_changes QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY date, seq) = 1),
moments AS (FROM openings, (SELECT date AS as_of FROM days WHERE isodow(date) = 7))
SELECT m.itemid, as_of, if(c.seq IS NULL, m.previous_price, c.price) AS price,
       coalesce(c.itemsoldcntshow, m.previous_sold) AS itemsoldcntshow, c.date AS changed_on
FROM moments m LEFT JOIN product_changes c ON c.itemid = m.itemid AND c.date <= as_of
QUALIFY row_number() OVER (PARTITION BY m.itemid, as_of ORDER BY c.date DESC, c.seq DESC) = 1"""


def corrected_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily units from each sold counter's high-water mark, so dips and rebounds do not count as sales."""
    return history.compute_corrected_sales(
        read_table(spark, data_dir, "product_changes")
    )


CORRECTED_ITEM_SALES_SQL = """
WITH marks AS (
    SELECT *, greatest(first_value(previous_sold) OVER w, max(itemsoldcntshow) OVER w) AS mark
    FROM product_changes WINDOW w AS (PARTITION BY itemid ORDER BY date, seq)),
rises AS (
    SELECT *, mark - lag(mark, 1, previous_sold) OVER (PARTITION BY itemid ORDER BY date, seq) AS rise FROM marks)
SELECT itemid, date, max(mark) AS high_mark, sum(rise)::BIGINT AS corrected_units,
       greatest(first(itemsoldcntshow - previous_sold ORDER BY seq), 0) AS reported_units
FROM rises GROUP BY itemid, date"""


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an item sold over ten times its baseline, and flag those that follow a counter dip."""
    return history.sales_spikes(read_table(spark, data_dir, "product_changes"))


SALES_SPIKES_SQL = f"""WITH {sql.FACTS_CTE}, {sql.BOUNDS_CTE},
assessed AS (
    SELECT *, (SELECT coalesce(sum(units), 0) FROM facts e
               WHERE e.itemid = f.itemid AND f.date - e.date BETWEEN 1 AND 28) AS usual
    FROM facts f, bounds WHERE units >= 20 AND date >= first_date + 28)
SELECT itemid, date, units, usual / 28 AS baseline,
       EXISTS (FROM product_changes c
               WHERE c.itemid = a.itemid AND c.date < a.date AND c.itemsoldcntshow > a.previous_sold) AS after_dip
FROM assessed a WHERE 28 * units > 10 * usual"""

"""Queries that backfill a streaming job from an archived table and return its stored output.

The table is replayed as several deliveries. For each one, the stream restarts from only the store and
its checkpoint, processes the available data and stops, as it would under a scheduler.
"""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstats.jobs.log_upkeep import rollback_since
from shelfstats.jobs.tracking import forward_log
from shelfstats.operators.listings import LISTING_KEY
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import create_empty_store, create_seeded_store
from shelfstats.plans.forecasts import CATEGORY_FORECAST_SQL
from shelfstats.plans.tracking import DETECT_CHANGES_SQL, FIRST_BAD_DAY, INGEST_RUNS_SQL
from shelfstats.sources import schemas, tables
from shelfstats.sources.folder import read_table
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.replay import split_into_deliveries
from shelfstats.sources.scratch import scratch_path
from shelfstats.sources.store import Store
from shelfstats.streaming import collection, items, sales


def _backfill(
    store: Store,
    data_dir: str,
    table: str,
    start: Callable[[Store, str], StreamingQuery],
    n_deliveries: int = 3,
) -> Store:
    spark = store.spark
    order_column, file_format = (
        ("batch_id", "json") if table == "responses" else ("seq", "parquet")
    )
    landing = scratch_path(spark, "landing")
    for delivery_df in split_into_deliveries(
        read_table(spark, data_dir, table), order_column, n_deliveries
    ):
        write_delivery(delivery_df, landing, file_format)
        start(store.latest(), landing).awaitTermination()
    return store.latest()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collection runs as they arrive and return the rows appended to the change log."""
    initial_store = create_seeded_store(spark, data_dir)
    store = _backfill(
        initial_store, data_dir, "responses", collection.start_ingest, n_deliveries=2
    )
    return store.read_added(tables.LOG, initial_store.version).select(
        *LISTING_KEY, *schemas.CHANGE.names
    )


STREAM_INGEST_SQL = INGEST_RUNS_SQL


def stream_collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rate-limited and failed pages per day and term as they arrive."""
    output = _backfill(
        create_empty_store(spark), data_dir, "responses", collection.start_health
    )
    return collection.read_health(output)


STREAM_COLLECTION_HEALTH_SQL = f"""WITH {sql.PAGES_CTE}
SELECT run_date, term, count(*) AS n_pages, count(*) FILTER (outcome = 'ok') AS ok_pages,
       count(*) FILTER (outcome = 'html') AS rate_limited_pages,
       n_pages - ok_pages - rate_limited_pages AS failed_pages, sum(n_listings)::BIGINT AS n_listings
FROM pages GROUP BY run_date, term"""


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit price and sold counter changes as observations arrive."""
    start_query = partial(items.start_changes, create_seeded_store(spark, data_dir))
    output = _backfill(create_empty_store(spark), data_dir, "observations", start_query)
    return output.read(items.CHANGES)


STREAM_CHANGES_SQL = DETECT_CHANGES_SQL


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest listing per item as observations arrive."""
    output = _backfill(
        create_empty_store(spark), data_dir, "observations", items.start_latest_listings
    )
    return items.read_latest_listings(output).drop("seq")


STREAM_LATEST_LISTINGS_SQL = """
SELECT itemid, min(date) OVER (PARTITION BY itemid) AS first_seen, date AS last_seen, * EXCLUDE (seq, date, itemid)
FROM observations QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY date DESC, seq DESC) = 1"""


def stream_price_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a logged price is a new all-time low for its item."""
    output = _backfill(
        create_empty_store(spark), data_dir, tables.LOG, items.start_price_alerts
    )
    return output.read(items.PRICE_ALERTS)


STREAM_PRICE_LOW_ALERTS_SQL = """
SELECT seq, itemid, date, price,
       least(min(previous_price) FILTER (previous_price > 0) OVER w,
             min(price) FILTER (price > 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier_low
FROM product_changes WINDOW w AS (PARTITION BY itemid ORDER BY seq) QUALIFY price > 0 AND price < earlier_low"""


def stream_category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales per category from the change log, including late-arriving rows."""
    start_query = partial(sales.start_daily_sales, create_seeded_store(spark, data_dir))
    output = _backfill(create_empty_store(spark), data_dir, tables.LOG, start_query)
    return sales.read_daily_sales(output)


STREAM_CATEGORY_DAILY_SALES_SQL = (
    f"WITH {sql.DAILY_CTE} SELECT * EXCLUDE (sold_counter) FROM daily"
)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five best sellers per category as change log rows arrive."""
    start_query = partial(
        sales.start_best_sellers, create_seeded_store(spark, data_dir)
    )
    output = _backfill(create_empty_store(spark), data_dir, tables.LOG, start_query)
    return sales.read_board(output)


def _leaderboard_sql(condition: str) -> str:
    return f"""WITH {sql.FACTS_CTE}
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY sum(units) DESC, itemid))::INT AS sales_rank,
       itemid, sum(units)::BIGINT AS sales
FROM facts WHERE category IS NOT NULL AND {condition} GROUP BY category, itemid QUALIFY sales_rank <= 5"""


STREAM_TOP_PRODUCTS_SQL = _leaderboard_sql("true")


def stream_undone_sales(
    spark: SparkSession, data_dir: str, first_bad_day: datetime.date = FIRST_BAD_DAY
) -> DataFrame:
    """Roll back bad runs and retract their already counted sales from the streaming leaderboard."""
    store = create_seeded_store(spark, data_dir)
    output = create_empty_store(spark)
    feed = scratch_path(spark, "feed")
    # Seed the feed: an empty change log is never forwarded, but should still produce a leaderboard.
    write_delivery(tables.scan_changes(store).limit(0), feed)

    def process_pending_changes() -> None:
        forward_log(store, feed)
        sales.start_best_sellers(store, output, feed).awaitTermination()

    process_pending_changes()
    rollback_since(store, first_bad_day)
    process_pending_changes()
    return sales.read_board(output)


STREAM_UNDONE_SALES_SQL = _leaderboard_sql(
    f"coalesce(seq < (SELECT min(seq) FROM product_changes WHERE date >= '{FIRST_BAD_DAY}'), true)"
)


def stream_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five-day sold counter forecast per category as change log rows arrive."""
    start_query = partial(sales.start_forecasts, create_seeded_store(spark, data_dir))
    output = _backfill(create_empty_store(spark), data_dir, tables.LOG, start_query)
    return sales.read_forecasts(output)


STREAM_CATEGORY_FORECAST_SQL = f"""
SELECT * EXCLUDE (measure) FROM ({CATEGORY_FORECAST_SQL}) WHERE measure = 'itemsoldcntshow'"""

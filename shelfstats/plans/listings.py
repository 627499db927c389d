"""Queries that parse catalog pages and raw display strings into typed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.jobs import ingest
from shelfstats.jobs import listings as listing_jobs
from shelfstats.operators import listings
from shelfstats.operators.shelf import summarize_archive
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import create_empty_store, stage_responses
from shelfstats.sources.folder import read_table, read_tables


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as valid or by its failure type."""
    return listings.classify_responses(read_table(spark, data_dir, "responses"))


CLASSIFY_RESPONSES_SQL = f"""WITH {sql.PAGES_CTE}
SELECT batch_id, term_pos, page, run_date, term, outcome, n_listings FROM pages"""


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per listing, leaving display strings unparsed."""
    return listings.extract_listings(read_table(spark, data_dir, "responses"))


EXTRACT_LISTINGS_SQL = f"WITH {sql.LISTINGS_CTE} SELECT * FROM shown"


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of raw listings, recording each row's first invalid field as its reject reason."""
    return listings.normalize_listings(read_table(spark, data_dir, "raw_listings"))


NORMALIZE_LISTINGS_SQL = f"WITH {sql.TYPED_RAW_CTE} SELECT seq, {sql.LISTING_COLUMNS}, reject_reason FROM typed_raw"


def scaled_sold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sold counters where the default parse mode, which reads "5K" as 500, differs from the true value."""
    return listings.compare_sold_parse_modes(
        read_table(spark, data_dir, "raw_listings")
    )


SCALED_SOLD_COUNTS_SQL = f"""
WITH parts AS (
    SELECT DISTINCT seq, itemsoldcntshow AS sold_text,
           regexp_extract({sql.trim_sql("itemsoldcntshow")},
                          '^([0-9][0-9,]*)(?:[.]([0-9]+))?([KM]?)[+]?(?: sold)?$',
                          ['whole', 'fraction', 'unit']) AS part
    FROM raw_listings),
amounts AS (
    SELECT *, try_cast(replace(part.whole, ',', '') || '.' || left(part.fraction, 6) AS DECIMAL(30, 6)) AS amount,
           CASE part.unit WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS multiplier
    FROM parts)
SELECT seq, sold_text, if(sold_text IS NULL, 0, try_cast(floor(amount * multiplier) AS BIGINT)) AS sold_scaled,
       {sql.parse_compat_count_sql("sold_text")} AS sold_compat, sold_scaled IS DISTINCT FROM sold_compat AS differs
FROM amounts"""


def strict_listing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only deliveries with no invalid raw listings, and return the validation results for every delivery."""
    store = create_empty_store(spark)
    listing_jobs.load_valid_deliveries(
        store, read_table(spark, data_dir, "raw_listings")
    )
    keys = ["date", "category"]
    row_counts = (
        store.read(listing_jobs.ACCEPTED_LISTINGS)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_written"))
    )
    return (
        store.read(listing_jobs.DELIVERY_VALIDATION_RESULTS)
        .join(row_counts, keys, "left")
        .fillna({"n_written": 0})
    )


STRICT_LISTING_GATE_SQL = f"""WITH {sql.TYPED_RAW_CTE}
SELECT date, category, count(*) AS n_listings, count_if(COLUMNS('^bad_'))::BIGINT,
       count(reject_reason) AS n_rejected, n_rejected = 0 AS accepted, if(accepted, n_listings, 0) AS n_written
FROM typed_raw GROUP BY date, category"""


def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid listings from the landed responses as typed observations."""
    store = create_empty_store(spark)
    ingest.collect_observations(store, stage_responses(spark, data_dir))
    return store.read(ingest.OBSERVATIONS)


COLLECT_OBSERVATIONS_SQL = f"""WITH {sql.TYPED_RAW_LISTINGS}
SELECT {sql.PAGE_ORDER}, {sql.LISTING_COLUMNS} FROM typed_shown WHERE reject_reason IS NULL"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses and unparseable listings with their reject reason and raw payload."""
    store = create_empty_store(spark)
    ingest.quarantine_responses(store, read_table(spark, data_dir, "responses"))
    return store.read(ingest.QUARANTINE)


INGEST_QUARANTINE_SQL = f"""WITH {sql.TYPED_RAW_LISTINGS}
SELECT batch_id, term_pos, page, -1 AS pos, run_date, term, outcome AS reason,
       to_json(struct_pack(status, content_type, body))::VARCHAR AS payload
FROM pages WHERE outcome <> 'ok'
UNION ALL
SELECT {sql.PAGE_ORDER}, date, category, reject_reason,
       to_json(struct_pack(itemid, price, itemsoldcntshow, name, instock, discount, ratingscore, review))::VARCHAR
FROM shown JOIN (SELECT {sql.PAGE_ORDER}, reject_reason FROM typed_shown) USING ({sql.PAGE_ORDER})
WHERE reject_reason IS NOT NULL"""


def union_listing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union listings from responses, raw listings and observations into one archive and summarize it."""
    store = create_empty_store(spark)
    listing_jobs.archive_listings(
        store,
        *read_tables(spark, data_dir, "responses", "raw_listings", "observations"),
    )
    return summarize_archive(store.read(listing_jobs.ARCHIVE))


UNION_LISTING_BATCHES_SQL = f"""WITH {sql.TYPED_RAW_LISTINGS}, {sql.TYPED_RAW_CTE},
archive AS (
    SELECT 'responses' AS source, {sql.LISTING_COLUMNS} FROM typed_shown WHERE reject_reason IS NULL
    UNION ALL SELECT 'raw_listings', {sql.LISTING_COLUMNS} FROM typed_raw WHERE reject_reason IS NULL
    UNION ALL SELECT 'observations', {sql.LISTING_COLUMNS} FROM (SELECT DISTINCT * FROM observations))
SELECT source, date, category, count(*) AS n_listings, count(DISTINCT itemid) AS n_items,
       sum(itemsoldcntshow)::BIGINT AS counter_sum, avg(price) AS avg_price
FROM archive GROUP BY source, date, category"""

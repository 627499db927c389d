"""Row count reconciliation from landed pages through to sales facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import min_by_columns, sum_or_zero
from shelfstats.functions.measures import units_sold
from shelfstats.operators import listings
from shelfstats.operators.changes import OBSERVATION_COLUMNS, compare_with_state
from shelfstats.operators.sales import with_item_details


def build_run_report(content: DataFrame, product: DataFrame) -> DataFrame:
    """Count the pages and listings from ``read_pages`` by outcome, per run and search term."""
    observations = listings.accepted_listings(content).select(
        *listings.LISTING_KEY, "category", *OBSERVATION_COLUMNS
    )
    compared = compare_with_state(observations, product, listings.LISTING_KEY)
    is_page = F.col("pos") == listings.WHOLE_PAGE
    is_rejected = F.col("reject_reason").isNotNull()
    is_known = F.col("known")
    is_changed = F.col("changed")
    is_first_listing = F.col("pos") == 0
    return (
        listings.union_batches(compared, content.filter(is_page | is_rejected))
        .groupBy("batch_id", F.col("category").alias("term"))
        .agg(
            F.count_if(is_first_listing | is_page).alias("n_pages"),
            F.count_if(is_first_listing | (is_page & ~is_rejected)).alias("ok_pages"),
            F.count_if(~is_page).alias("n_listings"),
            F.count_if(~is_page & is_rejected).alias("n_rejected"),
            F.count_if(~is_known).alias("n_unknown"),
            F.count_if(is_known & is_changed).alias("n_changed"),
            F.count_if(is_known & ~is_changed).alias("n_unchanged"),
        )
    )


def fact_cleaning_audit(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Reconcile log rows and units with the sales facts per date, counting dropped rows by reason."""
    item_days = changes.groupBy("itemid", "date").agg(
        F.count("*").alias("n_rows"),
        F.sum(units_sold()).alias("net_units"),
        F.min_by(units_sold(), "seq").alias("units"),
        *min_by_columns("seq", "price"),
    )
    is_fact = F.col("units") >= 0
    return (
        with_item_details(item_days, product)
        .groupBy("date")
        .agg(
            F.sum("n_rows").alias("log_rows"),
            F.sum(F.col("n_rows") - 1).alias("repeat_rows"),
            F.count_if(~is_fact).alias("negative_rows"),
            F.count_if(is_fact).alias("fact_rows"),
            F.count_if(is_fact & F.col("price").isNull()).alias("unpriced_facts"),
            F.count_if(is_fact & F.col("category").isNull()).alias(
                "uncategorized_facts"
            ),
            sum_or_zero(F.when(is_fact, F.col("units"))).alias("fact_units"),
            F.sum("net_units").alias("net_units"),
        )
    )

"""Approximate and ML-based queries. These are tested against error bounds rather than reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs import learning
from shelfstats.models.segments import assign_demand_segments
from shelfstats.operators import hidden_sales, sketches
from shelfstats.operators.sales import build_item_facts
from shelfstats.plans.common import (
    load_sales_facts,
    create_empty_store,
    load_log_and_snapshot,
    create_seeded_store,
)
from shelfstats.sources.folder import read_table


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items sold in each category, per month and overall."""
    return sketches.estimate_active_items(load_sales_facts(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price percentiles for each category."""
    return sketches.estimate_price_quantiles(load_sales_facts(spark, data_dir))


def approx_noisy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: items that account for at least 5% of their category's change log rows."""
    return sketches.find_heavy_hitters(*load_log_and_snapshot(spark, data_dir))


def estimate_hidden_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate actual daily units where sold counters are rounded to hundreds, dip, or were not collected."""
    return hidden_sales.estimate_hidden_sales(*load_log_and_snapshot(spark, data_dir))


def learned_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict next week's units and return its predictions for the log's last week."""
    output_store = create_empty_store(spark)
    learning.train_demand_model(create_seeded_store(spark, data_dir), output_store)
    return output_store.read("demand_predictions")


def learned_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on item names and predict the category of each held-out or unlabelled item."""
    output_store = create_empty_store(spark)
    learning.train_category_model(create_seeded_store(spark, data_dir), output_store)
    return output_store.read("category_suggestions").select(
        "itemid", "item_role", "category", "predicted_category"
    )


def item_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into five segments by sales volume, regularity and price."""
    return assign_demand_segments(
        build_item_facts(read_table(spark, data_dir, "product_changes"))
    )

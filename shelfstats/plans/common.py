"""Shared query helpers for loading common inputs and creating temporary stores and landing directories."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import sales
from shelfstats.sources.folder import read_table, read_tables
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.scratch import scratch_path
from shelfstats.sources.store import Store
from shelfstats.sources.tables import create_store


def load_log_and_snapshot(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the change log and product snapshot from ``data_dir``."""
    return read_tables(spark, data_dir, "product_changes", "product")


def load_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales facts from the change log in ``data_dir``, enriched with item categories and names."""
    return sales.build_sales_facts(*load_log_and_snapshot(spark, data_dir))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty temporary store for job output."""
    return Store(spark, scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store seeded with the watchlist, snapshot and change log from ``data_dir``."""
    return create_store(spark, scratch_path(spark, "store"), data_dir)


def stage_responses(spark: SparkSession, data_dir: str) -> str:
    """Write the archived responses as JSON to a new landing directory and return its path."""
    landing_dir = scratch_path(spark, "landing")
    write_delivery(read_table(spark, data_dir, "responses"), landing_dir, "json")
    return landing_dir

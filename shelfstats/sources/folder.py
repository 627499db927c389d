"""Readers for a directory of tables, each stored as ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shelfstats.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

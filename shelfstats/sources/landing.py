"""Readers and writers for landing directories, where new data arrives as files in any subdirectory layout.

Catalog pages arrive as JSON Lines, one response per line. All other tables arrive as Parquet.
"""

import datetime
import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shelfstats.sources import files, schemas

_CORRUPT_RECORD_COLUMN = "broken_line"


def landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the ``path``, ``uri``, ``size`` and ``modified`` time of every file under ``paths`` without opening it."""
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    columns = {
        "path": "path",
        "uri": "_metadata.file_path",
        "size": "length",
        "modified": "modificationTime",
    }
    return files_df.select(
        *(F.col(column).alias(name) for name, column in columns.items())
    )


def stream_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives in the landing directory."""
    reader = _stream_reader(spark).format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return reader.load(landing, recursiveFileLookup=True).select("path")


def as_literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def collect_file_paths(files_df: DataFrame) -> list[str]:
    """Collect the file paths to the driver, glob-escaped for Spark readers."""
    return [as_literal(row.path) for row in files_df.select("path").collect()]


def scan_responses(spark: SparkSession, landing: str | list[str]) -> DataFrame:
    """Read catalog pages from a directory or files. Corrupt records are kept in ``body`` with a null ``batch_id``."""
    return _load_responses(spark.read, landing)


def stream_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Like :func:`scan_responses`, but stream the files as they arrive."""
    return _load_responses(_stream_reader(spark), landing)


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files that are more than a week older than the newest one.
    return spark.readStream.option("maxFileAge", "36500d")


def _load_responses(
    reader: DataFrameReader | DataStreamReader, landing: str | list[str]
) -> DataFrame:
    schema = StructType(
        [*schemas.RESPONSES, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    raw_df = reader.schema(schema).json(
        landing,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        recursiveFileLookup=True,
    )
    return raw_df.withColumns(
        {
            "batch_id": F.when(
                F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.col("batch_id")
            ),
            "body": F.coalesce(_CORRUPT_RECORD_COLUMN, "body"),
        }
    ).drop(_CORRUPT_RECORD_COLUMN)


def scan_table(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read landed Parquet files with an explicit schema."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def stream_table(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from the landing directory with an explicit schema."""
    return (
        _stream_reader(spark).schema(schema).parquet(landing, recursiveFileLookup=True)
    )


def write_delivery(
    df: DataFrame, landing: str, file_format: str = "parquet", name: str | None = None
) -> None:
    """Atomically write ``df`` to a new subdirectory, so readers never see a partial delivery.

    The default name sorts after those of earlier deliveries, which is the fast path for incremental file discovery.
    """
    name = (
        name
        or f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
    delivery_path = f"{landing.rstrip('/')}/{name}"
    staging_path = files.make_staging_path(delivery_path)
    df.write.format(file_format).save(staging_path)
    files.publish_staged(df.sparkSession, staging_path, delivery_path)

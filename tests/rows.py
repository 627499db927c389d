"""Helpers for building small test tables and collecting results."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstats.sources import schemas


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(day_number)


_LISTING_DEFAULTS = {
    "date": day(1),
    "category": "lamps",
    "price": 10.0,
    "itemsoldcntshow": 0,
    "discount": 0,
    "review": 0,
}
_DEFAULTS = {
    "product": _LISTING_DEFAULTS,
    "observations": _LISTING_DEFAULTS,
    "product_changes": {
        "itemid": 1,
        "date": day(1),
        "price": 10.0,
        "itemsoldcntshow": 0,
        "previous_sold": 0,
    },
    "raw_listings": {"date": day(1), "category": "lamps", "itemid": "1", "review": ""},
    "responses": {
        "batch_id": 1,
        "run_date": day(1),
        "term": "lamps",
        "term_pos": 0,
        "status": 200,
    },
}


def make_arrow_table(table_name: str, columns: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with a declared schema from values for the space-separated ``columns``.

    Omitted columns are filled with a 1-based row number, a default value or null.
    """
    records = [
        {
            "seq": row_number,
            "page": row_number,
            "term_pos": row_number,
            "edit_id": row_number,
        }
        | _DEFAULTS.get(table_name, {})
        | dict(zip(columns.split(), row, strict=True))
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schemas.TABLES[table_name]))


def table(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, columns, rows))


def make_data_dir(path: Path, **tables: tuple[str, Iterable[tuple]]) -> str:
    """Write tables given as ``(columns, rows)`` to Parquet files in ``path``. Omitted tables are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, *tables.get(name, ("", []))),
            path / f"{name}.parquet",
        )
    return str(path)


def make_response_body(*listings) -> str:
    return json.dumps({"mods": {"listItems": listings}})


def values(df: DataFrame, columns: str, order_by: str | None = None) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted by ``order_by`` or else by ``columns``."""
    column_names = columns.split()
    rows = (
        df.coalesce(1)
        .sortWithinPartitions(*(order_by or columns).split())
        .select(*column_names)
        .collect()
    )
    return [row[0] if len(column_names) == 1 else tuple(row) for row in rows]

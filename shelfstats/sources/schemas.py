"""Schemas for all input tables.

DataFrames are unordered, so tables that depend on row order have an ordering column: ``seq``,
``term_pos`` or ``edit_id``. ``seq`` values are not comparable across tables.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_FLAG = BooleanType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


WATCHLIST = _build_schema(term_pos=_LONG, term=_TEXT)

WATCHLIST_EDITS = _build_schema(
    edit_id=_LONG, edited_at=TimestampNTZType(), edit_kind=_TEXT, term=_TEXT
)

RESPONSES = _build_schema(
    batch_id=_LONG,
    run_date=_DATE,
    term=_TEXT,
    term_pos=_LONG,
    page=_INT,
    status=_INT,
    content_type=_TEXT,
    body=_TEXT,
)

RAW_LISTINGS = _build_schema(
    seq=_LONG,
    date=_DATE,
    category=_TEXT,
    itemid=_TEXT,
    price=_TEXT,
    itemsoldcntshow=_TEXT,
    name=_TEXT,
    instock=_FLAG,
    discount=_TEXT,
    ratingscore=_TEXT,
    review=_TEXT,
)

# A typed listing, as observed for one search term on one day.
LISTING = _build_schema(
    date=_DATE,
    category=_TEXT,
    itemid=_LONG,
    price=_DOUBLE,
    itemsoldcntshow=_LONG,
    name=_TEXT,
    instock=_FLAG,
    discount=_LONG,
    ratingscore=_DOUBLE,
    review=_LONG,
)

OBSERVATIONS = PRODUCT = _build_schema(_build_schema(seq=_LONG), LISTING)

# A change to an item's price or sold counter, with the previous values.
CHANGE = _build_schema(
    itemid=_LONG,
    date=_DATE,
    itemsoldcntshow=_LONG,
    price=_DOUBLE,
    previous_price=_DOUBLE,
    previous_sold=_LONG,
)

PRODUCT_CHANGES = _build_schema(_build_schema(seq=_LONG), CHANGE)

# The change feed consumed by streams; see operators.corrections. Plain change log files are also accepted.
LOG_FEED = _build_schema(PRODUCT_CHANGES, withdrawn=_FLAG, opens_day=_FLAG)

# A listing's page and position on it. In this order, the columns also form the sort key for listings.
PAGE_POSITION = _build_schema(batch_id=_LONG, term_pos=_LONG, page=_INT, pos=_INT)

TABLES = {
    "watchlist": WATCHLIST,
    "watchlist_edits": WATCHLIST_EDITS,
    "responses": RESPONSES,
    "raw_listings": RAW_LISTINGS,
    "observations": OBSERVATIONS,
    "product": PRODUCT,
    "product_changes": PRODUCT_CHANGES,
}

# Stored tables add lineage columns, which are null for rows imported from existing tables.
STORED_TABLES = {
    "watchlist": _build_schema(WATCHLIST, added_by=_LONG),
    "product": PRODUCT,
    "product_changes": _build_schema(PRODUCT_CHANGES, PAGE_POSITION),
}

"""Jobs that load typed listings into the strictly validated table and the archive of all sources."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators import listings
from shelfstats.operators.skew import RangeSlicer
from shelfstats.sources import schemas
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Store

ACCEPTED_LISTINGS = "accepted_listings"
DELIVERY_VALIDATION_RESULTS = "delivery_verdicts"
ARCHIVE = "listing_archive"

_DELIVERY_KEYS = ["date", "category"]


def load_valid_deliveries(
    store: Store,
    raw_listings: DataFrame,
    sold_mode: str = "compat",
    fail_on_bad: bool = False,
) -> None:
    """Store the typed rows of each delivery (keyed by date and category) that has no unparseable values.

    With ``fail_on_bad``, any such value raises an error identifying its row and column, and nothing is
    stored. Otherwise each delivery overwrites the existing data for its date and category.
    """
    typed = listings.read_values(raw_listings, sold_mode)
    if fail_on_bad:
        listings.validate_listings(typed)
    typed = materialize(typed.drop("shown").distinct())
    validation_results = materialize(listings.delivery_verdicts(typed))
    accepted = RangeSlicer(typed, _DELIVERY_KEYS, ["seq"]).join(
        typed, validation_results.filter("accepted"), "left_semi"
    )
    accepted = accepted.select(*schemas.OBSERVATIONS.names)
    dates = _collect_distinct_dates(validation_results)
    if store.has(DELIVERY_VALIDATION_RESULTS):
        stored_listings, stored_results = (
            _filter_by_dates(store.read(name), dates)
            for name in (ACCEPTED_LISTINGS, DELIVERY_VALIDATION_RESULTS)
        )
        accepted = accepted.unionByName(
            RangeSlicer(stored_listings, _DELIVERY_KEYS, ["seq"]).join(
                stored_listings, validation_results, "left_anti"
            )
        )
        validation_results = validation_results.unionByName(
            stored_results.join(validation_results, _DELIVERY_KEYS, "left_anti")
        )
    with store.commit() as commit:
        commit.replace_partitions(
            DELIVERY_VALIDATION_RESULTS, validation_results, partition_by=["date"]
        )
        commit.drop_partitions(
            ACCEPTED_LISTINGS, lambda partition: partition["date"] in map(str, dates)
        )
        commit.append(ACCEPTED_LISTINGS, accepted, partition_by=["date"])


def archive_listings(
    store: Store,
    responses: DataFrame | None = None,
    raw_listings: DataFrame | None = None,
    observations: DataFrame | None = None,
) -> None:
    """Load the valid listings from the given sources into a single archive table.

    The ``place`` column locates each row in its source: by run, page and position, or by ``seq``. Only
    rows missing from the archive are appended, so loads may be split, overlap or be repeated.
    """
    listings_by_source = {}
    if responses is not None:
        listings_by_source["responses"] = listings.accepted_listings(
            listings.read_pages(responses)
        )
    if raw_listings is not None:
        listings_by_source["raw_listings"] = listings.normalize_listings(
            raw_listings
        ).filter(F.col("reject_reason").isNull())
    if observations is not None:
        listings_by_source["observations"] = observations.distinct()
    if not listings_by_source:
        raise ValueError("Give at least one source to archive")
    new_rows = listings.union_batches(
        *(_to_archive_schema(source, df) for source, df in listings_by_source.items())
    )
    if store.has(ARCHIVE):
        new_rows = materialize(new_rows)
        new_rows = new_rows.subtract(
            _filter_by_dates(
                store.read(ARCHIVE), _collect_distinct_dates(new_rows)
            ).filter(F.col("source").isin(list(listings_by_source)))
        )
    with store.commit() as commit:
        commit.append(ARCHIVE, new_rows, partition_by=["source", "date"])


def _to_archive_schema(source: str, df: DataFrame) -> DataFrame:
    source_position = F.concat_ws(
        "/", *(listings.LISTING_KEY if source == "responses" else ["seq"])
    )
    return df.select(
        F.lit(source).alias("source"),
        *schemas.LISTING.names,
        source_position.alias("place")
    )


def _collect_distinct_dates(df: DataFrame) -> list[datetime.date]:
    return df.agg(F.collect_set("date")).first()[0]


def _filter_by_dates(df: DataFrame, dates: list[datetime.date]) -> DataFrame:
    return df.filter(F.col("date").isin(dates))

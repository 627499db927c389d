"""Streaming jobs that track per-item state.

State is stored as a table in ``output``, with one row per item. A per-key state function would send all rows of a hot
key, such as a promoted item, to one task; with a table, each micro-batch can use the skew-resistant batch operators.
A micro-batch reads only the buckets containing its items, and writes state only for those items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats.functions.aggregates import max_by_columns
from shelfstats.jobs.tracking import filter_after_high_water_mark
from shelfstats.operators.changes import detect_changes
from shelfstats.operators.corrections import Correction, has_retractions
from shelfstats.operators.pricing import compute_lowest_prices, price_low_alerts
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources import schemas, tables
from shelfstats.sources.layers import read_latest_rows, replace_groups, upsert_rows
from shelfstats.sources.store import Commit, Store
from shelfstats.streaming.sink import start_file_commit_sink

CHANGES = "observed_changes"
LATEST_LISTINGS = "latest_listings"
PRICE_ALERTS = "price_low_alerts"
WITHDRAWN_ALERTS = "withdrawn_alerts"

_ITEM_STATES = "item_states"
_ITEM_PRICE_LOWS = "item_lows"


def start_changes(
    store: Store, output: Store, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Detect and append changes in incoming observations, using the snapshot in ``store`` as the initial state.

    ``seq`` must increase across micro-batches, so lower values are dropped as duplicates. The snapshot is
    copied once, in the first micro-batch, so that later changes to it do not affect the stream.
    """
    state_cols = ("seq", "price", "itemsoldcntshow")

    def process_batch(commit: Commit, observations: DataFrame) -> None:
        new_rows, last_seq = filter_after_high_water_mark(
            output, f"{CHANGES}_seq", observations
        )
        if not commit.has(_ITEM_STATES):
            upsert_rows(
                commit,
                _ITEM_STATES,
                get_first_row_per_item(tables.scan_products(store), *state_cols),
            )
        commit.append(
            CHANGES,
            detect_changes(
                new_rows, read_latest_rows(commit, _ITEM_STATES, among=new_rows)
            ),
        )
        if last_seq is not None:
            changes_by_item = commit.read_added(CHANGES, output.version).groupBy(
                "itemid"
            )
            upsert_rows(
                commit,
                _ITEM_STATES,
                changes_by_item.agg(*max_by_columns("seq", *state_cols)),
            )
            commit.mark(f"{CHANGES}_seq", last_seq)

    return start_file_commit_sink(
        output, CHANGES, landing, schemas.OBSERVATIONS, process_batch, interval
    )


def start_latest_listings(
    output: Store, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each item's latest listing, by date and ``seq``, and its first-seen date.

    Observations may be out of order or duplicated. Read the result with :func:`read_latest_listings`.
    """
    value_cols = [
        name for name in schemas.OBSERVATIONS.names if name not in ("itemid", "date")
    ]

    def process_batch(commit: Commit, observations: DataFrame) -> None:
        listings = observations.withColumn(
            "first_seen", F.col("date")
        ).withColumnRenamed("date", "last_seen")
        if (
            stored_listings := read_latest_rows(
                commit, LATEST_LISTINGS, among=observations
            )
        ) is not None:
            listings = listings.unionByName(stored_listings)
        latest_aggs = max_by_columns(
            F.struct("last_seen", "seq"), "last_seen", *value_cols
        )
        merged = listings.groupBy("itemid").agg(
            F.min("first_seen").alias("first_seen"), *latest_aggs
        )
        upsert_rows(commit, LATEST_LISTINGS, merged)

    return start_file_commit_sink(
        output, LATEST_LISTINGS, landing, schemas.OBSERVATIONS, process_batch, interval
    )


def read_latest_listings(output: Store) -> DataFrame | None:
    """Read each item's latest listing, or return ``None`` before the first micro-batch."""
    return read_latest_rows(output, LATEST_LISTINGS)


def start_price_alerts(
    output: Store, landing: str, interval: str | None = None, store: Store | None = None
) -> StreamingQuery:
    """Append an alert for each incoming log row that sets a new lowest price for its item.

    Alerts for retracted rows are moved to ``withdrawn_alerts``, and those items' lowest prices are rolled back.
    The earlier prices are read from the change log in ``store``, which is required only for retractions.
    """

    def process_batch(commit: Commit, changes: DataFrame) -> None:
        if has_retractions(changes):
            if store is None:
                raise ValueError(
                    "Log rows were withdrawn; name the store that they came from"
                )
            correction = Correction.of(changes, tables.scan_changes(store.latest()))
            _retract_alerts(commit, correction.first_seq)
            replace_groups(
                commit,
                _ITEM_PRICE_LOWS,
                correction.items,
                compute_lowest_prices(correction.earlier_of_items()),
            )
            changes = correction.added
        lowest_prices = read_latest_rows(commit, _ITEM_PRICE_LOWS, among=changes)
        commit.append(PRICE_ALERTS, price_low_alerts(changes, lowest_prices))
        upsert_rows(
            commit, _ITEM_PRICE_LOWS, compute_lowest_prices(changes, lowest_prices)
        )

    return start_file_commit_sink(
        output, PRICE_ALERTS, landing, schemas.LOG_FEED, process_batch, interval
    )


def _retract_alerts(commit: Commit, first_seq: int) -> None:
    is_retracted = F.col("seq") >= first_seq
    if commit.has(PRICE_ALERTS) and (
        affected_paths := commit.writes_with(PRICE_ALERTS, is_retracted)
    ):
        alerts = commit.read_writes(PRICE_ALERTS, affected_paths)
        commit.drop_writes(PRICE_ALERTS, affected_paths)
        commit.append(PRICE_ALERTS, alerts.filter(~is_retracted))
        commit.append(WITHDRAWN_ALERTS, alerts.filter(is_retracted))

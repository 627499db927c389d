"""Keep a store's change log and snapshot in sync with incoming observations.

The change log acts as a write-ahead log for the snapshot. One commit appends the changes and marks their
input as processed; a second applies them to the snapshot. A failure between the two loses no data: readers
still see the last complete snapshot, and every tracking job starts by applying any pending changes.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.operators import listings
from shelfstats.operators.changes import detect_changes, find_new_items
from shelfstats.operators.corrections import build_feed_rows
from shelfstats.operators.sequence import continue_sequence
from shelfstats.operators.snapshot import apply_changes
from shelfstats.sources import files, schemas, tables
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store

REJECTED_LISTINGS = "rejected_listings"
RETRACTED_CHANGES = "withdrawn_changes"
# Items inserted into the snapshot, each with the seq of the listing it first appeared in.
ADMITTED_ITEMS = "admitted_items"

# Marks: the log's highest seq, and the store version after which log rows are not yet applied to the snapshot.
LAST_LOGGED_SEQ = "last_logged_seq"
UNAPPLIED_SINCE = "unapplied_since"
# High-water marks: the highest seq processed for each input type.
_LAST_OBSERVATION_MARK = "last_observation_seq"
_LAST_RAW_LISTING_MARK = "last_raw_listing_seq"

_FORWARDED_BATCH_PREFIX = "log-until-version-"

_log = logging.getLogger(__name__)


def get_last_logged_seq(store: Store) -> int | None:
    """Return the highest ``seq`` ever logged. Scans the log only if it was adopted and never appended to."""
    high_water_mark = store.mark(LAST_LOGGED_SEQ)
    return (
        tables.scan_changes(store).agg(F.max("seq")).first()[0]
        if high_water_mark is None
        else high_water_mark
    )


def log_changes(
    store: Store, commit: Commit, changes: DataFrame, order_by: Sequence[str]
) -> None:
    """Append changes to the log, ordered by ``order_by``, for :func:`settle_snapshot` to apply."""
    changes = materialize(changes)
    n_changes = changes.count()
    _log.info("Found %d changes", n_changes)
    if not n_changes:
        return
    last_seq = get_last_logged_seq(store) or 0
    tables.append_changes(commit, continue_sequence(changes, order_by, last_seq))
    commit.mark(LAST_LOGGED_SEQ, last_seq + n_changes)
    commit.mark(UNAPPLIED_SINCE, store.version)


def settle_snapshot(store: Store) -> None:
    """Apply any pending log rows to the snapshot."""
    since_version = store.mark(UNAPPLIED_SINCE)
    if since_version is not None:
        _replace_snapshot(store, store.read_added(tables.LOG, since_version))


def recover_snapshot(store: Store) -> None:
    """Apply the full log to recover a snapshot that became stale outside these jobs."""
    _replace_snapshot(store, tables.scan_changes(store))


def _replace_snapshot(store: Store, changes: DataFrame) -> None:
    with store.commit() as commit:
        tables.update_product_states(
            commit, apply_changes(tables.scan_products(store), changes)
        )
        commit.mark(UNAPPLIED_SINCE, None)


def filter_after_high_water_mark(
    store: Store, mark_name: str, df: DataFrame, column: str = "seq"
) -> tuple[DataFrame, int | None]:
    """Return the rows above a stored high-water mark and the new mark, which is ``None`` if there are no new rows."""
    high_water_mark = store.mark(mark_name)
    new_df = (
        df if high_water_mark is None else df.filter(F.col(column) > high_water_mark)
    )
    return new_df, new_df.agg(F.max(column)).first()[0]


def _log_observation_changes(
    store: Store, commit: Commit, observations: DataFrame, insert_new: bool
) -> None:
    products = tables.scan_products(store)
    log_changes(
        store, commit, detect_changes(observations, products, insert_new), ["seq"]
    )
    if insert_new:
        _insert_new_items(
            commit, materialize(find_new_items(observations, products)), products
        )


def _insert_new_items(commit: Commit, items: DataFrame, products: DataFrame) -> None:
    """Insert items into the snapshot in order, offsetting their ``seq`` past the stored maximum if necessary."""
    min_new_seq = items.agg(F.min("seq")).first()[0]
    max_stored_seq = products.agg(F.max("seq")).first()[0]
    seq_offset = (
        0
        if None in (min_new_seq, max_stored_seq)
        else max(max_stored_seq + 1 - min_new_seq, 0)
    )
    tables.add_items(commit, items.withColumn("seq", F.col("seq") + seq_offset))
    commit.append(
        ADMITTED_ITEMS, items.select("itemid", F.col("seq").alias("listing_seq"))
    )


def track_observations(
    store: Store, observations: DataFrame, insert_new: bool = False
) -> None:
    """Log the changes detected in typed observations and update the snapshot.

    Observations at or below the highest ``seq`` already processed are skipped. With ``insert_new``,
    unknown items are inserted into the snapshot using their first observation and tracked from then on.
    """
    settle_snapshot(store)
    new_observations, last_seq = filter_after_high_water_mark(
        store, _LAST_OBSERVATION_MARK, observations
    )
    if last_seq is None:
        return
    with store.commit() as commit:
        _log_observation_changes(store, commit, new_observations, insert_new)
        commit.mark(_LAST_OBSERVATION_MARK, last_seq)
    settle_snapshot(store)


def merge_raw_listings(
    store: Store, raw_df: DataFrame, sold_mode: str = "compat", insert_new: bool = True
) -> None:
    """Parse raw text listings and track them like :func:`track_observations`, quarantining unparseable rows."""
    settle_snapshot(store)
    new_listings, last_seq = filter_after_high_water_mark(
        store, _LAST_RAW_LISTING_MARK, raw_df
    )
    if last_seq is None:
        return
    parsed_df = materialize(
        listings.with_reject_details(
            listings.read_values(new_listings, sold_mode)
        ).distinct()
    )
    reason = F.col("reject_reason")
    rejected_df = parsed_df.filter(reason.isNotNull()).select(
        "seq", "date", "category", reason.alias("reason"), "payload"
    )
    with store.commit() as commit:
        commit.append(REJECTED_LISTINGS, rejected_df)
        _log_observation_changes(
            store,
            commit,
            parsed_df.filter(reason.isNull()).select(*schemas.OBSERVATIONS.names),
            insert_new,
        )
        commit.mark(_LAST_RAW_LISTING_MARK, last_seq)
    settle_snapshot(store)


def bootstrap_store(spark: SparkSession, root: str, observations: DataFrame) -> Store:
    """Create a store and build its initial snapshot and log from collected observations."""
    store = tables.create_store(spark, root)
    track_observations(store, observations, insert_new=True)
    return store


def forward_log(store: Store, landing_dir: str) -> None:
    """Write log rows that have not been forwarded yet to a landing directory for downstream streaming jobs.

    Each batch is named after the store version it covers, so the directory doubles as the checkpoint.
    The batch also includes retractions for forwarded rows that have since been withdrawn (see ``corrections``).
    """
    batch_names = (
        name
        for name in files.list_visible_names(store.spark, landing_dir)
        if name.startswith(_FORWARDED_BATCH_PREFIX)
    )
    forwarded_version = max(
        (int(name.removeprefix(_FORWARDED_BATCH_PREFIX)) for name in batch_names),
        default=0,
    )
    pending_df = store.read_added(tables.LOG, forwarded_version).select(
        *schemas.PRODUCT_CHANGES.names
    )
    # After compaction, a new write can also contain rows that were already forwarded.
    if (
        forwarded_version
        and (
            last_forwarded_seq := get_last_logged_seq(
                Store(store.spark, store.root, forwarded_version)
            )
        )
        is not None
    ):
        was_forwarded = F.col("seq") <= last_forwarded_seq
        pending_df = pending_df.filter(~was_forwarded)
        if store.has(RETRACTED_CHANGES):
            retracted_df = (
                store.read_added(RETRACTED_CHANGES, forwarded_version)
                .filter(was_forwarded)
                .select(*pending_df.columns)
            )
            pending_df = build_feed_rows(
                pending_df,
                retracted_df,
                tables.scan_changes(store),
                store.read(RETRACTED_CHANGES).filter(was_forwarded),
            )
    if not pending_df.isEmpty():
        write_delivery(
            pending_df, landing_dir, name=f"{_FORWARDED_BATCH_PREFIX}{store.version}"
        )

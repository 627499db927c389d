"""Store maintenance: editing the watchlist, compacting small writes and importing legacy tables without ``seq``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstats.jobs.ingest import BROKEN_LINES, COLLECTED_FILES, INGESTED_FILES
from shelfstats.jobs.log_upkeep import cluster_writes, list_unclustered_writes
from shelfstats.jobs.tracking import (
    ADMITTED_ITEMS,
    LAST_LOGGED_SEQ,
    REJECTED_LISTINGS,
    filter_after_high_water_mark,
    settle_snapshot,
)
from shelfstats.operators.sequence import add_sequence
from shelfstats.operators.watchlist import apply_edits
from shelfstats.sources import schemas, tables
from shelfstats.sources.database import Database
from shelfstats.sources.store import Commit, Store

# High-water mark: the highest edit_id applied.
_LAST_EDIT_MARK = "last_edit_id"
# Per-table mark: the number of leading writes that need no further compaction.
_COMPACTED_WRITES_MARK = "compacted_writes"

_APPEND_ONLY_TABLES = (
    INGESTED_FILES,
    COLLECTED_FILES,
    BROKEN_LINES,
    REJECTED_LISTINGS,
    ADMITTED_ITEMS,
    tables.ADDITIONS,
)


def edit_watchlist(store: Store, edits: DataFrame) -> None:
    """Apply new edits to the stored watchlist. The history of removed terms is retained."""
    new_edits, last_edit_id = filter_after_high_water_mark(
        store, _LAST_EDIT_MARK, edits, "edit_id"
    )
    if last_edit_id is None:
        return
    with store.commit() as commit:
        tables.save_watchlist(
            commit, apply_edits(tables.scan_watchlist(store), new_edits)
        )
        commit.mark(_LAST_EDIT_MARK, last_edit_id)


def compact_store(store: Store) -> None:
    """Compact the writes added to the log and other append-only tables since the last compaction into one per table.

    Every job adds a directory to these tables, and every reader lists them all. Rows are unchanged, and each is
    rewritten at most once. Log rows are also clustered by week and item. A table's first write, which may be a full
    imported history, is not compacted. Superseded directories are not deleted; :meth:`Store.unused_folders` lists them.
    """
    settle_snapshot(store)
    compacted_counts = {name: 1 for name in _APPEND_ONLY_TABLES} | store.mark(
        _COMPACTED_WRITES_MARK, {}
    )
    pending_writes = {
        name: store.writes(name)[start:]
        for name, start in compacted_counts.items()
        if store.n_writes(name) > start + 1
    }
    unclustered_writes = (
        sorted({*list_unclustered_writes(store)} - {store.writes(tables.LOG)[0]})
        if store.n_writes(tables.LOG)
        else []
    )
    if not pending_writes and len(unclustered_writes) < 2:
        return
    with store.commit() as commit:
        if len(unclustered_writes) > 1:
            cluster_writes(store, commit, unclustered_writes)
        for name, writes in pending_writes.items():
            commit.drop_writes(name, writes)
            commit.append(name, store.read_writes(name, writes))
        commit.mark(
            _COMPACTED_WRITES_MARK,
            compacted_counts | {name: commit.n_writes(name) for name in pending_writes},
        )


def import_legacy_log(
    store: Store, legacy_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Import a change log without ``seq`` as the store's log, numbering its rows from 1 by ``order_by``.

    The store's log must be empty. Nothing is committed unless the source and target row counts match.
    """
    with store.commit() as commit:
        commit.mark(
            LAST_LOGGED_SEQ,
            _import_table(commit, tables.LOG, legacy_df, schemas.CHANGE, order_by),
        )


def import_database(store: Store, database: Database, order_by: Sequence[str]) -> None:
    """Import a database's snapshot and log, neither of which has a ``seq``, in a single commit.

    The log is ordered by ``order_by``. Each item's snapshot rows are ordered by date, earliest first.
    """
    snapshot_df = database.read(tables.SNAPSHOT, schemas.LISTING, split_by="itemid")
    log_df = database.read(tables.LOG, schemas.CHANGE, split_by="itemid")
    with store.commit() as commit:
        _import_table(commit, tables.SNAPSHOT, snapshot_df, schemas.LISTING, ["date"])
        commit.mark(
            LAST_LOGGED_SEQ,
            _import_table(commit, tables.LOG, log_df, schemas.CHANGE, order_by),
        )


def _import_table(
    commit: Commit,
    name: str,
    legacy_df: DataFrame,
    schema: StructType,
    order_by: Sequence[str],
) -> int:
    actual_types = dict(legacy_df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    errors += [
        f"there is no column {column} to order by"
        for column in order_by
        if column not in actual_types
    ]
    if errors:
        raise ValueError(f"Cannot import {name}: " + "; ".join(errors))
    if commit.has(name) and not commit.read(name).isEmpty():
        raise ValueError(f"The store at {commit.root} already has rows in {name}")

    commit.create(name, schemas.STORED_TABLES[name])
    commit.append(name, add_sequence(legacy_df, schema.names, order_by))
    n_read = legacy_df.count()
    n_written, last_seq = commit.read(name).agg(F.count("*"), F.max("seq")).first()
    if not n_read == n_written == (last_seq or 0):
        raise RuntimeError(
            f"Read {n_read} rows of {name} but wrote {n_written}, numbered up to {last_seq}"
        )
    return n_written

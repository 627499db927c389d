"""Maintenance jobs that append to, compact and roll back the stored change log.

Each job publishes a single commit, and only after validating the row count and checksum of rewritten rows against the
originals. Readers therefore always see a complete log, and an interrupted job can safely be rerun.
"""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.dates import week_start
from shelfstats.jobs.tracking import (
    LAST_LOGGED_SEQ,
    RETRACTED_CHANGES,
    get_last_logged_seq,
    settle_snapshot,
)
from shelfstats.operators.snapshot import revert_changes
from shelfstats.sources import schemas, tables
from shelfstats.sources.store import Commit, Store

ROWS_PER_FILE = 8_000_000
# Files may shrink below ROWS_PER_FILE, down to this size, to avoid leaving cores idle.
_FEWEST_ROWS_PER_FILE = 500_000
# Target row groups per week, and the (min, max) rows per group. A typical item falls in one group per week.
GROUPS_PER_WEEK = 16
GROUP_ROWS = (500, 500_000)

# Metadata key: the log folders that are already clustered.
_CLUSTERED = "clustered_log_writes"

_log = logging.getLogger(__name__)


def append_to_log(store: Store, changes: DataFrame) -> None:
    """Append rows that already have a ``seq``, such as part of another store's log, without applying them to the snapshot.

    Rows that are already logged or were retracted are skipped. Any other row at or below the log's last ``seq`` raises
    an error, because incremental consumers of the log would never see it.
    """
    settle_snapshot(store)
    changes = changes.to(schemas.PRODUCT_CHANGES)
    seq = F.col("seq")
    last_seq = get_last_logged_seq(store)
    min_seq, max_seq = changes.agg(F.min(seq), F.max(seq)).first()
    if max_seq is None:
        return
    if last_seq is not None and min_seq <= last_seq:
        _validate_already_logged(
            store, changes.filter(seq <= last_seq), min_seq, max_seq
        )
        if max_seq <= last_seq:
            return
        changes = changes.filter(seq > last_seq)
    with store.commit() as commit:
        tables.append_changes(commit, changes)
        commit.mark(LAST_LOGGED_SEQ, max_seq)


def reorganize_log(store: Store, whole: bool = False) -> None:
    """Compact the rows added since the last compaction, or the ``whole`` log, into a few clustered files.

    The data is unchanged. Afterwards, filters on ``itemid`` or ``date`` skip most row groups (see :func:`cluster_writes`).
    """
    settle_snapshot(store)
    if writes := store.writes(tables.LOG) if whole else list_unclustered_writes(store):
        with store.commit() as commit:
            cluster_writes(store, commit, writes)


def list_unclustered_writes(store: Store) -> list[str]:
    """Return the log folders whose rows are still in arrival order."""
    clustered_folders = tuple(store.mark(_CLUSTERED, []))
    return [
        path
        for path in store.writes(tables.LOG)
        if not path.endswith(clustered_folders)
    ]


def cluster_writes(store: Store, commit: Commit, writes: Sequence[str]) -> None:
    """Replace the given log folders with a single folder sorted by week, item and ``seq``.

    Each row group then spans a few dates and a narrow item range, so readers can prune on Parquet min/max statistics.
    A Bloom filter also skips row groups whose range covers an item that they do not contain.
    """
    changes = store.read_writes(tables.LOG, writes)
    _replace_writes(commit, writes, changes)
    _validate_same_rows(changes, commit.read_added(tables.LOG, store.version))


def rollback_changes(store: Store, first_seq: int) -> None:
    """Retract all log rows from ``first_seq`` onward and restore their items' previous values in the snapshot.

    The rows move unchanged to the ``withdrawn_changes`` table, and their ``seq`` values are never reused. Only log
    folders containing such rows are rewritten. Incremental consumers detect the rollback via :func:`get_log_generation`.
    """
    settle_snapshot(store)
    if not tables.scan_changes(store).filter(F.col("seq") >= first_seq).isEmpty():
        with store.commit() as commit:
            retract_changes(store, commit, first_seq)


def rollback_since(store: Store, first_bad_day: datetime.date) -> None:
    """Run :func:`rollback_changes` from the first log row dated on or after ``first_bad_day``, if there is one."""
    first_seq = (
        tables.scan_changes(store)
        .filter(F.col("date") >= first_bad_day)
        .agg(F.min("seq"))
        .first()[0]
    )
    if first_seq is not None:
        rollback_changes(store, first_seq)


def retract_changes(store: Store, commit: Commit, first_seq: int) -> None:
    """Perform :func:`rollback_changes` within ``commit``. Must be its first step, and the snapshot must be up to date."""
    is_retracted = F.col("seq") >= first_seq
    writes = store.writes_with(tables.LOG, is_retracted)
    changes = store.read_writes(tables.LOG, writes)
    commit.mark(LAST_LOGGED_SEQ, get_last_logged_seq(store))
    commit.append(RETRACTED_CHANGES, changes.filter(is_retracted))
    _replace_writes(commit, writes, changes.filter(~is_retracted))
    retained, retracted = (
        commit.read_added(name, store.version)
        for name in (tables.LOG, RETRACTED_CHANGES)
    )
    _validate_same_rows(changes, retained.unionByName(retracted))
    tables.update_product_states(
        commit, revert_changes(tables.scan_products(store), retracted)
    )


def get_log_generation(store: Store) -> int:
    """Return the number of times the log was rolled back. Within a generation, the log is append-only."""
    return store.n_writes(RETRACTED_CHANGES)


def _replace_writes(commit: Commit, writes: Sequence[str], df: DataFrame) -> None:
    # Add the week as a column so it is computed once per row; a sort expression would be evaluated on every comparison.
    df = df.withColumn("week", week_start(F.col("date")))
    sort_columns = ("week", "itemid", "seq")
    n_rows, n_weeks = df.agg(F.count("*"), F.count_distinct("week")).first()
    commit.drop_writes(tables.LOG, writes)
    remaining_folders = {path.rpartition("/")[2] for path in commit.writes(tables.LOG)}
    clustered_folders = [
        folder
        for folder in commit.marks.get(_CLUSTERED, [])
        if folder in remaining_folders
    ]
    if n_rows:
        rows_per_group = min(
            max(n_rows // (max(n_weeks, 1) * GROUPS_PER_WEEK), GROUP_ROWS[0]),
            GROUP_ROWS[1],
        )
        options = {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.bloom.filter.enabled#itemid": True,
            "parquet.bloom.filter.expected.ndv#itemid": rows_per_group,
        }
        # Including seq in the range partitioning key spreads an item that dominates a week over several files.
        min_partitions = min(
            commit.spark.sparkContext.defaultParallelism,
            n_rows // _FEWEST_ROWS_PER_FILE,
        )
        repartitioned = df.repartitionByRange(
            max(-(-n_rows // ROWS_PER_FILE), min_partitions), *sort_columns
        )
        commit.append(
            tables.LOG,
            repartitioned.sortWithinPartitions(*sort_columns).drop("week"),
            options=options,
        )
        clustered_folders.append(commit.writes(tables.LOG)[-1].rpartition("/")[2])
    commit.mark(_CLUSTERED, clustered_folders)
    _log.info("Rewrote %d folders of the log as one of %d rows", len(writes), n_rows)


def _validate_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise if the row counts or checksums differ. The checksum catches a lost row that is offset by a duplicate."""
    aggregates = F.count("*").alias("rows"), F.sum(
        F.xxhash64(*before.columns).cast("decimal(38, 0)")
    ).alias("checksum")
    read_stats, written_stats = (
        df.agg(*aggregates).first().asDict() for df in (before, after)
    )
    if read_stats != written_stats:
        raise RuntimeError(
            f"The log was left as it is: read {read_stats} but wrote {written_stats}"
        )


def _validate_already_logged(
    store: Store, changes: DataFrame, min_seq: int, max_seq: int
) -> None:
    for name in filter(store.has, (tables.LOG, RETRACTED_CHANGES)):
        existing = store.read(name).filter(F.col("seq").between(min_seq, max_seq))
        changes = changes.subtract(existing.select(*changes.columns))
    if (unmatched_seq := changes.agg(F.min("seq")).first()[0]) is not None:
        raise ValueError(
            f"The log has moved past seq {unmatched_seq} and has no such row"
        )

"""Replay of quarantined late pages into the change log, as if they had landed with their runs.

A late page cannot simply be appended. It precedes listings that are already logged, and can turn listings that were
no-ops, and so were never logged, into changes. Its run and all later runs are therefore rolled back and re-ingested
from their source files. The cost scales with those runs rather than with the full history.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.jobs.ingest import (
    ADMISSIONS,
    INGESTED_FILES,
    LEDGER,
    QUARANTINE,
    log_listing_changes,
    run_partition_filter,
)
from shelfstats.jobs.log_upkeep import retract_changes
from shelfstats.jobs.tracking import (
    UNAPPLIED_SINCE,
    get_last_logged_seq,
    settle_snapshot,
)
from shelfstats.operators import ledger, listings
from shelfstats.operators.skew import skew_join
from shelfstats.operators.snapshot import apply_changes
from shelfstats.sources import tables
from shelfstats.sources.landing import collect_file_paths, scan_responses
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stretch:
    """The range of ``runs`` to replay, with their ledger metadata. ``version`` is the store version before they arrived."""

    runs: list[int]
    arrivals: DataFrame
    version: int
    n_changes: int
    sold_mode: str
    insert_new: bool

    @classmethod
    def of(cls, store: Store, runs: list[int]) -> "_Stretch":
        arrivals = store.read_partitions(LEDGER, run_partition_filter(runs))
        is_on_time = (F.col("disposition") == ledger.INGESTED) & F.col(
            "reason"
        ).isNull()
        settings = F.struct("sold_mode", "insert_new")
        version, n_changes, used_settings, first_settings = arrivals.agg(
            F.min("store_version"),
            sum_or_zero("n_changes"),
            F.collect_set(F.when(is_on_time, settings)),
            F.min_by(settings, "delivery"),
        ).first()
        if len(used_settings) > 1:
            raise ValueError(
                f"The runs from {runs[0]} on were ingested with different settings; start at a later one"
            )
        return cls(
            runs,
            arrivals,
            version,
            n_changes,
            *(used_settings[0] if used_settings else first_settings),
        )


def replay_late_pages(
    store: Store, first_run: int | None = None, responses: DataFrame | None = None
) -> int:
    """Ingest the valid late pages from ``first_run`` onward (default: all runs) and return their count.

    The log, snapshot and quarantine end up as if these pages had arrived on time, except that the runs' log rows get
    new ``seq`` values; the old rows move to ``withdrawn_changes``. In the ledger, the pages become ``ingested`` and keep
    the reason ``late``. A late page stays quarantined if it is invalid or another response was ingested for it.

    This is intended for pages that were fetched with their run but delivered late. A page fetched after a newer run
    contains values that postdate its own run; exclude it with ``first_run``.

    Previously ingested pages are reread from their landing files. If those were moved, or consumed by a stream, pass
    ``responses`` that contain them. Raises an error if a page is missing, or if other jobs have since added or
    retracted log rows. The replay is published in a single commit and is idempotent.
    """
    settle_snapshot(store)
    if not (runs := _list_runs_from(store, first_run)):
        return 0
    stored_tables = (
        store.read_partitions(name, run_partition_filter(runs))
        for name in (QUARANTINE, LEDGER)
    )
    recovered = materialize(ledger.find_recoverable_pages(*stored_tables))
    n_pages, oldest_run = recovered.agg(F.count("*"), F.min("batch_id")).first()
    if not n_pages:
        return 0

    replay_range = _Stretch.of(store, _list_runs_from(store, oldest_run))
    first_seq = _find_first_logged_seq(store, replay_range)
    arrivals = ledger.mark_recovered(replay_range.arrivals, recovered).drop("n_changes")
    landed = (
        _read_responses_since(store, replay_range.version)
        if responses is None
        else responses
    )
    landed = landed.filter(F.col("batch_id") >= oldest_run).select(*recovered.columns)
    content = _read_ingested(landed, recovered, replay_range)
    with store.commit() as commit:
        new_changes = _rollback_and_replay(
            store, commit, replay_range, first_seq, listings.accepted_listings(content)
        )
        quarantine = store.read_partitions(
            QUARANTINE, run_partition_filter(replay_range.runs)
        )
        updated_tables = {
            LEDGER: ledger.with_change_counts(arrivals, new_changes),
            QUARANTINE: ledger.release_pages(quarantine, recovered, content),
        }
        for name, df in updated_tables.items():
            commit.drop_partitions(name, run_partition_filter(replay_range.runs))
            commit.append(name, df, partition_by=["batch_id"])
    _log.info(
        "Ingested %d late pages, and with them runs %s again",
        n_pages,
        replay_range.runs,
    )
    return n_pages


def _list_runs_from(store: Store, first_run: int | None) -> list[int]:
    runs = (
        {int(partition["batch_id"]) for partition in store.partitions(LEDGER)}
        if store.has(LEDGER)
        else ()
    )
    return sorted(run for run in runs if first_run is None or run >= first_run)


def _find_first_logged_seq(store: Store, replay_range: _Stretch) -> int | None:
    """Return the runs' first logged ``seq``. To be replayable, their rows must be complete and at the tail of the log."""
    log = store.read(tables.LOG)
    batch_id = F.col("batch_id")
    seq = F.col("seq")
    if (
        previous_seq := get_last_logged_seq(
            Store(store.spark, store.root, replay_range.version)
        )
    ) is not None:
        log = log.filter(seq > previous_seq)
    in_range = batch_id >= replay_range.runs[0]
    n_in_range, n_external, first_seq = log.agg(
        F.count_if(in_range),
        F.count_if(batch_id.isNull()),
        F.min(F.when(in_range, seq)),
    ).first()
    if n_external or n_in_range != replay_range.n_changes:
        raise ValueError(
            f"Since run {replay_range.runs[0]}, other jobs have added {n_external} log rows and withdrawn "
            f"{replay_range.n_changes - n_in_range}; start at a later run"
        )
    return first_seq


def _read_responses_since(store: Store, version: int) -> DataFrame:
    if not store.has(INGESTED_FILES):
        raise ValueError(
            "The store does not know which files its pages came in; name the landing folder"
        )
    ingested_files = store.read_added(INGESTED_FILES, version).filter(
        F.col("uri").isNotNull()
    )
    return scan_responses(
        store.spark, collect_file_paths(ingested_files.select("path").distinct())
    )


def _read_ingested(
    landed: DataFrame, recovered: DataFrame, replay_range: _Stretch
) -> DataFrame:
    """Parse the recovered pages together with exactly those landed responses that were previously ingested."""
    ingested = replay_range.arrivals.filter(F.col("disposition") == ledger.INGESTED)
    responses = ledger.filter_responses_by_arrivals(landed, ingested).unionByName(
        recovered
    )
    content = materialize(listings.read_pages(responses, replay_range.sold_mode))
    found_pages = content.filter(F.col("pos").isin(listings.WHOLE_PAGE, 0))
    if n_missing := ingested.join(found_pages, listings.PAGE_KEY, "left_anti").count():
        raise ValueError(
            f"{n_missing} ingested pages were not found unchanged, so their runs cannot be redone"
        )
    return content


def _rollback_and_replay(
    store: Store,
    commit: Commit,
    replay_range: _Stretch,
    first_seq: int | None,
    observations: DataFrame,
) -> DataFrame:
    """Roll the log and snapshot back to before the runs, apply ``observations``, and return the new log rows."""
    if first_seq is not None:
        retract_changes(store, commit, first_seq)
    if replay_range.insert_new and store.has(ADMISSIONS):
        inserted_items = store.read_partitions(
            ADMISSIONS, run_partition_filter(replay_range.runs)
        ).select("itemid")
        retained_products = skew_join(
            commit.read(tables.SNAPSHOT),
            inserted_items,
            "itemid",
            spread_by="seq",
            how="left_anti",
        )
        tables.replace_products(commit, retained_products)
        commit.drop_partitions(ADMISSIONS, run_partition_filter(replay_range.runs))
    n_existing_writes = commit.n_writes(tables.LOG)
    log_listing_changes(
        store,
        commit,
        observations,
        commit.read(tables.SNAPSHOT),
        replay_range.insert_new,
    )
    new_changes = commit.read_writes(
        tables.LOG, commit.writes(tables.LOG)[n_existing_writes:]
    )
    tables.update_product_states(
        commit, apply_changes(commit.read(tables.SNAPSHOT), new_changes)
    )
    commit.mark(UNAPPLIED_SINCE, None)
    return new_changes

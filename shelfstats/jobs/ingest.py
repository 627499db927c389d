"""Ingestion of landed catalog pages into the change log, the snapshot, the quarantine and the page ledger.

All input found by one call counts as one delivery. Any number of runs is processed in one pass, with the same result as
processing them sequentially. A run is closed once it or a newer run has been delivered. A page arriving after that
would revert the snapshot and produce spurious sales, so the entire page is quarantined until the ``late_pages`` job
replays it. The ledger records the disposition of every page.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfstats.jobs.tracking import log_changes, settle_snapshot
from shelfstats.operators import ledger, listings
from shelfstats.operators.changes import find_changes, find_new_items
from shelfstats.operators.sequence import continue_sequence
from shelfstats.sources import files, tables
from shelfstats.sources.deliveries import find_new_deliveries
from shelfstats.sources.landing import (
    as_literal,
    landed_files,
    collect_file_paths,
    scan_responses,
)
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store

QUARANTINE = "quarantine"
BROKEN_LINES = "broken_lines"
LEDGER = "page_ledger"
OBSERVATIONS = "observations"
INGESTED_FILES = "ingested_files"
COLLECTED_FILES = "collected_files"
# Items inserted into the snapshot from pages, each with the run that first listed it.
ADMISSIONS = "page_admissions"

# Metadata keys: the highest batch_id delivered so far, and the number of deliveries.
LAST_RUN = "last_run"
_N_DELIVERIES = "n_deliveries"

CommitCallback = Callable[[Commit], None]

_log = logging.getLogger(__name__)


def ingest_landing(
    store: Store, landing: str, sold_mode: str = "compat", insert_new: bool = False
) -> None:
    """Ingest files added to the landing folder since the last call, without listing or opening older deliveries."""
    new_deliveries = find_new_deliveries(store, INGESTED_FILES, landing)
    if new_deliveries.paths:
        log_run_changes(
            store,
            scan_responses(store.spark, new_deliveries.paths),
            sold_mode,
            insert_new,
            new_deliveries.acknowledge,
        )
    settle_snapshot(store)


def ingest_responses(
    store: Store,
    responses: DataFrame,
    sold_mode: str = "compat",
    insert_new: bool = False,
) -> None:
    """Log the changes from new runs in the responses, record all pages in the ledger, and update the snapshot.

    Items missing from the snapshot are ignored unless ``insert_new`` is set.
    """
    log_run_changes(store, responses, sold_mode, insert_new)
    settle_snapshot(store)


def log_run_changes(
    store: Store,
    responses: DataFrame,
    sold_mode: str = "compat",
    insert_new: bool = False,
    receipt: CommitCallback | None = None,
) -> None:
    """Run the logging phase of :func:`ingest_responses`, leaving the log ahead of the snapshot.

    ``receipt`` acknowledges the delivery in the same commit, so that it is never reprocessed. Without it, a call
    containing only known pages is indistinguishable from a retry and is not recorded in the ledger.
    Nothing is committed unless the ingested, quarantined and duplicate page counts add up to the landed count.
    """
    settle_snapshot(store)
    product = tables.scan_products(store)
    last_run = store.mark(LAST_RUN)
    observed_responses, line_metrics = _counting(responses, F.count("*"))
    content, runs, n_malformed = _parse_runs(
        store, observed_responses, sold_mode, last_run
    )
    closed_runs = [run for run in runs if last_run is not None and run <= last_run]
    arrivals = ledger.build_page_arrivals(
        content,
        (
            store.read_partitions(LEDGER, run_partition_filter(closed_runs))
            if closed_runs
            else None
        ),
    )
    is_late = F.col("reason") == listings.LATE
    if receipt is None and runs == closed_runs and arrivals.filter(is_late).isEmpty():
        return

    delivery_number = store.mark(_N_DELIVERIES, 0) + 1
    with store.commit() as commit:
        _quarantine_runs(commit, content, runs[len(closed_runs) :])
        if runs != closed_runs:
            log_listing_changes(
                store, commit, listings.accepted_listings(content), product, insert_new
            )
            commit.mark(LAST_RUN, runs[-1])
        entries = ledger.with_change_counts(
            arrivals, commit.read_added(tables.LOG, store.version)
        )
        metadata = {
            "delivery": delivery_number,
            "store_version": store.version,
            "sold_mode": sold_mode,
            "insert_new": insert_new,
        }
        entries = entries.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        entries, late_metrics = _counting(entries, F.count_if(is_late))
        commit.append(LEDGER, entries, partition_by=["batch_id"])
        if closed_runs and late_metrics.get["n"]:
            _log.warning(
                "Pages of runs %s came after run %d; see the table %s",
                closed_runs,
                last_run,
                QUARANTINE,
            )
            late_pages = ledger.late_pages(
                responses.filter(F.col("batch_id") <= last_run), arrivals
            )
            commit.append(QUARANTINE, late_pages, partition_by=["batch_id"])
        _validate_page_counts(
            store,
            commit,
            responses,
            line_metrics.get["n"] if runs else responses.count(),
            n_malformed,
        )
        commit.mark(_N_DELIVERIES, delivery_number)
        if receipt:
            receipt(commit)


def read_ledger(store: Store) -> DataFrame:
    """Return one row per landed page, with its disposition and the number of log rows it added."""
    return ledger.page_ledger(store.read(LEDGER))


def collect_observations(store: Store, landing: str, sold_mode: str = "compat") -> None:
    """Store the typed listings of newly landed runs, partitioned by date, overwriting those runs' existing data.

    If refetched pages land alongside their run's earlier files, only those pages are overwritten.
    """
    new_deliveries = find_new_deliveries(store, COLLECTED_FILES, landing)
    if not new_deliveries.paths and store.has(OBSERVATIONS):
        return
    content, runs, _ = _parse_runs(
        store, scan_responses(store.spark, new_deliveries.paths), sold_mode
    )
    continued_runs = _find_continued_runs(store, landing, runs)

    def read_retained_rows(table: str) -> DataFrame:
        page_keys = content.select(*listings.PAGE_KEY).distinct()
        return store.read_partitions(table, run_partition_filter(continued_runs)).join(
            page_keys, listings.PAGE_KEY, "left_anti"
        )

    with store.commit() as commit:
        _quarantine_runs(commit, content, runs)
        commit.drop_partitions(OBSERVATIONS, run_partition_filter(runs))
        commit.append(
            OBSERVATIONS, listings.accepted_listings(content), ["date", "batch_id"]
        )
        if continued_runs:
            commit.append(
                OBSERVATIONS, read_retained_rows(OBSERVATIONS), ["date", "batch_id"]
            )
            commit.append(
                QUARANTINE,
                read_retained_rows(QUARANTINE).filter(F.col("reason") != listings.LATE),
                ["batch_id"],
            )
        files_with_runs = new_deliveries.files.withColumn(
            "runs", F.lit(runs).cast("array<bigint>")
        )
        replace(new_deliveries, files=files_with_runs).acknowledge(commit)


def quarantine_responses(
    store: Store, responses: DataFrame, sold_mode: str = "compat"
) -> None:
    """Store only the failed pages and unparseable listings from the responses, partitioned by run."""
    content, runs, _ = _parse_runs(store, responses, sold_mode)
    with store.commit() as commit:
        _quarantine_runs(commit, content, runs)


def log_listing_changes(
    store: Store,
    commit: Commit,
    observations: DataFrame,
    product: DataFrame,
    insert_new: bool,
) -> None:
    """Log the changes that the page listings make to ``product``, and insert unknown items if ``insert_new`` is set."""
    log_changes(
        store,
        commit,
        find_changes(observations, product, listings.LISTING_KEY, insert_new),
        listings.LISTING_KEY,
    )
    if insert_new:
        max_seq = product.agg(F.max("seq")).first()[0] or 0
        sequenced = continue_sequence(observations, listings.LISTING_KEY, max_seq)
        inserted_items = tables.add_items(commit, find_new_items(sequenced, product))
        first_runs = observations.groupBy("itemid").agg(
            F.min("batch_id").alias("batch_id")
        )
        commit.append(
            ADMISSIONS,
            first_runs.join(inserted_items, "itemid", "left_semi"),
            partition_by=["batch_id"],
        )


def _counting(rows: DataFrame, count: Column) -> tuple[DataFrame, Observation]:
    """Attach ``count`` as the observed metric ``n``, computed by the first action. It may be missing for empty input."""
    observation = Observation()
    return rows.observe(observation, count.alias("n")), observation


def _validate_page_counts(
    store: Store, commit: Commit, responses: DataFrame, n_lines: int, n_malformed: int
) -> None:
    reconciliation = ledger.reconcile_delivery(
        *(commit.read_added(name, store.version) for name in (LEDGER, QUARANTINE))
    )
    counts = reconciliation.first().asDict()
    n_accounted = sum(counts.values())
    n_landed = n_lines - n_malformed
    if n_accounted != n_landed:
        # Tasks retried after an executor loss are double-counted in ``n_lines``, so recount before failing.
        n_landed = responses.count() - n_malformed
    if n_accounted != n_landed:
        raise RuntimeError(
            f"{n_landed} responses landed, but what was written accounts for {counts}"
        )
    _log.info("Pages: %s", counts)


def _find_continued_runs(store: Store, landing: str, runs: list[int]) -> list[int]:
    """Return the runs that also have pages in a previously collected file that is still in the landing folder.

    Each file is recorded with all runs of its delivery, and is reread only if one of those runs is delivered again.
    """
    if not store.has(COLLECTED_FILES):
        return []
    spark = store.spark
    root = files.qualify_path(store.spark, landing)
    collected_files = store.read(COLLECTED_FILES).filter(
        F.arrays_overlap("runs", F.lit(runs).cast("array<bigint>"))
    )
    folders = collected_files.agg(
        F.collect_set(F.regexp_replace("path", "[^/]*$", ""))
    ).first()[0]
    folders = [
        folder
        for folder in folders
        if folder.startswith(f"{root}/") and files.exists(spark, folder)
    ]
    existing_files = landed_files(spark, list(map(as_literal, folders)))
    paths = (
        collect_file_paths(
            existing_files.join(collected_files, existing_files.columns, "left_semi")
        )
        if folders
        else []
    )
    return (
        listings.list_runs(
            scan_responses(spark, paths).filter(F.col("batch_id").isin(runs))
        )
        if paths
        else []
    )


def _parse_runs(
    store: Store, responses: DataFrame, sold_mode: str, last_run: int | None = None
) -> tuple[DataFrame, list[int], int]:
    """Parse the responses once and return their content, their ascending run ids and the number of malformed lines."""
    content = materialize(listings.read_delivery(responses, sold_mode, last_run))
    runs, n_malformed, has_conflicts = ledger.summarize_delivery(content).first()
    _log.info("Read runs %s", runs)
    if has_conflicts:
        _log.warning(
            "Some pages came with several usable answers; see the table %s", QUARANTINE
        )
        content = materialize(ledger.reject_conflicts(content, responses))
    if n_malformed:
        _log.warning(
            "%d landed lines are no responses; see the table %s",
            n_malformed,
            BROKEN_LINES,
        )
        _quarantine_malformed_lines(store, content)
    return content, runs, n_malformed


def run_partition_filter(runs: list[int]) -> Callable[[dict[str, str]], bool]:
    """Return a predicate that selects the given runs' partitions in a table partitioned by ``batch_id``."""
    run_ids = set(runs)
    return lambda partition: int(partition["batch_id"]) in run_ids


def _quarantine_runs(commit: Commit, content: DataFrame, runs: list[int]) -> None:
    """Overwrite the runs' failed pages and unparseable listings. Late pages are kept, as they are stored nowhere else."""
    rejected = listings.get_rejected_content(content).filter(
        F.col("batch_id").isin(runs)
    )
    if commit.has(QUARANTINE):
        existing = commit.read_partitions(QUARANTINE, run_partition_filter(runs))
        rejected = rejected.unionByName(
            existing.filter(F.col("reason") == listings.LATE)
        )
    commit.drop_partitions(QUARANTINE, run_partition_filter(runs))
    commit.append(QUARANTINE, rejected, partition_by=["batch_id"])


def _quarantine_malformed_lines(store: Store, content: DataFrame) -> None:
    """Append malformed lines, deduplicated by payload because they have no run partition to overwrite."""
    malformed_lines = content.filter(F.col("batch_id").isNull()).select("payload")
    if store.has(BROKEN_LINES):
        malformed_lines = malformed_lines.subtract(store.read(BROKEN_LINES))
    if not malformed_lines.isEmpty():
        with store.commit() as commit:
            commit.append(BROKEN_LINES, malformed_lines)

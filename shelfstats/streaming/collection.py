"""Streaming jobs over catalog pages that land as JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats.jobs.ingest import log_run_changes
from shelfstats.jobs.tracking import settle_snapshot
from shelfstats.operators.calendar import list_weeks
from shelfstats.operators.listings import PAGE_KEY, with_page_outcome
from shelfstats.sources.landing import stream_responses
from shelfstats.sources.store import Commit, Store
from shelfstats.streaming.sink import (
    add_to_daily_totals,
    deduplicate_across_batches,
    start_commit_sink,
    for_each_batch,
)

HEALTH = "collection_health"

# Mark key for the ID of the last ingested micro-batch.
_INGESTED_BATCH = "ingest_batch"


def start_ingest(
    store: Store,
    landing: str,
    interval: str | None = None,
    sold_mode: str = "compat",
    insert_new: bool = False,
) -> StreamingQuery:
    """Ingest runs as they land. Each run must land atomically; late-arriving pages are quarantined.

    Each micro-batch is one delivery in the page ledger. Its ID is committed with its data, so replays are idempotent.
    """

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        latest_store = store.latest()
        if batch_id > latest_store.mark(_INGESTED_BATCH, -1):
            log_run_changes(
                latest_store,
                responses,
                sold_mode,
                insert_new,
                lambda commit: commit.mark(_INGESTED_BATCH, batch_id),
            )
        settle_snapshot(latest_store)

    return for_each_batch(
        stream_responses(store.spark, landing), store, "ingest", process_batch, interval
    )


def start_health(
    output: Store, landing: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated counts of successful, rate-limited and failed pages per run date and term."""
    group_keys = ["run_date", "term"]
    outcome = F.col("outcome")
    metrics = {
        "n_pages": F.lit(1),
        "ok_pages": outcome == "ok",
        "rate_limited_pages": outcome == "html",
        "failed_pages": ~outcome.isin("ok", "html"),
        "n_listings": F.col("n_listings"),
    }
    outcomes = with_page_outcome(
        stream_responses(output.spark, landing).dropna(subset=[*PAGE_KEY, *group_keys])
    )
    aggs = [F.max(metric.cast("long")).alias(name) for name, metric in metrics.items()]

    def process_batch(commit: Commit, pages: DataFrame) -> None:
        new_pages = deduplicate_across_batches(
            commit, HEALTH, pages, ["batch_id", "term_pos", *group_keys], "page", *aggs
        )
        new_pages = new_pages.select(*group_keys, *metrics)
        add_to_daily_totals(
            commit, HEALTH, new_pages, *group_keys, list_weeks(new_pages, "run_date")
        )

    return start_commit_sink(output, HEALTH, outcomes, process_batch, interval)


def read_health(output: Store) -> DataFrame:
    """Read the page counts per run date and term as of the last micro-batch."""
    return output.read(HEALTH).drop("week_start")

"""Ingestion ledger that tracks every landed catalog page.

An *arrival* is one version of a page in one delivery. Its ``disposition`` is ``repeated`` if an earlier delivery
contained the same version, ``quarantined`` if it has a rejection ``reason``, and ``ingested`` otherwise. A page that was
refetched with a different response is therefore not a duplicate, and is kept. A late page that is *recovered* from
quarantine becomes ``ingested`` and keeps its reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import min_by_columns, sum_or_zero
from shelfstats.operators.listings import (
    LATE,
    PAGE_KEY,
    WHOLE_PAGE,
    original_response_json,
    get_rejected_content,
    response_checksum,
    tag_listings,
    filter_usable_responses,
    with_original_response,
)
from shelfstats.sources import schemas

INGESTED = "ingested"
QUARANTINED = "quarantined"
REPEATED = "repeated"

# Rejection reason for a usable response when its delivery contains another usable response for the same page.
CONFLICT = "conflict"


def _page_version_key() -> Column:
    """Build the join key as a struct, so that pages with null key fields in their envelope still match."""
    return F.struct(*PAGE_KEY, "checksum").alias("version")


def _get_delivered_pages(content: DataFrame) -> DataFrame:
    """Reduce the output of ``read_delivery`` to one row per delivered page version."""
    reason = F.when(F.col("pos") == WHOLE_PAGE, F.col("reject_reason")).alias("reason")
    pages = content.filter(F.col("pos").isin(WHOLE_PAGE, 0))
    return pages.select(
        *PAGE_KEY, "checksum", F.col("category").alias("term"), "n_copies", reason
    )


def _build_page_quarantine_rows(
    responses: DataFrame, pages: DataFrame, reason: str
) -> DataFrame:
    """Build quarantine rows for ``pages``, each with the full response so that it can be reprocessed."""
    distinct_responses = responses.withColumn(
        "checksum", response_checksum()
    ).distinct()
    return distinct_responses.join(
        pages.select(_page_version_key(), "n_copies"),
        _page_version_key() == F.col("version"),
    ).select(
        *PAGE_KEY,
        F.lit(WHOLE_PAGE).alias("pos"),
        "run_date",
        "term",
        F.lit(reason).alias("reason"),
        original_response_json().alias("payload"),
        "checksum",
        "n_copies",
    )


def summarize_delivery(content: DataFrame) -> DataFrame:
    """Summarize a delivery in one row: its sorted ``runs``, malformed line count (``n_broken``) and ``has_conflicts``."""
    n_usable = F.count_if(F.col("reason").isNull()).alias("n_usable")
    return (
        _get_delivered_pages(content)
        .groupBy(*PAGE_KEY)
        .agg(n_usable, F.sum("n_copies").alias("n_lines"))
        .agg(
            F.sort_array(F.collect_set("batch_id")).alias("runs"),
            sum_or_zero(F.when(F.col("batch_id").isNull(), F.col("n_lines"))).alias(
                "n_broken"
            ),
            (F.count_if(F.col("n_usable") > 1) > 0).alias("has_conflicts"),
        )
    )


def reject_conflicts(content: DataFrame, responses: DataFrame) -> DataFrame:
    """Keep one usable response per page and reject the others as whole pages.

    The fetch order is unknown, and ingesting both would log the difference between them as sales. The response with
    the lowest checksum is kept, so that reruns are deterministic.
    """
    usable_pages = _get_delivered_pages(content).filter(F.col("reason").isNull())
    conflicts = usable_pages.withColumn(
        "least", F.min("checksum").over(Window.partitionBy(*PAGE_KEY))
    ).filter("checksum > least")
    deduplicated = content.join(
        conflicts.select(_page_version_key()),
        _page_version_key() == F.col("version"),
        "left_anti",
    )
    rejected = tag_listings(
        _build_page_quarantine_rows(responses, conflicts, CONFLICT)
    ).withColumnRenamed("reason", "reject_reason")
    return deduplicated.unionByName(rejected, allowMissingColumns=True)


def build_page_arrivals(
    content: DataFrame, previous_arrivals: DataFrame | None
) -> DataFrame:
    """Build arrivals from the output of ``read_delivery``, given the ``previous_arrivals`` of the same runs."""
    pages = _get_delivered_pages(content).filter(F.col("batch_id").isNotNull())
    disposition = F.when(F.col("reason").isNull(), INGESTED).otherwise(QUARANTINED)
    if previous_arrivals is None:
        return pages.withColumn("disposition", disposition)
    known_versions = previous_arrivals.filter(F.col("disposition") != REPEATED).select(
        _page_version_key()
    )
    is_new = F.col("version").isNull()
    status_columns = {
        "disposition": F.when(is_new, disposition).otherwise(REPEATED),
        "reason": F.when(is_new, F.col("reason")),
    }
    return (
        pages.join(known_versions, _page_version_key() == F.col("version"), "left")
        .withColumns(status_columns)
        .drop("version")
    )


def with_change_counts(arrivals: DataFrame, logged_changes: DataFrame) -> DataFrame:
    """Add ``n_changes``, the number of rows in ``logged_changes`` that came from each ingested page."""
    counts = logged_changes.groupBy(
        *PAGE_KEY, F.lit(INGESTED).alias("disposition")
    ).agg(F.count("*").alias("n_changes"))
    return arrivals.join(counts, [*PAGE_KEY, "disposition"], "left").fillna(
        {"n_changes": 0}
    )


def late_pages(responses: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Build quarantine rows for the late arrivals."""
    return _build_page_quarantine_rows(
        responses, arrivals.filter(F.col("reason") == LATE), LATE
    ).drop("checksum", "n_copies")


def filter_responses_by_arrivals(
    responses: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the responses that match an arrival on page key and checksum."""
    with_checksum = responses.withColumn("checksum", response_checksum())
    return with_checksum.join(
        arrivals.select(_page_version_key()),
        _page_version_key() == F.col("version"),
        "left_semi",
    ).drop("checksum")


def find_recoverable_pages(quarantine: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the first usable late response, in its original form, for each page with no ingested version."""
    is_late = F.col("reason") == LATE
    disposition = F.col("disposition")
    pending_pages = arrivals.filter(is_late).join(
        arrivals.filter(disposition == INGESTED), PAGE_KEY, "left_anti"
    )
    usable_responses = filter_usable_responses(
        _quarantine_to_responses(quarantine.filter(is_late))
    )
    candidates = usable_responses.join(
        pending_pages.select(_page_version_key(), "delivery"),
        _page_version_key() == F.col("version"),
    )
    value_columns = [name for name in schemas.RESPONSES.names if name not in PAGE_KEY]
    return candidates.groupBy(*PAGE_KEY).agg(
        *min_by_columns(F.struct("delivery", "checksum"), *value_columns)
    )


def mark_recovered(arrivals: DataFrame, recovered: DataFrame) -> DataFrame:
    """Mark the quarantined arrivals that match ``recovered`` (see :func:`find_recoverable_pages`) as ingested."""
    is_quarantined = F.col("disposition") == QUARANTINED
    is_recovered = F.col("version").isNotNull()
    joined = arrivals.filter(is_quarantined).join(
        _select_version_keys(recovered), _page_version_key() == F.col("version"), "left"
    )
    updated = joined.withColumn(
        "disposition", F.when(is_recovered, INGESTED).otherwise(QUARANTINED)
    )
    return updated.drop("version").unionByName(arrivals.filter(~is_quarantined))


def release_pages(
    quarantine: DataFrame, recovered: DataFrame, content: DataFrame
) -> DataFrame:
    """Remove the ``recovered`` pages from quarantine and add any of their listings that are rejected in ``content``."""
    is_released = (_page_version_key() == F.col("version")) & (F.col("reason") == LATE)
    remaining = (
        _quarantine_to_responses(quarantine)
        .join(_select_version_keys(recovered), is_released, "left_anti")
        .select(*quarantine.columns)
    )
    return remaining.unionByName(
        get_rejected_content(content).join(recovered, PAGE_KEY, "left_semi")
    )


def _quarantine_to_responses(quarantine: DataFrame) -> DataFrame:
    return with_original_response(quarantine).withColumn(
        "checksum", response_checksum()
    )


def _select_version_keys(responses: DataFrame) -> DataFrame:
    return responses.withColumn("checksum", response_checksum()).select(
        _page_version_key()
    )


def reconcile_delivery(arrivals: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row with the counts of a delivery's ``ingested``, ``quarantined`` and ``repeated`` responses.

    Quarantined responses are counted from ``quarantine`` itself, so a page that was never written there shows up as a shortfall.
    """
    disposition = F.col("disposition")
    arrival_counts = arrivals.select(
        (disposition == INGESTED).cast("long").alias(INGESTED),
        (F.col("n_copies") - (disposition != REPEATED).cast("long")).alias(REPEATED),
    )
    quarantine_counts = quarantine.filter(F.col("pos") == WHOLE_PAGE).select(
        F.lit(1).alias(QUARANTINED)
    )
    counts = arrival_counts.unionByName(quarantine_counts, allowMissingColumns=True)
    return counts.agg(
        *(sum_or_zero(name).alias(name) for name in (INGESTED, QUARANTINED, REPEATED))
    )


def page_ledger(arrivals: DataFrame) -> DataFrame:
    """Return one row per page with its repeat count and the disposition of its ingested arrival, or else of its first."""
    ingested_first = F.struct(
        F.col("disposition") != INGESTED, "delivery", "reason", "checksum"
    )
    pages = arrivals.groupBy(*PAGE_KEY).agg(
        *min_by_columns(ingested_first, "term", "disposition", "reason"),
        F.min("delivery").alias("first_delivery"),
        (F.sum("n_copies") - 1).alias("n_repeats"),
        F.max("n_changes").alias("n_changes"),
    )
    return pages.select(
        *PAGE_KEY,
        "term",
        "first_delivery",
        "n_repeats",
        "disposition",
        "reason",
        "n_changes",
    )

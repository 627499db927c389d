"""Queries on the tracked search terms and the pages to fetch for them."""

from pyspark.sql import DataFrame, SparkSession

from shelfstats.jobs.maintenance import edit_watchlist
from shelfstats.operators import watchlist
from shelfstats.plans import common_sql as sql
from shelfstats.plans.common import create_seeded_store
from shelfstats.sources.folder import read_table, read_tables
from shelfstats.sources.tables import scan_watchlist


def apply_watchlist_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending track and untrack requests and return the updated watchlist with each term's rank."""
    store = create_seeded_store(spark, data_dir)
    edit_watchlist(store, read_table(spark, data_dir, "watchlist_edits"))
    return watchlist.rank_terms(scan_watchlist(store)).select(
        "term", "list_rank", "added_by"
    )


APPLY_WATCHLIST_EDITS_SQL = """
WITH additions AS (
    SELECT term, term_pos, NULL::BIGINT AS added_by FROM watchlist
    UNION ALL SELECT term, NULL, edit_id FROM watchlist_edits WHERE edit_kind = 'track' AND term <> ''),
standing AS (
    FROM additions a
    WHERE NOT EXISTS (
        FROM watchlist_edits e
        WHERE e.edit_kind = 'untrack' AND e.term = a.term AND e.term <> ''
          AND (a.added_by IS NULL OR e.edit_id > a.added_by))
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY added_by NULLS FIRST) = 1)
SELECT term, row_number() OVER (ORDER BY added_by NULLS FIRST, term_pos) AS list_rank, added_by FROM standing"""


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that one collection run has to fetch."""
    return watchlist.page_manifest(read_table(spark, data_dir, "watchlist"))


PAGE_MANIFEST_SQL = (
    "SELECT term_pos, term, unnest(generate_series(1, 50))::INT AS page FROM watchlist"
)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or failed pages of each run, with the reason for refetching."""
    return watchlist.pages_to_refetch(
        *read_tables(spark, data_dir, "responses", "watchlist")
    )


PAGES_TO_REFETCH_SQL = f"""WITH {sql.PAGES_CTE},
due AS (FROM (SELECT DISTINCT batch_id FROM responses), ({PAGE_MANIFEST_SQL}))
SELECT batch_id, term_pos, page, due.term, coalesce(outcome, 'not_landed') AS reason
FROM due LEFT JOIN pages USING (batch_id, term_pos, page) WHERE reason <> 'ok'"""

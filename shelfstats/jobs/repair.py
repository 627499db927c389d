"""Rebuild a change log corrupted by late, missing or duplicated runs."""

from pyspark.sql import functions as F

from shelfstats.operators.history import replay_log
from shelfstats.operators.skew import with_row_number
from shelfstats.sources import schemas, tables
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Store

REPAIRED_LOG = "repaired_changes"
DROPPED_ROWS = "dropped_changes"


def repair_log(store: Store, output: Store) -> None:
    """Replay the log in date order and publish the repaired log and the dropped no-op rows as separate tables.

    ``change_no`` numbers the retained rows of each item. Dropped rows keep their logged values, and the source log is
    not modified. Nothing is published unless the row counts of the two tables add up to that of the log.
    """
    changes = tables.scan_changes(store)
    replayed_df = materialize(replay_log(changes))
    repaired_df = with_row_number(
        replayed_df.filter("changed"), ["itemid"], ["date", "seq"], "change_no"
    )
    dropped_df = (
        replayed_df.filter(~F.col("changed"))
        .drop("previous_price", "previous_sold")
        .select("*", "logged.*")
    )
    with output.commit() as commit:
        commit.replace(
            REPAIRED_LOG,
            repaired_df.select(
                "seq", "itemid", "change_no", *schemas.CHANGE.names[1:], "relinked"
            ),
        )
        commit.replace(DROPPED_ROWS, dropped_df.select(*schemas.PRODUCT_CHANGES.names))
        n_kept = commit.read(REPAIRED_LOG).count()
        n_dropped = commit.read(DROPPED_ROWS).count()
        if n_kept + n_dropped != (n_read := changes.count()):
            raise RuntimeError(
                f"Read {n_read} log rows, but kept {n_kept} and dropped {n_dropped}"
            )

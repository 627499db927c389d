"""Operators on the snapshot, which holds the last known state of every tracked item.

An item can have several snapshot rows. Reads use the row with the lowest ``seq``,
while updates apply to all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import min_by_columns
from shelfstats.operators.skew import skew_join
from shelfstats.sources import schemas

_DETAIL_COLUMNS = [name for name in schemas.PRODUCT.names if name != "itemid"]


def get_first_row_per_item(product: DataFrame, *columns: str) -> DataFrame:
    """Return ``itemid`` and the given columns (all by default) from each item's lowest-``seq`` row."""
    return product.groupBy("itemid").agg(
        *min_by_columns("seq", *(columns or _DETAIL_COLUMNS))
    )


def get_item_categories(product: DataFrame, *columns: str) -> DataFrame:
    """Return the category and any extra columns from each item's first row, excluding null categories."""
    return get_first_row_per_item(product, "category", *columns).filter(
        F.col("category").isNotNull()
    )


def inner_join_category(df: DataFrame, product: DataFrame, *columns: str) -> DataFrame:
    """Add the category to a table with at most one row per item and day, dropping uncategorized items."""
    return df.join(get_item_categories(product, *columns), "itemid")


def left_join_category(
    changes: DataFrame, product: DataFrame, *columns: str
) -> DataFrame:
    """Add the category, null if unknown, to every row of a log that may be skewed by item."""
    return skew_join(
        changes,
        get_first_row_per_item(product, "category", *columns),
        "itemid",
        spread_by="seq",
    )


def get_last_logged_state(changes: DataFrame) -> DataFrame:
    """Return ``log_price`` and ``log_sold`` from each item's highest-``seq`` log row."""
    return changes.groupBy("itemid").agg(
        F.max_by("price", "seq").alias("log_price"),
        F.max_by("itemsoldcntshow", "seq").alias("log_sold"),
    )


def apply_changes(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Update every snapshot row of a changed item with its last logged price (even if null) and counter."""
    updated = skew_join(
        product, get_last_logged_state(changes), "itemid", spread_by="seq"
    ).withColumns(
        {
            "price": F.when(F.col("log_sold").isNull(), F.col("price")).otherwise(
                F.col("log_price")
            ),
            "itemsoldcntshow": F.coalesce("log_sold", "itemsoldcntshow"),
        }
    )
    return updated.select(*product.columns)


def revert_changes(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll back every snapshot row of a changed item to the price (even if null) and counter before its first change."""
    previous_state = F.col("previous_price").alias("price"), F.col(
        "previous_sold"
    ).alias("itemsoldcntshow")
    return apply_changes(
        product,
        changes.select("itemid", F.bitwise_not("seq").alias("seq"), *previous_state),
    )


def flag_repairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``repaired`` flag, true where a row's price or counter differs from ``before``."""
    state = F.struct("price", "itemsoldcntshow")
    joined = after.join(before.select("seq", state.alias("was")), "seq", "left")
    return joined.select(
        *after.columns, (~state.eqNullSafe(F.col("was"))).alias("repaired")
    )


def reconcile_snapshot(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each item's snapshot state and last logged state, with a reconciliation ``status``."""
    snapshot_state = get_first_row_per_item(
        product, "price", "itemsoldcntshow"
    ).withColumnsRenamed(
        {"price": "snapshot_price", "itemsoldcntshow": "snapshot_sold"}
    )
    same_price = F.col("snapshot_price").eqNullSafe(F.col("log_price"))
    status = (
        F.when(F.col("snapshot_sold").isNull(), "not_in_snapshot")
        .when(F.col("log_sold").isNull(), "never_changed")
        .when(same_price & (F.col("snapshot_sold") == F.col("log_sold")), "in_sync")
        .otherwise("stale")
    )
    return snapshot_state.join(get_last_logged_state(changes), "itemid", "full").select(
        "itemid",
        status.alias("status"),
        "snapshot_price",
        "snapshot_sold",
        "log_price",
        "log_sold",
    )


def dedupe_snapshot(product: DataFrame) -> DataFrame:
    """Deduplicate to each item's first row, adding its row and category counts and a flag for conflicting state."""
    state = F.struct("price", "itemsoldcntshow")
    items = product.groupBy("itemid").agg(
        *min_by_columns("seq", *_DETAIL_COLUMNS),
        F.count("*").alias("n_rows"),
        F.count_distinct("category").alias("n_categories"),
        (F.min(state) != F.max(state)).alias("state_conflict"),
    )
    return items.select(
        *schemas.PRODUCT.names, "n_rows", "n_categories", "state_conflict"
    )

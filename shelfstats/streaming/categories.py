"""Item-to-category lookups for streams that aggregate by category.

Each stream maintains its own lookup table, bucketed by item, and queries it only for the items in a micro-batch.
Items that tracking adds to the snapshot are upserted from the store's additions table. The snapshot is rescanned only
after it has been replaced, e.g. manually. Diffing it against the lookup table then identifies the recategorized items,
so that their contributions can be reassigned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.skew import skew_join
from shelfstats.operators.snapshot import get_item_categories
from shelfstats.sources import tables
from shelfstats.sources.layers import read_latest_rows, upsert_rows
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store


def has_category_changed() -> Column:
    """Return whether an item from :func:`track_category_changes` has gained, lost or changed its category."""
    return ~F.col("category").eqNullSafe(F.col("old_category"))


def track_category_changes(
    commit: Commit, lookup_table: str, store: Store, batch_df: DataFrame
) -> DataFrame:
    """Return ``itemid``, ``old_category`` and ``category`` for batch items and those recategorized since the last call.

    Either category may be null. Items for which both are null are excluded.
    """
    recategorized = _sync_category_lookup(commit, lookup_table, store)
    batch_items = (
        read_latest_rows(commit, lookup_table, among=batch_df)
        .dropna()
        .withColumn("old_category", F.col("category"))
    )
    return materialize(
        batch_items
        if recategorized is None
        else batch_items.join(recategorized, "itemid", "left_anti").unionByName(
            recategorized
        )
    )


def _sync_category_lookup(
    commit: Commit, lookup_table: str, store: Store
) -> DataFrame | None:
    """Sync the lookup table with the snapshot. Return the recategorized items, or ``None`` if there cannot be any."""
    mark_key = f"{lookup_table}_catalog"
    fingerprint = tables.catalog_stamp(store)
    n_additions = tables.count_additions(store)
    synced_fingerprint, n_processed = commit.marks.get(mark_key, (None, 0))
    commit.mark(mark_key, (fingerprint, n_additions))
    if not commit.has(lookup_table):
        upsert_rows(
            commit, lookup_table, get_item_categories(tables.scan_products(store))
        )
        return None
    if fingerprint != synced_fingerprint:
        old_lookup = read_latest_rows(commit, lookup_table).withColumnRenamed(
            "category", "old_category"
        )
        recategorized = materialize(
            old_lookup.join(
                get_item_categories(tables.scan_products(store)), "itemid", "full"
            ).filter(has_category_changed())
        )
    elif n_additions > n_processed:
        # An item can have log rows before it is added to the snapshot, so treat it as recategorized from null.
        new_items = tables.scan_additions(store, n_processed).dropna()
        recategorized = materialize(
            new_items.withColumn("old_category", F.lit(None).cast("string"))
        )
    else:
        return None
    upsert_rows(commit, lookup_table, recategorized.select("itemid", "category"))
    return recategorized


def get_affected_categories(items: DataFrame) -> DataFrame:
    """Return the distinct old and new categories of the items from :func:`track_category_changes`."""
    return (
        items.select(F.explode(F.array("old_category", "category")).alias("category"))
        .dropna()
        .distinct()
    )


def items_of(commit: Commit, lookup_table: str, categories: DataFrame) -> DataFrame:
    """Return ``category`` and ``itemid`` of all items in the given categories. This scans the full lookup table."""
    return skew_join(
        read_latest_rows(commit, lookup_table).dropna(),
        categories,
        "category",
        spread_by="itemid",
        how="left_semi",
    )

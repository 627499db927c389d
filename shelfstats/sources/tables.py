"""The three tables that make up a tracker's state: the watchlist, the snapshot and the change log."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.sources import files, schemas
from shelfstats.sources.folder import table_path
from shelfstats.sources.store import Commit, Store

WATCHLIST = "watchlist"
SNAPSHOT = "product"
LOG = "product_changes"
# Items added to the snapshot, each with its category and the sequence number of the addition.
ADDITIONS = "catalog_additions"

# Mark keys: a hash of the snapshot's paths paired with the fingerprint they inherited, and the number of additions.
_INHERITED_STAMP = "catalog_stamp"
_N_ADDITIONS = "n_catalog_additions"


def create_store(spark: SparkSession, root: str, data_dir: str | None = None) -> Store:
    """Create a store with three empty tables, or with whichever of them exist in ``data_dir``.

    Tables in ``data_dir`` are registered in place to avoid copying a long history.
    """
    store = Store(spark, root)
    if store.version:
        raise FileExistsError(f"There already is a store at {root}")
    with store.commit() as commit:
        for name, schema in schemas.STORED_TABLES.items():
            if data_dir is None:
                commit.create(name, schema)
            elif files.exists(spark, table_path(data_dir, name)):
                commit.adopt(name, schema, table_path(data_dir, name))
    return store


def scan_watchlist(store: Store) -> DataFrame:
    """Read the tracked search terms; ``term_pos`` defines their order."""
    return store.read(WATCHLIST)


def scan_products(store: Store) -> DataFrame:
    """Read the latest complete snapshot."""
    return store.read(SNAPSHOT)


def scan_changes(store: Store) -> DataFrame:
    """Read the full change log, without its lineage columns."""
    return store.read(LOG).select(*schemas.PRODUCT_CHANGES.names)


def save_watchlist(commit: Commit, watchlist: DataFrame) -> None:
    """Replace the list of tracked terms."""
    commit.replace(WATCHLIST, watchlist.to(schemas.STORED_TABLES[WATCHLIST]))


def replace_products(commit: Commit, product: DataFrame) -> None:
    """Replace the snapshot. The old one stays readable, so ``product`` may be derived from it."""
    commit.replace(SNAPSHOT, product.to(schemas.PRODUCT))


def update_product_states(commit: Commit, product: DataFrame) -> None:
    """Replace the snapshot with one that differs only in prices and counters, preserving the catalog fingerprint."""
    fingerprint = catalog_stamp(commit)
    replace_products(commit, product)
    commit.mark(_INHERITED_STAMP, (catalog_stamp(commit), fingerprint))


def add_items(commit: Commit, new_items: DataFrame) -> DataFrame:
    """Append items that are not yet in the snapshot, one row per item, and return the stored rows."""
    fingerprint = catalog_stamp(commit)
    addition_id = count_additions(commit) + 1
    commit.append(SNAPSHOT, new_items)
    stored_items = commit.read_writes(SNAPSHOT, commit.writes(SNAPSHOT)[-1:])
    commit.append(
        ADDITIONS,
        stored_items.select("itemid", "category", F.lit(addition_id).alias("addition")),
    )
    commit.mark(_INHERITED_STAMP, (catalog_stamp(commit), fingerprint))
    commit.mark(_N_ADDITIONS, addition_id)
    return stored_items


def count_additions(state: Store | Commit) -> int:
    """Return the number of times :func:`add_items` has appended to the snapshot."""
    return state.marks.get(_N_ADDITIONS, 0)


def scan_additions(store: Store, n_processed: int) -> DataFrame:
    """Read ``itemid`` and ``category`` of the items added after the first ``n_processed`` additions."""
    return (
        store.read(ADDITIONS).filter(F.col("addition") > n_processed).drop("addition")
    )


def catalog_stamp(state: Store | Commit) -> str:
    """Return a fingerprint that changes whenever items or categories may have changed, except via :func:`add_items`."""
    digest = hashlib.sha256(repr(state.writes(SNAPSHOT)).encode()).hexdigest()
    recorded_digest, inherited_fingerprint = state.marks.get(
        _INHERITED_STAMP, (None, None)
    )
    return inherited_fingerprint if recorded_digest == digest else digest


def append_changes(commit: Commit, changes: DataFrame) -> None:
    """Append rows to the change log; their ``seq`` values must continue its sequence."""
    commit.append(LOG, changes)

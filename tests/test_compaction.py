from shelfstats import cli
from shelfstats.jobs import tracking
from shelfstats.jobs.maintenance import compact_store
from shelfstats.operators.changes import detect_changes
from shelfstats.sources import tables
from shelfstats.sources.store import Store
from tests.rows import day, table, values


def _make_observations(spark, counter: int):
    return table(
        spark,
        "observations",
        "seq date itemid price itemsoldcntshow",
        [(counter, day(1), 7, 2.0, counter)],
    )


def _track_counters(store: Store, *counters: int) -> Store:
    for counter in counters:
        tracking.track_observations(store, _make_observations(store.spark, counter))
    return store


def _make_store(spark, base_dir, *counters: int) -> Store:
    """Create a single-item store with one change log write per counter value."""
    return _track_counters(
        tracking.bootstrap_store(
            spark, str(base_dir / "store"), _make_observations(spark, 0)
        ),
        *counters,
    )


def test_compaction_preserves_rows_and_rewrites_them_at_most_once(spark, tmp_path):
    before = _make_store(spark, tmp_path, 1, 2, 3)
    cli.main(["compact-store", "--store", before.root])
    store = before.latest()
    assert (before.n_writes(tables.LOG), store.n_writes(tables.LOG)) == (3, 2)
    assert sorted(tables.scan_changes(store).collect()) == sorted(
        tables.scan_changes(before).collect()
    )
    assert sum(f"/{tables.LOG}/" in folder for folder in store.unused_folders()) == 2

    version = store.version
    compacted_files = set(tables.scan_changes(store).inputFiles())
    compact_store(store)
    assert store.version == version

    compact_store(_track_counters(store, 4, 5))
    assert store.n_writes(tables.LOG) == 3 and compacted_files < set(
        tables.scan_changes(store).inputFiles()
    )
    assert values(tables.scan_changes(store), "itemsoldcntshow") == [1, 2, 3, 4, 5]


def test_compaction_preserves_pending_changes_and_exactly_once_forwarding(
    spark, tmp_path
):
    store = _make_store(spark, tmp_path, 1, 2)
    feed_dir = str(tmp_path / "feed")
    tracking.forward_log(store, feed_dir)
    with store.commit() as commit:
        pending = detect_changes(
            _make_observations(spark, 3), tables.scan_products(store)
        )
        tracking.log_changes(store, commit, pending, ["seq"])
    compact_store(store)
    tracking.forward_log(store, feed_dir)
    assert store.n_writes(tables.LOG) == 2
    assert values(tables.scan_products(store), "itemsoldcntshow") == [3]
    assert values(
        spark.read.option("recursiveFileLookup", True).parquet(feed_dir),
        "itemsoldcntshow",
    ) == [1, 2, 3]

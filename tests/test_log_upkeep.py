"""Appending to, reorganizing and rolling back the change log never drops or duplicates rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfstats.jobs import log_upkeep, tracking
from shelfstats.jobs.log_upkeep import (
    RETRACTED_CHANGES,
    append_to_log,
    reorganize_log,
    rollback_changes,
)
from shelfstats.operators.sales import filter_item
from shelfstats.sources import files, tables
from shelfstats.sources.store import Commit, Store
from tests.compare import assert_same_rows
from tests.rows import day, table, values

N_ROWS = 240_000


@pytest.fixture
def empty(spark, tmp_path) -> Store:
    return tables.create_store(spark, str(tmp_path / "empty"))


def _make_large_change_log(spark):
    """Build a 12-week change log for 8,000 items, with 10% of rows skewed to item 0 and some late-arriving rows."""
    seq = F.col("id")
    day_offset = F.greatest(
        F.floor(seq * 84 / N_ROWS) - F.when(seq % 31 == 0, 20).otherwise(0), F.lit(0)
    )
    return spark.range(N_ROWS).select(
        seq.alias("seq"),
        F.when(seq % 10 == 0, 0)
        .otherwise(F.pmod(F.xxhash64(seq), F.lit(8_000)))
        .alias("itemid"),
        F.date_add(F.lit(day(1)), day_offset.cast("int")).alias("date"),
        seq.alias("itemsoldcntshow"),
        F.when(seq % 7 > 0, 2.5).alias("price"),
        F.lit(1.0).alias("previous_price"),
        (seq - 1).alias("previous_sold"),
    )


def _count_scanned_rows(df) -> int:
    """Return the number of rows the Parquet scan outputs after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_reorganize_enables_data_skipping_for_item_and_week_filters(spark, empty):
    log = _make_large_change_log(spark)
    for start in range(0, N_ROWS, N_ROWS // 4):
        append_to_log(
            empty, log.filter(F.col("seq").between(start, start + N_ROWS // 4 - 1))
        )
    assert (
        _count_scanned_rows(filter_item(tables.scan_changes(empty), 4_321))
        > N_ROWS // 2
    )
    reorganize_log(empty)

    stored_log = tables.scan_changes(empty)
    (path,) = stored_log.inputFiles()
    assert (
        pq.read_metadata(path.removeprefix("file://")).num_row_groups
        >= 12 * log_upkeep.GROUPS_PER_WEEK
    )
    assert_same_rows(stored_log, log)
    for predicate in (
        F.col("itemid") == 4_321,
        F.col("date").between(day(29), day(35)),
    ):
        assert_same_rows(stored_log.filter(predicate), log.filter(predicate))
        assert _count_scanned_rows(stored_log.filter(predicate)) < N_ROWS // 8


def test_reorganize_splits_skewed_item_across_files(spark, empty, monkeypatch):
    monkeypatch.setattr(log_upkeep, "ROWS_PER_FILE", 500)
    append_to_log(empty, table(spark, "product_changes", "itemid", 2_000 * [(1,)]))
    reorganize_log(empty)
    row_counts = values(
        tables.scan_changes(empty)
        .select(F.input_file_name().alias("f"))
        .groupBy("f")
        .count(),
        "count",
    )
    assert len(row_counts) == 4 and max(row_counts) < 800


def test_append_is_idempotent_and_reorganize_is_incremental(spark, store, empty):
    log = tables.scan_changes(store)
    append_to_log(empty, log.filter("seq < 1000"))
    append_to_log(empty, log.filter("seq < 5000"))
    reorganize_log(empty)
    clustered_writes = empty.writes(tables.LOG)
    append_to_log(empty, log.filter("seq >= 5000"))
    assert_same_rows(tables.scan_changes(empty), log)
    reorganize_log(empty)
    assert empty.writes(tables.LOG)[:-1] == clustered_writes

    version = empty.version
    append_to_log(empty, log.filter("seq < 1000"))
    reorganize_log(empty)
    with pytest.raises(ValueError, match="moved past seq -99 "):
        append_to_log(empty, log.withColumn("seq", F.col("seq") + 1))
    assert empty.version == version
    reorganize_log(empty, whole=True)
    assert empty.n_writes(tables.LOG) == 1
    assert_same_rows(tables.scan_changes(empty), log)


def test_external_log_is_not_forwarded_again_after_reorganize(spark, store, tmp_path):
    tracking.forward_log(store, str(tmp_path / "feed"))
    reorganize_log(store)
    tracking.forward_log(store, str(tmp_path / "feed"))
    assert len(files.list_visible_names(spark, str(tmp_path / "feed"))) == 1


@pytest.mark.parametrize(
    "job",
    [reorganize_log, lambda store: rollback_changes(store, 4_000)],
    ids=["reorganize", "undo"],
)
def test_corrupt_or_interrupted_rewrite_leaves_log_intact(store, monkeypatch, job):
    log = tables.scan_changes(store)
    original_append = Commit.append

    def append_corrupted(commit, name, rows, **options):
        original_append(
            commit,
            name,
            rows.filter("seq <> -100").union(rows.filter("seq = -93")),
            **options,
        )

    def crash(*_):
        raise ConnectionError

    for target, attr_name, fault in (
        (Commit, "append", append_corrupted),
        (files, "create_text", crash),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            (RuntimeError, ConnectionError)
        ):
            patch.setattr(target, attr_name, fault)
            job(store)
        assert store.latest().version == 1

    job(store)
    retracted = (
        store.read(RETRACTED_CHANGES).select(*log.columns)
        if store.has(RETRACTED_CHANGES)
        else log.limit(0)
    )
    assert_same_rows(tables.scan_changes(store).union(retracted), log)


def test_rollback_restores_values_before_first_retracted_row_per_item(spark, empty):
    product_rows = [(1, 30.0, 9), (1, 31.0, 8), (2, 5.0, 1), (2, 6.0, 2)]
    empty.publish(
        tables.SNAPSHOT,
        table(spark, "product", "itemid price itemsoldcntshow", product_rows),
    )
    rows = [
        (2, day(9), 4.0, 0),
        (1, day(1), 10.0, 1),
        (1, day(5), None, 2),
        (7, day(5), 1.0, 3),
        (1, day(2), 20.0, 4),
    ]
    log = table(
        spark, "product_changes", "itemid date previous_price previous_sold", rows
    )
    for predicate in ("seq = 1", "seq > 1"):
        append_to_log(empty, log.filter(predicate))
    first_write = empty.writes(tables.LOG)[0]
    for first_seq in (5, 3):
        rollback_changes(empty, first_seq)

    version = empty.version
    rollback_changes(empty, 3)
    append_to_log(empty, log)
    assert (empty.version, empty.writes(tables.LOG)[0]) == (version, first_write)
    restored = values(
        tables.scan_products(empty), "itemid price itemsoldcntshow", "seq"
    )
    assert restored == [(1, None, 2), (1, None, 2), *product_rows[2:]]
    assert_same_rows(
        empty.read(RETRACTED_CHANGES).select(*log.columns), log.filter("seq >= 3")
    )
    tracking.track_observations(
        empty, table(spark, "observations", "itemid itemsoldcntshow", [(1, 6)])
    )
    assert values(tables.scan_changes(empty), "seq previous_sold") == [
        (1, 0),
        (2, 1),
        (6, 2),
    ]


def test_rollback_rewrites_remaining_rows_in_parallel(spark, empty, monkeypatch):
    monkeypatch.setattr(log_upkeep, "_FEWEST_ROWS_PER_FILE", 1_000)
    log = _make_large_change_log(spark).filter("seq < 2500")
    append_to_log(empty, log)
    rollback_changes(empty, 2_000)
    stored_log = tables.scan_changes(empty)
    assert len(stored_log.inputFiles()) == min(2, spark.sparkContext.defaultParallelism)
    assert_same_rows(stored_log, log.filter("seq < 2000"))

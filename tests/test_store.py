from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfstats.sources import layers, schemas, tables
from shelfstats.sources.replay import split_into_deliveries
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import MissingTableError, Store
from tests.rows import day, table, values


def _make_change_log(spark, *days: int):
    return table(
        spark, "product_changes", "date", [(day(day_number),) for day_number in days]
    )


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, output):
    original = output.publish("numbers", spark.range(3))
    reader = Store(spark, output.root)
    output.publish("numbers", original.select((F.col("id") + 10).alias("id")))
    assert values(Store(spark, output.root).read("numbers"), "id") == [10, 11, 12]
    assert values(reader.read("numbers"), "id") == [0, 1, 2]


def test_failed_commit_publishes_nothing(spark, output):
    output.publish("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), output.commit() as commit:
        commit.append("numbers", spark.range(5))
        commit.mark("progress", 1)
        raise ZeroDivisionError
    for reader in (output, Store(spark, output.root)):
        assert (
            reader.version,
            reader.read("numbers").count(),
            reader.mark("progress"),
        ) == (1, 3, None)


def test_replaced_folders_are_listed_as_unused(spark, output):
    replaced = output.publish("numbers", spark.range(3))
    output.publish("numbers", spark.range(5))
    (folder,) = output.unused_folders()
    assert all(folder in path for path in replaced.inputFiles())


def test_replaced_partition_of_active_write_is_listed_as_unused(spark, output):
    output.publish("log", _make_change_log(spark, 1, 2), partition_by=["date"])
    with output.commit() as commit:
        commit.replace_partitions(
            "log", _make_change_log(spark, 2), partition_by=["date"]
        )
    (folder,) = output.unused_folders()
    assert folder.endswith(f"date={day(2)}")
    assert not any(folder in path for path in output.read("log").inputFiles())


@pytest.mark.parametrize(("n_items", "is_copied"), [(3, True), (50_000, False)])
def test_layer_compaction_preserves_latest_rows(
    spark, output, monkeypatch, n_items, is_copied
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    for value, id_range in enumerate([(0, n_items), (0, 2), (1, 2), (0, 1), (0, 1)]):
        updates = (
            spark.range(*id_range, numPartitions=1)
            .toDF("itemid")
            .withColumn("value", F.lit(value))
        )
        with output.commit() as commit:
            layers.upsert_rows(commit, "state", updates)
    assert values(
        layers.read_latest_rows(output, "state", among=spark.range(3).toDF("itemid")),
        "itemid value",
    ) == [
        (0, 4),
        (1, 2),
        (2, 0),
    ]
    assert max(layers.count_layers_per_bucket(output, "state").values()) <= 3
    assert (
        2 in values(output.read_added("state", since_version=1), "itemid")
    ) == is_copied


def test_growing_state_table_is_rebucketed_without_losing_rows(spark, output):
    bucket_counts = []
    for value, id_range in enumerate([(0, 1_000), (500, 30_000)]):
        with output.commit() as commit:
            layers.upsert_rows(
                commit,
                "state",
                spark.range(*id_range).toDF("itemid").withColumn("value", F.lit(value)),
            )
        bucket_counts.append(len(layers.count_layers_per_bucket(output, "state")))
    assert bucket_counts == [1, 16]
    assert values(
        layers.read_latest_rows(output, "state").groupBy("value").count(), "value count"
    ) == [(0, 500), (1, 29_500)]
    lookup_keys = spark.range(499, 501).select(F.col("id").cast("int").alias("itemid"))
    assert values(
        layers.read_latest_rows(output.latest(), "state", lookup_keys), "itemid value"
    ) == [(499, 0), (500, 1)]


def test_replace_groups_deletes_empty_groups_and_skips_unaffected_buckets(
    sliced, tmp_path
):
    output = Store(sliced, str(tmp_path))
    df = sliced.range(40).select((F.col("id") % 20).alias("key"), "id")
    for key_filter, row_filter in (
        ("true", "true"),
        ("key = 3", "id = 23"),
        ("key = 3 OR key = 4", "id = 4"),
    ):
        with output.commit() as commit:
            layers.replace_groups(
                commit,
                "groups",
                df.filter(key_filter).select("key"),
                df.filter(row_filter),
            )
    assert values(layers.read_latest_rows(output, "groups"), "id") == sorted(
        {*range(40)} - {3, 23, 24}
    )
    assert output.read("groups").count() == 37
    assert len(set(values(output.read_added("groups", since_version=1), "bucket"))) <= 2


def test_commit_from_stale_writer_is_rejected(spark, output):
    stale_writer = Store(spark, output.root)
    output.publish("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(5))
    assert Store(spark, output.root).read("numbers").count() == 3


def test_partitions_are_overwritten_dynamically_and_pruned_on_read(
    spark, output, capsys
):
    output.publish("log", _make_change_log(spark, 1, 1, 2, 2), partition_by=["date"])
    with output.commit() as commit:
        commit.replace_partitions(
            "log", _make_change_log(spark, 2, 3), partition_by=["date"]
        )
    stored_log = output.read("log")
    assert stored_log.schema == schemas.PRODUCT_CHANGES
    assert values(stored_log, "date") == [day(1), day(1), day(2), day(3)]
    assert values(output.read_added("log", since_version=1), "date") == [day(2), day(3)]
    stored_log.filter(F.col("date") == day(3)).explain("formatted")
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out


def test_append_to_external_table_leaves_source_files_unchanged(
    spark, store, awkward_dir
):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(awkward_dir).rglob("*")
    }
    n_rows = tables.scan_changes(store).count()
    with store.commit() as commit:
        tables.append_changes(commit, _make_change_log(spark, 1))
    assert tables.scan_changes(store).count() == n_rows + 1
    assert {
        path: path.stat().st_mtime_ns for path in Path(awkward_dir).rglob("*")
    } == original_mtimes


def test_reading_missing_table_or_creating_existing_store_raises(spark, store):
    with pytest.raises(MissingTableError, match="no table 'absent'"):
        store.read("absent")
    with pytest.raises(FileExistsError):
        tables.create_store(spark, store.root)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_deliveries_are_contiguous_and_contain_each_row_once(spark):
    deliveries = [
        values(delivery, "id")
        for delivery in split_into_deliveries(spark.range(-4, 5), "id", 3)
    ]
    assert deliveries == [[-4, -3, -2], [-1, 0, 1], [2, 3, 4]]

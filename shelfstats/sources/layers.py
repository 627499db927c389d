"""Merge-on-read state tables, keyed by item or category, whose I/O scales with the keys that an update touches.

A table is hash-partitioned by key into *buckets*, and reads are pruned to the buckets of the requested keys. An upsert
appends a *layer* to the affected buckets, whose rows supersede older ones. A bucket with too many layers is compacted
independently. The bucket count scales with the square root of the row count, growing by factors of four.
"""

from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.sources.sizes import estimate_size_bytes
from shelfstats.sources.store import Commit, Store

# Spark config key for the initial bucket count of a new table.
BUCKETS_SETTING = "spark.shelfstats.stateBuckets"
MAX_BUCKETS = 4_096
MAX_LAYERS = 8

_FEWEST_ROWS_TO_SPLIT = 16_384


class _Layout(NamedTuple):
    key: str
    n_buckets: int
    n_layers_written: int = 0

    @classmethod
    def of(cls, state: Store | Commit, name: str, key: str = "itemid") -> "_Layout":
        return cls(
            *state.marks.get(f"{name}_layout")
            or (key, int(state.spark.conf.get(BUCKETS_SETTING, "1")))
        )

    @property
    def bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast("string")), F.lit(self.n_buckets)
        ).cast("int")

    def buckets_of(self, df: DataFrame | None) -> Collection[int]:
        if df is None or self.n_buckets == 1:
            return range(self.n_buckets)
        return set(df.agg(F.collect_set(self.bucket)).first()[0])


def read_latest_rows(
    state: Store | Commit, name: str, among: DataFrame | None = None
) -> DataFrame | None:
    """Return the latest rows per key, optionally only for the keys in ``among``, or ``None`` if the table is absent."""
    if not state.has(name):
        return None
    return _read_buckets(state, name, _Layout.of(state, name).buckets_of(among), among)


def upsert_rows(commit: Commit, name: str, df: DataFrame, key: str = "itemid") -> None:
    """Upsert ``df``, replacing all existing rows for its keys. Assumes only a few rows per key."""
    layout = _Layout.of(commit, name, key)
    _add_layer(commit, name, layout, df)
    if to_compact := {
        bucket
        for bucket, count in count_layers_per_bucket(commit, name).items()
        if count > MAX_LAYERS
    }:
        _add_layer(
            commit,
            name,
            layout,
            _read_buckets(commit, name, to_compact),
            instead_of=to_compact,
        )
    _rebucket_if_needed(commit, name)


def replace_groups(commit: Commit, name: str, keys: DataFrame, df: DataFrame) -> None:
    """Replace all rows for ``keys``, a single-column DataFrame, with ``df``. Keys missing from ``df`` are deleted.

    The affected buckets are rewritten (copy-on-write), so there are no layers to merge and the table can be
    published as is.
    """
    layout = _Layout.of(commit, name, *keys.columns)
    buckets = layout.buckets_of(keys) if commit.has(name) else ()
    if buckets:
        df = df.unionByName(
            _read_buckets(commit, name, buckets).join(keys, layout.key, "left_anti")
        )
    _add_layer(commit, name, layout, df, instead_of=buckets)
    _rebucket_if_needed(commit, name)


def count_layers_per_bucket(state: Store | Commit, name: str) -> Counter[int]:
    """Count the layers (partition directories) in each bucket of the table."""
    return Counter(int(partition["bucket"]) for partition in state.partitions(name))


def _read_buckets(
    state: Store | Commit,
    name: str,
    buckets: Collection[int],
    among: DataFrame | None = None,
) -> DataFrame:
    key = _Layout.of(state, name).key
    layer_counts = count_layers_per_bucket(state, name)
    df = state.read_partitions(
        name, lambda partition: int(partition["bucket"]) in buckets
    )
    data_columns = [
        column for column in df.columns if column not in ("bucket", "layer")
    ]
    if among is not None:
        df = df.join(among.select(key).distinct(), key, "left_semi")
    if any(layer_counts[bucket] > 1 for bucket in buckets):
        df = df.withColumn(
            "newest", F.max("layer").over(Window.partitionBy(key))
        ).filter("layer = newest")
    return df.select(*data_columns)


def _add_layer(
    commit: Commit,
    name: str,
    layout: _Layout,
    df: DataFrame,
    instead_of: Collection[int] = (),
) -> None:
    commit.drop_partitions(
        name, lambda partition: int(partition["bucket"]) in instead_of
    )
    bucketed_df = df.withColumns(
        {"layer": F.lit(layout.n_layers_written), "bucket": layout.bucket}
    )
    commit.append(name, bucketed_df, partition_by=["bucket"])
    commit.mark(
        f"{name}_layout", layout._replace(n_layers_written=layout.n_layers_written + 1)
    )


def _rebucket_if_needed(commit: Commit, name: str) -> None:
    """Increase the bucket count if the table is too large, estimating its size from the last bucket written."""
    layout = _Layout.of(commit, name)
    sample_partitions = commit.partitions(name)[-1:]
    n_buckets = layout.n_buckets
    # A row takes at least one byte, so file sizes rule out small tables without triggering a Spark job.
    n_bytes = (
        estimate_size_bytes(
            commit.read_partitions(name, sample_partitions.__contains__)
        )
        * n_buckets
    )
    if n_buckets >= MAX_BUCKETS or n_bytes < _FEWEST_ROWS_TO_SPLIT:
        return
    n_rows = (
        _read_buckets(
            commit, name, [int(p["bucket"]) for p in sample_partitions]
        ).count()
        * n_buckets
    )
    while n_buckets < MAX_BUCKETS and n_rows > max(
        _FEWEST_ROWS_TO_SPLIT, (16 * n_buckets) ** 2
    ):
        n_buckets = min(4 * n_buckets, MAX_BUCKETS)
    if n_buckets > layout.n_buckets:
        new_layout = layout._replace(n_buckets=n_buckets)
        _add_layer(
            commit,
            name,
            new_layout,
            read_latest_rows(commit, name),
            instead_of=range(layout.n_buckets),
        )

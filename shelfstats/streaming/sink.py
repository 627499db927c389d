"""Streaming sinks that commit each micro-batch to a store exactly once."""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfstats.functions.dates import week_start
from shelfstats.sources.landing import (
    collect_file_paths,
    scan_table,
    stream_landed_files,
)
from shelfstats.sources.layers import read_latest_rows, upsert_rows
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Commit, Store

BatchHandler = Callable[[Commit, DataFrame], None]

_BLOCK_BITS = 64


def for_each_batch(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint inside the store, so that the two are always moved together.

    Without a trigger ``interval``, such as "10 minutes", the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(handler)
        .start()
    )


def start_commit_sink(
    store: Store,
    stream_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with a commit and each micro-batch, which is materialized to avoid recomputation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _commit_batch_once(
            store, stream_name, batch_id, handler, materialize(batch_df, store.spark)
        )

    return for_each_batch(stream, store, stream_name, process_batch, interval)


def start_file_commit_sink(
    store: Store,
    stream_name: str,
    landing: str,
    schema: StructType,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with a commit and the rows of each micro-batch of landed files, which are read in place."""

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        _commit_batch_once(
            store,
            stream_name,
            batch_id,
            handler,
            scan_table(store.spark, collect_file_paths(files_df), schema),
        )

    return for_each_batch(
        stream_landed_files(store.spark, landing),
        store,
        stream_name,
        process_batch,
        interval,
    )


def _commit_batch_once(
    store: Store,
    stream_name: str,
    batch_id: int,
    handler: BatchHandler,
    batch_df: DataFrame,
) -> None:
    """Commit the batch ID with the batch's writes, so the batch is skipped if Spark replays it after a crash."""
    mark_key = f"{stream_name}_batch"
    if batch_id > store.mark(mark_key, -1):
        with store.commit() as commit:
            handler(commit, batch_df)
            commit.mark(mark_key, batch_id)


def deduplicate_across_batches(
    commit: Commit,
    stream_name: str,
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *aggs: Column,
) -> DataFrame:
    """Return one row per key and position not seen in an earlier micro-batch, aggregated with ``aggs``.

    ``position_col`` is an integer column, such as a day or page number. Rows may be arbitrarily late, so state is never
    evicted. In Spark's state store that would exhaust executor memory, so each stream instead keeps a bitmap table with
    one bit per position, committed atomically with its results.
    """
    seen = _update_seen_bitmap(commit, stream_name, df, keys, position_col).withColumn(
        "is_known", F.lit(True)
    )
    grouped = df.unionByName(seen, allowMissingColumns=True).groupBy(
        *keys, position_col
    )
    new_rows = grouped.agg(*aggs, F.max("is_known").alias("is_known")).filter(
        F.isnull("is_known")
    )
    return materialize(new_rows.drop("is_known"))


def _update_seen_bitmap(
    commit: Commit,
    stream_name: str,
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Set the bit for each key and position in ``df``, and return those that were already set."""
    table = f"{stream_name}_arrivals"
    position = F.col(position_col)
    if f"{stream_name}_batch" in commit.marks and not commit.has(table):
        raise ValueError(
            f"The store has no record of the rows that {stream_name} has counted; start with a new output"
        )
    offset = F.coalesce(F.pmod(position, F.lit(_BLOCK_BITS)).cast("int"), F.lit(0))
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    blocks = df.groupBy(*keys, (position - offset).alias("block")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    # The hash only selects a block's bucket. Collisions are safe: colliding blocks are read and written together.
    blocks = blocks.withColumn("slot", F.xxhash64(*keys, "block"))
    if not commit.has(table):
        upsert_rows(commit, table, blocks, key="slot")
        return df.select(*keys, position_col).limit(0)

    blocks = materialize(blocks)
    stored_blocks = read_latest_rows(commit, table, among=blocks).withColumnRenamed(
        "bits", "stored"
    )
    combined = blocks.unionByName(stored_blocks, allowMissingColumns=True).fillna(
        {"bits": 0, "stored": 0}
    )
    old_bits = F.bit_or("stored")
    new_bits = F.bit_or("bits")
    aggs = old_bits.bitwiseOR(new_bits).alias("bits"), old_bits.bitwiseAND(
        new_bits
    ).alias("repeated")
    merged = materialize(combined.groupBy(*keys, "block", "slot").agg(*aggs))
    upsert_rows(commit, table, merged.drop("repeated"), key="slot")
    return (
        merged.filter(F.col("repeated") != 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_BITS - 1))))
        .filter(F.getbit("repeated", "offset") == 1)
        .select(*keys, (F.col("block") + F.col("offset")).alias(position_col))
    )


def add_to_item_totals(commit: Commit, table: str, df: DataFrame) -> None:
    """Add the non-key columns of ``df`` to the stored per-item totals, upserting only the items in ``df``."""
    upsert_rows(
        commit,
        table,
        _merge_totals(df, read_latest_rows(commit, table, among=df), ["itemid"]),
    )


def add_to_daily_totals(
    commit: Commit, table: str, df: DataFrame, date_col: str, key_col: str, weeks: list
) -> None:
    """Add the non-key columns of ``df`` to the stored totals per date and key, rewriting only affected ``weeks``."""
    stored_totals = (
        commit.read(table).filter(F.col("week_start").isin(weeks))
        if commit.has(table)
        else None
    )
    increments = df.withColumn("week_start", week_start(F.col(date_col)))
    commit.replace_partitions(
        table,
        _merge_totals(increments, stored_totals, ["week_start", date_col, key_col]),
        ["week_start"],
    )


def clear_daily_totals(
    commit: Commit, table: str, date_col: str, days: list[datetime.date]
) -> None:
    """Delete ``days`` from a table written by :func:`add_to_daily_totals`, rewriting only their week partitions."""
    week_partitions = [
        {"week_start": str(day - datetime.timedelta(day.weekday()))} for day in days
    ]
    if commit.has(table):
        remaining_rows = commit.read_partitions(
            table, week_partitions.__contains__
        ).filter(~F.col(date_col).isin(days))
        commit.drop_partitions(table, week_partitions.__contains__)
        commit.append(table, remaining_rows, ["week_start"])


def _merge_totals(
    df: DataFrame, stored_totals: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return (
        (df if stored_totals is None else df.unionByName(stored_totals))
        .groupBy(*keys)
        .agg(*sums)
    )

"""Bin-pack document pieces into as few sequences as possible, and report a lower bound on the optimum.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. Its lower
bound comes from dual feasible functions: Fekete and Schepers, "New classes of fast lower bounds for bin packing
problems" (2001). A partition that meets its bound is optimal and final. In the others, full sequences are kept, and the
remaining sequences are reshuffled across partitions and repacked.
"""

from collections import defaultdict
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.payload import unpack_payload, pack_payload
from shelfstats.llm.tasks import ship_library
from shelfstats.llm.tokens import SEQUENCE_LENGTH
from shelfstats.sources.scratch import materialize

PARTITION_ROWS = 16_384

_PLACEMENT_COLUMNS = (
    "row",
    "length",
    "lane",
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_STAIRCASE_STEPS = 20
_MAX_THRESHOLDS = 512


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_rows: int = PARTITION_ROWS,
    max_exchanges: int = 2,
    apart: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so sequences are contiguous and within capacity.

    Also adds each row's final ``partition`` and its optimality certificate: ``partition_sequences`` is the number of
    sequences used, and ``partition_bound`` is a lower bound for any packing of its rows. A full-length piece forms its
    own partition.

    Every row, including duplicates, is placed exactly once. A null length is treated as 0, and a negative or
    over-capacity length raises an error. Other columns are passed through unless an added column has the same name.
    Rows that differ in the integer column ``apart`` (null is 0), such as copies of a document, never share a sequence.
    """
    ship_library(pieces.sparkSession)
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    validated_length = F.when(length.between(0, capacity), length).otherwise(
        F.raise_error(F.lit("A piece fits no sequence"))
    )
    columns = validated_length.alias("length"), F.coalesce(
        apart or F.lit(0), F.lit(0)
    ).cast("long").alias("lane")
    # The row ID is stable because it is materialized before use. Sequence and partition IDs reuse a member row's ID.
    indexed_df = materialize(
        pieces.select(
            pack_payload(), *columns, F.monotonically_increasing_id().alias("row")
        )
    )

    short_df = indexed_df.filter(F.col("length") < capacity)
    placements_df = _place(
        short_df.select("row", "length", "lane"),
        capacity,
        partition_rows,
        max_exchanges,
    )
    singleton_cols = {
        "sequence_id": F.col("row"),
        "offset": F.lit(0),
        "partition": F.col("row"),
    }
    singleton_cols |= {"partition_sequences": F.lit(1), "partition_bound": F.lit(1)}
    full_length_df = indexed_df.filter(F.col("length") == capacity).withColumns(
        singleton_cols
    )
    return unpack_payload(
        short_df.join(placements_df.drop("length", "lane"), "row").unionByName(
            full_length_df
        ),
        *singleton_cols,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order with best fit. Return each item's bin ID (the index of the bin's first item) and offset."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        # Bit r of free_space_mask is set while some bin has exactly r units free.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items."""
    functions = _dual_feasible_functions(capacity)
    totals = functions @ np.bincount(lengths, minlength=capacity + 1)
    return int(max(min(len(lengths), 1), (-(-totals // functions[:, capacity])).max()))


@cache
def _dual_feasible_functions(capacity: int) -> np.ndarray:
    """Return one row per function, remapping sizes ``0..capacity`` so that items that fit in a bin still fit."""
    size = np.arange(capacity + 1)
    k = np.arange(1, _STAIRCASE_STEPS + 1)[:, None]
    # Fekete and Schepers: round down to steps of 1/k.
    staircases = np.where(
        size * (k + 1) % capacity == 0, size * k, size * (k + 1) // capacity * capacity
    )
    k = np.arange(1, capacity // 2 + 1, max(1, capacity // 2 // _MAX_THRESHOLDS))[
        :, None
    ]
    # Martello and Toth: ignore items smaller than k, and round items larger than capacity - k up to a whole bin.
    thresholds = np.where(size > capacity - k, capacity, np.where(size < k, 0, size))
    # Carlier, Clautiaux and Moukrim: count the multiples of k that a small item occupies or a large item leaves free.
    large = 2 * (capacity // k - (capacity - size) // k)
    small = 2 * (size // k)
    multiples = np.where(
        2 * size > capacity, large, np.where(2 * size == capacity, capacity // k, small)
    )
    return np.vstack([size, staircases, thresholds, multiples])


def _place(
    items_df: DataFrame, capacity: int, partition_rows: int, max_exchanges: int
) -> DataFrame:
    """Pack all items, then reshuffle and repack until the optimality gap closes, progress stalls or exchanges run out."""
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    exceeds_bound = F.col("partition_sequences") > F.col("partition_bound")
    pending_df = items_df.withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0).cast("long")}
    )
    n_pending, optimal_dfs = items_df.count(), []
    for attempt in range(max_exchanges + 1):
        bucket = F.pmod(
            F.xxhash64(F.lit(attempt), "sequence_id"), n_pending // partition_rows + 1
        )
        grouped = pending_df.withColumn("hand", bucket).groupBy("lane", "hand")
        repacked_df = materialize(
            grouped.applyInArrow(lambda group: _repack(group, capacity), schema)
        )
        optimal_dfs.append(repacked_df.filter(~exceeds_bound))
        pending_df = repacked_df.filter(exceeds_bound)
        prev_n_pending = n_pending
        n_pending, n_partitions = pending_df.agg(
            F.count("*"), F.count_if(F.col("row") == F.col("partition"))
        ).first()
        if n_partitions < 2 or (attempt and n_pending == prev_n_pending):
            break
    return reduce(DataFrame.unionByName, optimal_dfs, pending_df)


def _repack(group: pa.Table, capacity: int) -> pa.Table:
    """Repack a group of whole sequences, unless that needs more sequences, and add the optimality certificate.

    If the lower bound is not met, the full sequences, which are already optimal, are split into their own partition.
    """
    group = group.sort_by([("length", "descending"), ("row", "ascending")])
    row_ids, lengths, sequence_ids, offsets = (
        group[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = pack_best_fit(lengths.tolist(), capacity)
    if len(np.unique(bin_ids)) <= len(np.unique(sequence_ids)):
        sequence_ids = row_ids[bin_ids]
        offsets = new_offsets
    unique_sequence_ids, sequence_index = np.unique(sequence_ids, return_inverse=True)
    is_full = np.bincount(sequence_index, lengths)[sequence_index] == capacity

    certificates = np.zeros((3, len(row_ids)), np.int64)
    is_optimal = len(unique_sequence_ids) == bin_count_lower_bound(lengths, capacity)
    for mask in filter(
        np.any, [np.ones(len(row_ids), bool)] if is_optimal else [is_full, ~is_full]
    ):
        certificate = (
            row_ids[mask].min(),
            len(np.unique(sequence_ids[mask])),
            bin_count_lower_bound(lengths[mask], capacity),
        )
        certificates[:, mask] = np.array(certificate)[:, None]
    return pa.table(
        [row_ids, lengths, group["lane"], sequence_ids, offsets, *certificates],
        _PLACEMENT_COLUMNS,
    )

"""Ordered scans, ranks and joins that stay parallel under data skew.

A window or a join sends all rows of a key to one task, and a single promoted item or broad
category can account for a third of the rows. :class:`RangeSlicer` samples the table and splits each
skewed group into slices: consecutive ranges of its sort order. Each slice is processed independently,
and receives the state of the preceding slices as a single broadcast summary row.

Slice boundaries affect only how work is distributed, never the result. If no group is skewed, the plan
is a plain window or a plain join; a small table that is ranked globally is then sorted by one task.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegralType

from shelfstats.functions.aggregates import last_known
from shelfstats.sources.sizes import estimate_size_bytes, max_shuffle_tasks

SLICE_ROWS_SETTING = "spark.shelfstats.sliceRows"
DEFAULT_SLICE_ROWS = 8_192
# These two limits cap the sample, the boundaries and the broadcast summaries. Beyond them, slices grow instead.
MAX_BOUNDARIES_PER_TASK = 16
MAX_BOUNDARIES = 32_768
SAMPLES_PER_SLICE = 8

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
# A generous estimate, used to skip the sampling job for tables that span at most a few slices.
_STORED_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Fold:
    """A running aggregate of a value over the preceding rows of each row's group."""

    value: Column
    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    subgroup: tuple[str, ...] = ()

    def within(self, *columns: str) -> "Fold":
        """Return a copy that resets whenever ``columns``, the scan's leading order columns, change value."""
        return replace(self, subgroup=columns)


def latest(value: Column) -> Fold:
    """Return a fold for the last preceding non-null value, or null if there is none."""
    return Fold(
        value,
        running=lambda column: F.last(column, ignorenulls=True),
        of_slice=last_known,
        merge=lambda previous, current: F.coalesce(current, previous),
    )


def running_min(value: Column) -> Fold:
    """Return a fold for the minimum of the preceding values, or null if there are none."""
    return Fold(
        value, running=F.min, of_slice=lambda column, _: F.min(column), merge=F.least
    )


def total(value: Column) -> Fold:
    """Return a fold for the sum of the preceding values, or 0 if there are none."""
    return Fold(
        value,
        running=F.sum,
        of_slice=lambda column, _: F.sum(column),
        merge=lambda previous, current: F.coalesce(previous, F.lit(0))
        + F.coalesce(current, F.lit(0)),
    )


class RangeSlicer:
    """Range-partitions the skewed groups of a table, using boundaries found by one sampling job.

    ``order`` is ascending with nulls first; negate a number to sort descending. Without ``keys`` the whole
    table is one group. The boundaries apply to any table with the same key and order columns, so the
    sample can be drawn from a cheaper table than the one that is scanned or joined.
    The session config, if set, overrides ``slice_rows``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Order,
        slice_rows: int = DEFAULT_SLICE_ROWS,
    ):
        self._keys = list(keys)
        self._order = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        # Hashes are type-dependent, and a key must hash identically in every table the boundaries are applied to.
        schema = df.schema.toNullable()
        self._group = F.xxhash64(
            F.lit(0), *(F.col(key).try_cast(schema[key].dataType) for key in keys)
        )
        self._position = F.struct(
            *(column.alias(f"by_{i}") for i, column in enumerate(self._order))
        )
        self._place = F.struct(
            self._group.alias("group"), self._position.alias("position")
        )
        sort_keys = df.select(self._place)
        self._place_type = sort_keys.schema.toNullable()[0].dataType

        slice_rows = int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(slice_rows)))
        is_small = estimate_size_bytes(sort_keys) < slice_rows * _STORED_BYTES_PER_ROW
        pushdown_keys = [
            key
            for key in keys
            if isinstance(schema[key].dataType, (IntegralType, DateType))
        ]
        self._cuts, group_hashes, *key_values = (
            ([], []) if is_small else self._find_cuts(df, slice_rows, pushdown_keys)
        )
        self._cuts_per_group = Counter(group_hashes)
        # Unlike a filter on the hash, a filter on the raw key values enables Parquet data skipping.
        key_filters = (
            F.col(key).isin(list(set(values)))
            for key, values in zip(pushdown_keys, key_values)
            if None not in values
        )
        self._is_cut = reduce(
            and_, [*key_filters, self._group.isin(list(self._cuts_per_group))]
        )

    @property
    def n_cuts(self) -> int:
        """The number of slice boundaries, which is the slice count minus the group count."""
        return len(self._cuts)

    def scan(
        self, df: DataFrame, n_tasks: int | None = None, /, **folds: Fold
    ) -> DataFrame:
        """Add one column per fold, computed over the preceding rows of each row's group.

        Rows of skewed groups are read twice, so their order must not depend on anything
        nondeterministic, such as a floating-point sum. Materialize such rows first.
        Set ``n_tasks`` when the downstream work is disproportionate to the number of scanned rows.
        """
        sliced = self._with_slice(df)
        partitioned = (
            sliced.repartition(
                n_tasks, *self._keys, *([_SLICE_COLUMN] if self._cuts else [])
            )
            if n_tasks
            else sliced
        )

        def fold_within_slice(fold: Fold) -> Column:
            window = _preceding_rows_window(
                [*self._keys, _SLICE_COLUMN, *fold.subgroup],
                self._order[len(fold.subgroup) :],
            )
            return fold.running(fold.value).over(window)

        def get_prefix_value(name: str, fold: Fold) -> Column:
            subgroup_matches = (
                F.col(column).eqNullSafe(F.col("_opening")[column])
                for column in fold.subgroup
            )
            return (
                F.when(
                    reduce(and_, subgroup_matches, F.lit(True)), F.col("_earlier")[name]
                )
                if self._cuts
                else F.lit(None)
            )

        scanned = partitioned.withColumns(
            {name: fold_within_slice(fold) for name, fold in folds.items()}
        )
        if self._cuts:
            summaries = F.broadcast(self._summaries(sliced, folds))
            scanned = scanned.join(
                summaries,
                F.struct(*self._keys, _SLICE_COLUMN) == F.col("_continued"),
                "left",
            )
        merged = (
            fold.merge(get_prefix_value(name, fold), F.col(name)).alias(name)
            for name, fold in folds.items()
        )
        return scanned.select(
            *(name for name in df.columns if name not in folds), *merged
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join to a lookup table with one row per key, salting each skewed key with one salt value per slice."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how!r} join would return the table's rows once per salt"
            )
        if not self._cuts:
            return df.join(lookup, self._keys, how)
        boundary_counts = {
            "_group": list(self._cuts_per_group),
            "_cuts": list(self._cuts_per_group.values()),
        }
        skewed_keys = F.broadcast(
            df.sparkSession.createDataFrame(pa.table(boundary_counts))
        )
        max_salt = F.coalesce("_cuts", F.lit(0))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_counts = side.join(skewed_keys, self._group == F.col("_group"), "left")
            return with_counts.select(*side.columns, salt.alias(_SLICE_COLUMN))

        salted = with_salt(df, F.pmod(F.xxhash64(self._position), max_salt + 1))
        replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), max_salt)))
        return salted.join(replicated, [*self._keys, _SLICE_COLUMN], how).drop(
            _SLICE_COLUMN
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice, so that a subsequent aggregation by key can combine rows map-side."""
        if not self._cuts:
            return df.repartition(*self._keys)
        return (
            self._with_slice(df)
            .repartition(*self._keys, _SLICE_COLUMN)
            .drop(_SLICE_COLUMN)
        )

    def _find_cuts(
        self, df: DataFrame, slice_rows: int, keys: Sequence[str]
    ) -> tuple[list, ...]:
        """Return up to ``MAX_BOUNDARIES`` sorted slice boundaries as JSON, with their group hashes and ``keys`` values."""
        max_boundaries = min(
            MAX_BOUNDARIES, MAX_BOUNDARIES_PER_TASK * max_shuffle_tasks(df.sparkSession)
        )
        # Unlike DataFrame.sample, hash-based sampling is a filter that Spark pushes down to the scan.
        sample_hash = F.shiftrightunsigned(F.xxhash64(self._group, *self._order), 2)
        sample = (
            df.filter(
                sample_hash
                < 2**62 * SAMPLES_PER_SLICE // max(slice_rows, SAMPLES_PER_SLICE)
            )
            .groupBy(F.pmod(sample_hash, F.lit(max_boundaries * SAMPLES_PER_SLICE)))
            .agg(
                F.min_by(
                    F.struct(self._place.alias("_place"), *keys), sample_hash
                ).alias("drawn")
            )
            .agg(F.sort_array(F.collect_list("drawn")).alias("places"))
        )

        def is_slice_boundary(candidate: Column, index: Column) -> Column:
            slice_start = F.get("places", index - SAMPLES_PER_SLICE)
            return (index % SAMPLES_PER_SLICE == 0) & (
                slice_start["_place"]["group"] == candidate["_place"]["group"]
            )

        boundaries = sample.select(F.filter("places", is_slice_boundary).alias("cuts"))
        boundaries_json = F.transform(
            "cuts._place", lambda boundary: F.to_json(boundary)
        )
        return tuple(
            boundaries.select(
                boundaries_json, "cuts._place.group", *(f"cuts.{key}" for key in keys)
            ).first()
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before it, or 0 if its group has none.

        This is a binary search with one projection per level. Spark generates code for projections, whereas
        a loop over an array would be interpreted and cost more than the rest of the scan.
        """
        sort_key = F.when(self._is_cut, self._place).cast(self._place_type)
        indexed = df.withColumns({"_place": sort_key, _SLICE_COLUMN: F.lit(0)})
        for depth in reversed(range(self.n_cuts.bit_length())):
            level_boundaries = self._cuts[2**depth - 1 :: 2 ** (depth + 1)]
            boundary = F.get(
                F.from_json(
                    F.lit(f"[{','.join(level_boundaries)}]"),
                    ArrayType(self._place_type),
                ),
                _SLICE_COLUMN,
            )
            next_bit = F.when(F.col("_place") >= boundary, 1).otherwise(0)
            indexed = indexed.withColumn(
                _SLICE_COLUMN, F.shiftleft(_SLICE_COLUMN, 1).bitwiseOR(next_bit)
            )
        return indexed.drop("_place")

    def _summaries(self, sliced: DataFrame, folds: dict[str, Fold]) -> DataFrame:
        """Build one summary row for each slice after the first in its group, so at most one per boundary.

        Each row holds the fold values at the start of the slice and the subgroup that the slice starts in.
        """
        finest_subgroup = max((fold.subgroup for fold in folds.values()), key=len)
        order_columns = [_SLICE_COLUMN, *finest_subgroup]
        partial_aggregates = (
            sliced.filter(self._is_cut)
            .groupBy(*self._keys, *order_columns)
            .agg(
                *(
                    fold.of_slice(fold.value, self._position).alias(name)
                    for name, fold in folds.items()
                )
            )
        )
        prefix_values = (
            fold.running(F.col(name))
            .over(_preceding_rows_window([*self._keys, *fold.subgroup], order_columns))
            .alias(name)
            for name, fold in folds.items()
        )
        return partial_aggregates.select(
            F.struct(*self._keys, _SLICE_COLUMN).alias("_continued"),
            F.struct(*order_columns).alias("_opening"),
            F.struct(*prefix_values).alias("_earlier"),
            (
                F.max(_SLICE_COLUMN).over(
                    _preceding_rows_window(self._keys, order_columns)
                )
                < F.col(_SLICE_COLUMN)
            ).alias("_follows_a_cut"),
        ).filter("_follows_a_cut")


def _preceding_rows_window(
    partition_columns: Sequence[str], order: Order
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def scan(df: DataFrame, keys: Sequence[str], order: Order, **folds: Fold) -> DataFrame:
    """Add one column per fold, computed over the preceding rows of each row's group."""
    return RangeSlicer(df, keys, order).scan(df, **folds)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_column: str
) -> DataFrame:
    """Add a 64-bit row number within each group, starting at 1."""
    return scan(df, keys, order, **{output_column: total(F.lit(1))}).withColumn(
        output_column, F.col(output_column) + 1
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting skewed keys by the ``spread_by`` column."""
    return RangeSlicer(df, [key], [spread_by]).join(df, lookup, how)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    No slicing is needed: Spark keeps only ``k`` rows per group and task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= k)

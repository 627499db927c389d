"""Track changes in items' search result positions between consecutive collection runs of each term."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.operators.listings import WHOLE_PAGE, accepted_listings
from shelfstats.operators.skew import RangeSlicer
from shelfstats.sources.scratch import materialize

_SEARCH_KEY = ["term", "batch_id"]


def compute_position_changes(content: DataFrame) -> DataFrame:
    """Return both positions and the ``move`` per term, run and item listed in that run or the term's previous run.

    ``content`` is the materialized output of ``read_pages``. An item's position is its first ``page`` and ``pos``.
    The move is ``up``, ``down``, ``same``, ``entered`` or ``left``, or ``first`` in a term's first run.
    An item may be missing only because its page failed, so an entry or exit is ``unknown`` unless the run without the
    item has usable pages from page 1 through the last page on which either run has an item's position.
    """
    listings = accepted_listings(content).withColumnRenamed("category", "term")
    positions = materialize(
        listings.groupBy(*_SEARCH_KEY, "itemid").agg(
            F.min(F.struct("page", "pos")).alias("place")
        )
    )
    positions_with_runs = RangeSlicer(positions, _SEARCH_KEY, ["itemid"]).join(
        positions, _summarize_searches(content, positions), "inner"
    )

    # Each position is used in two comparisons: with the previous run and with the next run.
    position = F.col("place")
    null_position = F.lit(None).cast(positions.schema["place"].dataType)
    vs_previous_run = _comparison_struct(
        "batch_id", "earlier_run", position, null_position, "earlier_is_complete"
    )
    vs_next_run = _comparison_struct(
        "later_run", "batch_id", null_position, position, "later_is_complete"
    )
    comparisons = (
        positions_with_runs.select(
            "term", "itemid", F.inline(F.array(vs_previous_run, vs_next_run))
        )
        .filter(F.col("batch_id").isNotNull())
        .groupBy(*_SEARCH_KEY, "itemid", "previous_batch_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (
                    "page",
                    "pos",
                    "previous_page",
                    "previous_pos",
                    "is_certain",
                )
            )
        )
    )
    current = F.array("page", "pos")
    previous = F.array("previous_page", "previous_pos")
    direction = (
        F.when(current < previous, "up")
        .when(current > previous, "down")
        .otherwise("same")
    )
    move = (
        F.when(F.col("previous_batch_id").isNull(), "first")
        .when(F.col("page").isNotNull() & F.col("previous_page").isNotNull(), direction)
        .when(~F.col("is_certain"), "unknown")
        .when(F.col("page").isNull(), "left")
        .otherwise("entered")
    )
    return comparisons.withColumn("move", move).drop("is_certain")


def _comparison_struct(
    run_col: str,
    previous_run_col: str,
    position: Column,
    previous_position: Column,
    is_certain_col: str,
) -> Column:
    return F.struct(
        F.col(run_col).alias("batch_id"),
        F.col(previous_run_col).alias("previous_batch_id"),
        *(position[name].alias(name) for name in ("page", "pos")),
        *(
            previous_position[name].alias(f"previous_{name}")
            for name in ("page", "pos")
        ),
        F.col(is_certain_col).alias("is_certain"),
    )


def _summarize_searches(content: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the previous and next run per term and run, and whether each is complete enough for comparison."""
    is_usable = (F.col("pos") != WHOLE_PAGE) | F.col("reject_reason").isNull()
    usable_pages = F.sort_array(
        F.collect_set(F.when(is_usable & (F.col("page") >= 1), F.col("page")))
    )
    n_contiguous_pages = F.size(
        F.filter(usable_pages, lambda page, index: page == index + 1)
    ).alias("n_unbroken")
    pages = content.filter(F.col("pos").isin(WHOLE_PAGE, 0)).withColumnRenamed(
        "category", "term"
    )
    page_depths = positions.groupBy(*_SEARCH_KEY).agg(
        F.max("place.page").alias("depth")
    )
    searches = (
        pages.groupBy(*_SEARCH_KEY)
        .agg(n_contiguous_pages)
        .join(page_depths, _SEARCH_KEY, "left")
    )

    run_window = Window.partitionBy("term").orderBy("batch_id")
    columns = []
    for prefix, offset_func in (("earlier", F.lag), ("later", F.lead)):
        run_id, n_covered_pages, depth = (
            offset_func(column).over(run_window)
            for column in ("batch_id", "n_unbroken", "depth")
        )
        columns += [
            run_id.alias(f"{prefix}_run"),
            (n_covered_pages >= F.greatest("depth", depth)).alias(
                f"{prefix}_is_complete"
            ),
        ]
    return searches.select(*_SEARCH_KEY, *columns)

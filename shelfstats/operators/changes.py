"""Change detection: compare observed listings with each item's running state.

An item's state is its price and sold counter. It is initialized from the item's first snapshot row
and updated by every observation, so an item that is listed twice in one run can change twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.skew import RangeSlicer, latest
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources import schemas

# The observation columns that change detection reads, in addition to the ordering columns.
OBSERVATION_COLUMNS = ("itemid", "date", "itemsoldcntshow", "price")


def compare_with_state(
    observations: DataFrame, product: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add the item's previous state to each observation. ``order_by`` must uniquely identify an observation.

    ``known`` is true if the item is in the snapshot. ``changed`` is true if a previous state exists
    and the observation differs from it. A null price always differs, even from another null.
    """
    # Union in the stored state as an extra row, which sorts first because its ordering columns are
    # null. A single shuffle then does the work of both a join and a window.
    stored_state = get_first_row_per_item(
        product, "price", "itemsoldcntshow"
    ).withColumn("stored", F.lit(True))
    combined = (
        observations.unionByName(stored_state, allowMissingColumns=True)
        .withColumn("state", F.struct("price", "itemsoldcntshow"))
        .drop("price", "itemsoldcntshow")
    )
    state = F.col("state")
    previous_state = F.col("before")
    return (
        RangeSlicer(observations, ["itemid"], order_by)
        .scan(combined, before=latest(state), known=latest(F.col("stored")))
        .filter(F.col("stored").isNull())
        .withColumns(
            {
                "price": state["price"],
                "itemsoldcntshow": state["itemsoldcntshow"],
                "previous_price": previous_state["price"],
                "previous_sold": previous_state["itemsoldcntshow"],
                "known": F.col("known").isNotNull(),
                "changed": previous_state.isNotNull()
                & (state["price"].isNull() | (state != previous_state)),
            }
        )
        .drop("state", "before", "stored")
    )


def find_changes(
    observations: DataFrame,
    product: DataFrame,
    order_by: Sequence[str],
    insert_new: bool = False,
) -> DataFrame:
    """Like :func:`detect_changes`, but for already deduplicated observations ordered by arbitrary columns."""
    compared = compare_with_state(
        observations.select(*order_by, *OBSERVATION_COLUMNS), product, order_by
    )
    changes = compared.filter(F.col("changed") & (F.col("known") | F.lit(insert_new)))
    return changes.select(*order_by, *schemas.CHANGE.names)


def detect_changes(
    observations: DataFrame, product: DataFrame, insert_new: bool = False
) -> DataFrame:
    """Deduplicate observations and return those that change an item's price or counter, compared in ``seq`` order.

    Items missing from the snapshot are ignored. With ``insert_new``, their first observation becomes
    their initial state instead.
    """
    return find_changes(
        observations.select("seq", *OBSERVATION_COLUMNS).distinct(),
        product,
        ["seq"],
        insert_new,
    )


def find_new_items(observations: DataFrame, product: DataFrame) -> DataFrame:
    """Return the first observation of each item missing from the snapshot, in the snapshot schema."""
    new_items = get_first_row_per_item(observations).join(
        product.select("itemid").distinct(), "itemid", "left_anti"
    )
    return new_items.select(*schemas.PRODUCT.names)

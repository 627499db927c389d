"""Detect products that a seller delisted and then relisted under a new ID.

Change tracking ignores the new ID and receives no further updates for the old one. Linking the two
keeps the product's history continuous.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.listing_text import tokenize_name
from shelfstats.operators.skew import latest, skew_join, scan, total
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources.scratch import materialize

# Words that sellers add to a product name when relisting it.
RELISTING_WORDS = ("new", "restocked", "restock", "relisted")

_LISTING_COLUMNS = ("itemid", "name", "price", "itemsoldcntshow")


def match_relisted_items(
    observations: DataFrame,
    product: DataFrame,
    max_price_ratio: float = 2.0,
    relisting_words: Sequence[str] = RELISTING_WORDS,
) -> DataFrame:
    """Match new items to snapshot items that are no longer observed, returning one row per matched new item.

    Names must contain the same words, ignoring case, order, punctuation and ``relisting_words``;
    a different colour or model number means a different product. Prices must be within
    ``max_price_ratio``, unless one is missing or the new name adds a relisting word.

    Items with the same name are first matched one-to-one by price, and these matches are flagged
    ``continues_history``. The remaining new items are matched to the old item closest in price as
    additional listings. They do not continue its history, since that would mix two sold counters.
    """
    items = materialize(_find_unmatched_items(observations, product, relisting_words))
    primary_matches = materialize(
        _select_closest_pairs(
            _find_candidate_pairs(items), ("new", "old"), max_price_ratio
        )
    )
    remaining_items = items.join(
        primary_matches.select("new.itemid"), "itemid", "left_anti"
    )
    secondary_matches = _select_closest_pairs(
        _find_adjacent_old_items(remaining_items), ("new",), max_price_ratio
    )
    matches = primary_matches.withColumn("is_successor", F.lit(True)).unionByName(
        secondary_matches, allowMissingColumns=True
    )
    return matches.select(
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _LISTING_COLUMNS
            for side in ("new", "old")
        ),
        F.col("new.category").eqNullSafe(F.col("old.category")).alias("same_category"),
        "announced",
        F.col("is_successor").isNotNull().alias("continues_history"),
    )


def _select_closest_pairs(
    pairs: DataFrame, sides: Sequence[str], max_price_ratio: float
) -> DataFrame:
    """Keep the eligible pairs that rank first by price distance for their item on each of ``sides``."""
    price_distance = F.abs(F.log("new.price") - F.log("old.price"))
    order_by = [price_distance.asc_nulls_last(), "new.itemid", "old.itemid"]
    ranks = (
        F.row_number().over(Window.partitionBy(f"{side}.itemid").orderBy(*order_by))
        for side in sides
    )
    return (
        pairs.withColumn(
            "announced", F.col("new.n_relisting_words") > F.col("old.n_relisting_words")
        )
        .filter(
            F.col("announced")
            | price_distance.isNull()
            | (price_distance <= math.log(max_price_ratio))
        )
        .withColumn("worst_place", F.array_max(F.array(*ranks)))
        .filter(F.col("worst_place") == 1)
        .drop("worst_place")
    )


def _item_struct() -> Column:
    return F.struct(*_LISTING_COLUMNS, "category", "n_relisting_words")


def _find_unmatched_items(
    observations: DataFrame, product: DataFrame, relisting_words: Sequence[str]
) -> DataFrame:
    """Return the items present in only one of the two tables, with a normalized, non-empty ``name_key``."""
    columns = ("category", "name", "price", "itemsoldcntshow")
    observed_items, snapshot_items = (
        get_first_row_per_item(df, *columns).select(
            "itemid", F.struct(*columns).alias(side)
        )
        for df, side in ((observations, "new"), (product, "old"))
    )
    stop_words = F.lit(list(relisting_words)).cast("array<string>")
    return (
        observed_items.join(snapshot_items, "itemid", "full")
        .filter(F.col("new").isNull() | F.col("old").isNull())
        .select(
            "itemid",
            F.col("old").isNull().alias("is_new"),
            F.coalesce("new", "old").alias("listing"),
        )
        .select(
            "itemid",
            "is_new",
            "listing.*",
            tokenize_name(F.col("listing.name")).alias("words"),
        )
        .withColumns(
            {
                "name_key": F.array_join(
                    F.sort_array(F.array_except("words", stop_words)), " "
                ),
                "n_relisting_words": F.size(
                    F.filter("words", lambda word: F.array_contains(stop_words, word))
                ),
            }
        )
        .filter(F.col("name_key") != "")
        .drop("words")
    )


def _find_candidate_pairs(items: DataFrame) -> DataFrame:
    """Generate candidate pairs of ``new`` and ``old`` items with the same name for closest-price matching.

    Sort each name's items by price and keep a running sum of +1 per old item and -1 per new item.
    There is always a minimum-cost matching that pairs only consecutive crossings of the same level
    (Aggarwal et al., "Efficient Minimum Cost Matching Using Quadrangle Inequality", 1992). Each item
    therefore has at most two candidates, however many items share its name.
    """
    order_by = ["price", "itemid"]
    is_new = F.col("is_new")
    step = F.when(is_new, -1).otherwise(1)
    running_sums = scan(items, ["name_key"], order_by, height=total(step))
    level_crossings = materialize(
        running_sums.withColumn("level", F.least("height", F.col("height") + step))
    )
    item = _item_struct()
    previous_item = F.col("before")
    return (
        scan(level_crossings, ["name_key", "level"], order_by, before=latest(item))
        .filter(previous_item.isNotNull())
        .select(
            F.when(is_new, item).otherwise(previous_item).alias("new"),
            F.when(is_new, previous_item).otherwise(item).alias("old"),
        )
    )


def _find_adjacent_old_items(items: DataFrame) -> DataFrame:
    """Pair each ``new`` item with the nearest lower-priced and higher-priced ``old`` items of the same name."""
    price = F.coalesce("price", F.lit(0.0))
    is_new = F.col("is_new")
    nearest_lower, nearest_higher = (
        scan(
            items,
            ["name_key"],
            [sort_key, is_new, "itemid"],
            old=latest(F.when(~is_new, _item_struct())),
        )
        for sort_key in (price, -price)
    )
    return (
        nearest_lower.unionByName(nearest_higher)
        .filter(is_new & F.col("old").isNotNull())
        .select(_item_struct().alias("new"), "old")
    )


def restore_item_ids(observations: DataFrame, matches: DataFrame) -> DataFrame:
    """Map observations of relisted items back to their old IDs so that change detection keeps tracking them."""
    id_mapping = matches.filter("continues_history").select(
        F.col("new_itemid").alias("itemid"), "old_itemid"
    )
    joined_df = skew_join(observations, id_mapping, "itemid", spread_by="seq")
    return joined_df.withColumn("itemid", F.coalesce("old_itemid", "itemid")).select(
        *observations.columns
    )


def flag_relisting_boundaries(
    changes: DataFrame, observations: DataFrame, matches: DataFrame
) -> DataFrame:
    """Set ``is_seam`` on the change from an old listing to the first observation of its relisting.

    The two listings have separate sold counters, so a boundary row must record no sales: its ``previous_sold`` is set
    to its current counter, and the difference between the two counters is stored in ``counter_gap``.
    """
    relisted_ids = matches.filter("continues_history").select(
        F.col("new_itemid").alias("itemid")
    )
    first_seen = (
        observations.groupBy("itemid")
        .agg(F.min("seq").alias("seq"))
        .join(relisted_ids, "itemid", "left_semi")
    )
    flagged_df = changes.join(
        first_seen.select("seq", F.lit(True).alias("is_seam")), "seq", "left"
    )
    counter_gap = F.when(
        F.col("is_seam"), F.col("itemsoldcntshow") - F.col("previous_sold")
    )
    adjusted_cols = {
        "counter_gap": counter_gap,
        "previous_sold": F.col("previous_sold") + F.coalesce(counter_gap, F.lit(0)),
    }
    return flagged_df.withColumns(adjusted_cols).fillna({"is_seam": False})

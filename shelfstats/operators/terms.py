"""Overlap, grouping and coverage of search terms, based on the items that they return."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.graph import connected_components
from shelfstats.operators.skew import RangeSlicer, skew_join, top_k_per_group
from shelfstats.sources.scratch import materialize

# An item found under more terms than this is a site-wide promotion, and is no evidence that the terms are related.
PROMOTION_TERM_THRESHOLD = 10

_SELECTED_TERMS_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "category": pa.string(),
        "new_items": pa.int64(),
        "covered_items": pa.int64(),
        "covered_share": pa.float64(),
    }
)


def _get_term_item_pairs(observations: DataFrame) -> DataFrame:
    return observations.select("category", "itemid").distinct()


def _collect_non_promoted_item_terms(
    observations: DataFrame, promotion_threshold: int
) -> DataFrame:
    """Collect the sorted ``terms`` of each non-promoted item."""
    # One term over the threshold is enough to identify a promotion, so cap the terms collected per item.
    capped_pairs = top_k_per_group(
        _get_term_item_pairs(observations),
        ["itemid"],
        ["category"],
        promotion_threshold + 1,
        "place",
    )
    item_terms = capped_pairs.groupBy("itemid").agg(
        F.sort_array(F.collect_list("category")).alias("terms")
    )
    return item_terms.filter(F.size("terms") <= promotion_threshold)


def compute_term_overlap(
    observations: DataFrame, promotion_threshold: int = PROMOTION_TERM_THRESHOLD
) -> DataFrame:
    """Compute the shared item count and Jaccard similarity for each pair of terms that share non-promoted items."""
    term_a = F.col("category_a")
    term_b = F.col("category_b")
    shared_items = F.col("shared_items")
    # Including self-pairs yields each term's item count from the same aggregation.
    pair_counts = materialize(
        _collect_non_promoted_item_terms(observations, promotion_threshold)
        .select("terms", F.posexplode("terms").alias("index", "category_a"))
        .select(
            term_a,
            F.explode(F.slice("terms", F.col("index") + 1, promotion_threshold)).alias(
                "category_b"
            ),
        )
        .groupBy(term_a, term_b)
        .agg(F.count("*").alias("shared_items"))
    )
    pairs = pair_counts.filter(term_a != term_b)
    term_sizes = pair_counts.filter(term_a == term_b)
    pairs = skew_join(
        pairs,
        term_sizes.select(term_a, shared_items.alias("items_a")),
        "category_a",
        spread_by="category_b",
    )
    pairs = RangeSlicer(pair_counts, ["category_b"], [term_a]).join(
        pairs, term_sizes.select(term_b, shared_items.alias("items_b"))
    )
    jaccard = shared_items / (F.col("items_a") + F.col("items_b") - shared_items)
    return pairs.select(
        term_a, term_b, shared_items, "items_a", "items_b", jaccard.alias("jaccard")
    )


def find_term_groups(
    observations: DataFrame, promotion_threshold: int = PROMOTION_TERM_THRESHOLD
) -> DataFrame:
    """Group terms into connected components, where two terms are linked if they share a non-promoted item."""
    # Linking each of an item's terms to its first term gives the same components as linking all pairs.
    edges = _collect_non_promoted_item_terms(observations, promotion_threshold).select(
        F.get("terms", 0).alias("first_term"), F.explode("terms").alias("category")
    )
    components = connected_components(
        edges, "first_term", "category"
    ).withColumnsRenamed({"node": "category", "root": "group_name"})
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        observations.select("category")
        .distinct()
        .join(components, "category", "left")
        .withColumn("group_name", F.coalesce("group_name", "category"))
    )
    with_sizes = RangeSlicer(components, ["group_name"], ["category"]).join(
        members, group_sizes
    )
    return with_sizes.select("category", "group_name", "group_size").fillna(
        {"group_size": 1}
    )


def select_max_coverage_terms(observations: DataFrame, n_terms: int = 5) -> DataFrame:
    """Greedily select up to ``n_terms`` terms, each adding the most items not yet covered.

    Each iteration runs one distributed count and collects only the top row to the driver.
    """
    term_items = materialize(_get_term_item_pairs(observations))
    n_items = term_items.select("itemid").distinct().count()
    slicer = RangeSlicer(term_items, ["itemid"], ["category"])
    selected, uncovered, n_covered = [], term_items, 0
    while len(selected) < n_terms and n_covered < n_items:
        term, gain = (
            uncovered.groupBy("category")
            .count()
            .orderBy(F.desc("count"), "category")
            .first()
        )
        n_covered += gain
        selected.append(
            dict(
                zip(
                    _SELECTED_TERMS_SCHEMA.names,
                    (len(selected) + 1, term, gain, n_covered, n_covered / n_items),
                )
            )
        )
        covered = term_items.filter(
            F.col("category").isin([row["category"] for row in selected])
        )
        uncovered = slicer.join(
            term_items, covered.select("itemid").distinct(), "left_anti"
        )
    return observations.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SELECTED_TERMS_SCHEMA)
    )

"""Per-category profiles built from mergeable sketches, whose size does not grow with the category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.skew import top_k_per_group
from shelfstats.operators.snapshot import inner_join_category


def estimate_active_items(facts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count item-days with sales and estimate distinct items sold, per category, for each month and for "all".

    The monthly HyperLogLog sketches are merged for the overall estimate. The default precision gives
    a standard error below 1%.
    """
    monthly_sketches = (
        facts.filter(F.col("category").isNotNull() & (F.col("diff_sales") > 0))
        .groupBy("category", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("selling_days"),
            F.hll_sketch_agg("itemid", precision_bits).alias("sketch"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("selling_days").alias("selling_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_items"),
        )
    )


def estimate_price_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the given price percentiles of each category's facts, to within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("price", fractions, round(1 / rank_error))
    return (
        facts.filter(F.col("category").isNotNull() & F.col("price").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("n_prices"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("prices"),
        )
        .select(
            "category", "n_prices", F.explode("prices").alias("pct", "approx_price")
        )
        .select("category", "pct", "n_prices", "approx_price")
    )


def find_heavy_hitters(
    changes: DataFrame, product: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Find the items that account for at least ``min_percent`` of their category's log rows.

    At most ``100 / min_percent`` items can qualify, so only that many top items are compared with the total.
    The category lookup requires per-item counts anyway, so ``approx_rows`` is exact.
    """
    item_counts = inner_join_category(
        changes.groupBy("itemid").agg(F.count("*").alias("approx_rows")), product
    )
    category_totals = item_counts.groupBy("category").agg(
        F.sum("approx_rows").alias("category_rows")
    )
    top_items = top_k_per_group(
        item_counts,
        ["category"],
        [F.desc("approx_rows"), "itemid"],
        100 // min_percent,
        "place",
    )
    return (
        top_items.join(category_totals, "category")
        .filter(100 * F.col("approx_rows") >= min_percent * F.col("category_rows"))
        .select("itemid", "category", "category_rows", "approx_rows")
    )

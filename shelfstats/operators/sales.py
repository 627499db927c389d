"""Sales facts and their aggregates.

A *fact* is an item's first logged change of a day, unless that change decreased the counter. Its
units, ``diff_sales``, are the counter's increase, valued at the new price. Facts are selected with
an aggregate, so partial aggregation reduces a flapping item to one row per day before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import min_by_columns, last_known, sum_or_zero
from shelfstats.functions.dates import week_start
from shelfstats.functions.measures import units_sold
from shelfstats.operators.snapshot import left_join_category, get_first_row_per_item
from shelfstats.sources import schemas


def get_first_change_per_day(changes: DataFrame) -> DataFrame:
    """Return the log row with the lowest ``seq`` for each item and date."""
    value_columns = [name for name in changes.columns if name not in ("itemid", "date")]
    return (
        changes.groupBy("itemid", "date")
        .agg(*min_by_columns("seq", *value_columns))
        .select(*changes.columns)
    )


def with_sales_delta(changes: DataFrame) -> DataFrame:
    """Add ``diff_sales``, the change in the counter, which can be negative."""
    return changes.withColumn("diff_sales", units_sold())


def drop_negative_deltas(changes: DataFrame) -> DataFrame:
    """Drop rows where the counter decreased."""
    return changes.filter((F.col("diff_sales") >= 0) | F.col("diff_sales").isNull())


def with_revenue(facts: DataFrame) -> DataFrame:
    """Add ``revenue``, which is null when the price is null."""
    return facts.withColumn("revenue", F.col("price") * F.col("diff_sales"))


def first_changes_to_facts(first_changes: DataFrame) -> DataFrame:
    """Derive facts from rows already reduced to the first change per item and day."""
    return (
        with_sales_delta(first_changes)
        .transform(drop_negative_deltas)
        .transform(with_revenue)
    )


def build_item_facts(changes: DataFrame) -> DataFrame:
    """Build facts from a change log, without joining the snapshot."""
    return first_changes_to_facts(get_first_change_per_day(changes))


def with_item_details(df: DataFrame, product: DataFrame) -> DataFrame:
    """Add ``category`` and ``name``, null if unknown, to a table with at most one row per item and day."""
    return df.join(
        get_first_row_per_item(product, "category", "name"), "itemid", "left"
    )


def build_sales_facts(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Build facts from a change log, enriched with each item's category and name."""
    facts = with_item_details(build_item_facts(changes), product)
    return facts.select(
        *schemas.PRODUCT_CHANGES.names, "category", "name", "diff_sales", "revenue"
    )


def enrich_changes(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Enrich every log row with its item's category and name, and its counter and price deltas."""
    return left_join_category(changes, product, "name").select(
        "seq",
        "itemid",
        "date",
        "category",
        "name",
        "price",
        "itemsoldcntshow",
        units_sold().alias("diff_sales"),
        (F.col("price") - F.col("previous_price")).alias("diff_price"),
    )


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Keep rows whose category matches exactly."""
    return df.filter(F.col("category") == category)


def lookup_category(df: DataFrame, term: str) -> DataFrame:
    """Keep rows whose lowercased category equals ``term``; a term with uppercase letters matches nothing."""
    return df.filter(F.lower("category") == term)


def filter_item(df: DataFrame, itemid: int) -> DataFrame:
    """Keep rows for the given item."""
    return df.filter(F.col("itemid") == itemid)


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("diff_sales").alias("sales"),
        sum_or_zero("revenue").alias("revenue"),
        F.avg("price").alias("avg_price"),
    ]


def category_totals(facts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute units, revenue, mean price and any ``extra_aggregates`` per category.

    The mean is taken over facts, so items that change often carry more weight.
    """
    return (
        facts.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(*_sales_aggregates(), *extra_aggregates)
    )


def summarize_categories_daily(facts: DataFrame) -> DataFrame:
    """Compute units, revenue, mean price and the sum of the facts' counters per date and category."""
    grouped = facts.filter(F.col("category").isNotNull()).groupBy("date", "category")
    return grouped.agg(
        *_sales_aggregates(), F.sum("itemsoldcntshow").alias("sold_counter")
    )


def sum_sales_by_day(facts: DataFrame) -> DataFrame:
    """Sum units sold per date, including items without a category."""
    return facts.groupBy("date").agg(F.sum("diff_sales").alias("sales"))


def sum_category_sales_by_day(facts: DataFrame, category: str) -> DataFrame:
    """Sum units sold per date for one category."""
    return sum_sales_by_day(filter_category(facts, category))


def summarize_items(facts: DataFrame) -> DataFrame:
    """Return each item's total ``sales`` and latest non-null ``price``."""
    return facts.groupBy("itemid").agg(
        F.sum("diff_sales").alias("sales"),
        last_known(F.col("price"), F.col("date")).alias("price"),
    )


def merge_weekly_sales(
    changes: DataFrame, stored_weeks: DataFrame | None = None
) -> DataFrame:
    """Merge newly appended log rows into ``stored_weeks``, returning totals per item and week.

    ``seen_days`` is a bitmask of the weekdays whose first change has already been processed. It is the
    only state that later rows need, so a week is retained even if none of its days produced a fact.
    """
    key_columns = ["itemid", "week_start"]
    total_columns = ["n_days", "sales", "revenue"]
    days = with_revenue(
        with_sales_delta(get_first_change_per_day(changes))
    ).withColumns(
        {
            "week_start": week_start(F.col("date")),
            "seen_days": F.expr("shiftleft(1, weekday(date))"),
        }
    )
    if stored_weeks is not None:
        stored_masks = stored_weeks.select(
            *key_columns, F.col("seen_days").alias("decided")
        )
        is_new_day = F.coalesce("decided", F.lit(0)).bitwiseAND(F.col("seen_days")) == 0
        days = days.join(stored_masks, key_columns, "left").filter(is_new_day)
    is_fact = F.col("diff_sales") >= 0
    new_totals = days.groupBy(*key_columns).agg(
        F.bit_or("seen_days").alias("seen_days"),
        F.count_if(is_fact).alias("n_days"),
        sum_or_zero(F.when(is_fact, F.col("diff_sales"))).alias("sales"),
        sum_or_zero(F.when(is_fact, F.col("revenue"))).alias("revenue"),
    )
    if stored_weeks is None:
        return new_totals
    grouped = new_totals.unionByName(stored_weeks).groupBy(*key_columns)
    return grouped.agg(
        F.bit_or("seen_days").alias("seen_days"),
        *(F.sum(name).alias(name) for name in total_columns)
    )

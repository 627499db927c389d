"""Analyze price changes and their effect on sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import (
    min_by_columns,
    max_by_columns,
    last_known,
    sum_or_zero,
)
from shelfstats.functions.dates import week_start
from shelfstats.functions.measures import positive_or_null, snap_to_zero
from shelfstats.operators.calendar import (
    Calendar,
    date_window,
    date_range_window,
    fill_missing_dates,
)
from shelfstats.operators.skew import RangeSlicer, running_min
from shelfstats.operators.snapshot import inner_join_category


def _get_closing_prices(changes: DataFrame) -> DataFrame:
    """Return the closing ``price`` per logged item-day, with the item's previous closing price as ``price_before``."""
    closing_prices = changes.groupBy("itemid", "date").agg(
        *max_by_columns("seq", "price")
    )
    return closing_prices.withColumn(
        "price_before", F.lag("price").over(date_window("itemid"))
    )


def build_price_intervals(changes: DataFrame) -> DataFrame:
    """Build validity intervals for each item's closing price. ``valid_to`` is exclusive, and null if current."""
    return (
        _get_closing_prices(changes.filter(F.col("price").isNotNull()))
        .filter(~F.col("price").eqNullSafe(F.col("price_before")))
        .select(
            "itemid",
            F.col("date").alias("valid_from"),
            F.lead("date").over(date_window("itemid")).alias("valid_to"),
            "price",
        )
    )


def category_price_index(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category and day, with a base of 100.

    An unchanged price adds nothing to a day's sum of log ratios, so only logged days are needed,
    along with a running count of the items that already have a price.
    """
    closing_prices = _get_closing_prices(changes.filter(F.col("price") > 0))
    daily_price_changes = (
        inner_join_category(closing_prices, product)
        .groupBy("category", "date")
        .agg(
            F.count_if(F.col("price_before").isNull()).alias("n_entering"),
            sum_or_zero(F.log("price") - F.log("price_before")).alias("log_ratios"),
        )
    )
    cumulative_window = date_window("category").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mean_log_ratio = F.col("log_ratios") / F.greatest("n_items", F.lit(1))
    return (
        fill_missing_dates(
            daily_price_changes, ["category"], Calendar.of(changes), filler=0
        )
        .withColumn(
            "n_items", F.sum("n_entering").over(cumulative_window) - F.col("n_entering")
        )
        .select(
            "category",
            "date",
            "n_items",
            (100 * F.exp(F.sum(mean_log_ratio).over(cumulative_window))).alias(
                "price_index"
            ),
        )
    )


def price_cut_response(
    facts: DataFrame, calendar: Calendar, days: int = 7
) -> DataFrame:
    """Sum the units sold in the ``days`` before each price cut and in the ``days`` starting on the date of the cut.

    Cuts are excluded if either window extends beyond the calendar.
    """
    price = F.col("price")
    previous_price = F.col("previous_price")
    window_bounds = {"units_before": (-days, -1), "units_after": (0, days - 1)}
    unit_sums = {
        name: F.coalesce(
            F.sum("diff_sales").over(date_range_window("itemid", *bounds)), F.lit(0)
        )
        for name, bounds in window_bounds.items()
    }
    has_full_windows = F.col("date").between(
        F.date_add(calendar.first, days), F.date_sub(calendar.last, days - 1)
    )
    cut_percent = (100 * (previous_price - price) / previous_price).alias("cut_percent")
    return (
        facts.withColumns(unit_sums)
        .filter((price > 0) & (price < previous_price) & has_full_windows)
        .select("itemid", "date", previous_price, price, cut_percent, *window_bounds)
    )


def price_elasticity(facts: DataFrame, product: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by regressing log units on log price with item fixed effects.

    The least-squares slope is the sum of the per-item Sxy divided by the sum of the per-item Sxx,
    so two aggregates replace a regression with one coefficient per item.
    """
    log_units = F.log("diff_sales")
    log_price = F.log("price")
    item_stats = (
        facts.filter((F.col("diff_sales") > 0) & (F.col("price") > 0))
        .groupBy("itemid")
        .agg(
            F.count("*").alias("n_facts"),
            F.regr_sxy(log_units, log_price).alias("covariation"),
            F.regr_sxx(log_units, log_price).alias("variation"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter("price_varies")
    )
    return (
        inner_join_category(item_stats, product)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_facts").alias("n_facts"),
            snap_to_zero(F.try_divide(F.sum("covariation"), F.sum("variation"))).alias(
                "elasticity"
            ),
        )
    )


def discount_band_sales(observations: DataFrame, band_width: int = 10) -> DataFrame:
    """Aggregate the units sold between consecutive days by category and advertised discount band."""
    item_window = date_window("itemid")
    sold_count = F.col("itemsoldcntshow")
    discount = F.col("discount")
    is_consecutive_day = F.datediff("date", F.lag("date").over(item_window)) == 1
    item_sales = (
        observations.groupBy("itemid", "date")
        .agg(*min_by_columns("seq", "category", "discount", "itemsoldcntshow"))
        .withColumn(
            "units",
            F.when(
                is_consecutive_day, sold_count - F.lag(sold_count).over(item_window)
            ),
        )
        .filter(F.col("units") >= 0)
        .groupBy(
            "itemid",
            "category",
            (discount - F.pmod(discount, F.lit(band_width))).alias("band"),
        )
        .agg(F.count("*").alias("item_days"), F.sum("units").alias("sales"))
    )
    return item_sales.groupBy("category", "band").agg(
        F.sum("item_days").alias("item_days"),
        F.count("*").alias("n_items"),
        F.sum("sales").alias("sales"),
        (F.sum("sales") / F.sum("item_days")).alias("units_per_day"),
    )


def weekly_revenue_bridge(
    facts: DataFrame, product: DataFrame, calendar: Calendar
) -> DataFrame:
    """Decompose each category's week-over-week revenue change, for every week after the calendar's first.

    Items that sold in both weeks contribute a ``volume_effect``, at the prior week's mean price, and a
    ``price_effect``. Revenue from other items counts as gained or lost. Only facts with units sold and a
    price are included.
    """
    weekly_sales = (
        facts.filter((F.col("diff_sales") > 0) & F.col("price").isNotNull())
        .repartition("itemid")
        .withColumn("as_prior", F.explode(F.array(F.lit(False), F.lit(True))))
        .groupBy(
            "itemid",
            F.date_add(
                week_start(F.col("date")), 7 * F.col("as_prior").cast("int")
            ).alias("week_start"),
        )
        .agg(
            *(
                F.sum(F.when(F.col("as_prior") == as_prior, F.col(column))).alias(
                    f"{prefix}{name}"
                )
                for prefix, as_prior in (("prior_", True), ("", False))
                for name, column in (("units", "diff_sales"), ("revenue", "revenue"))
            )
        )
        .filter(
            (F.col("week_start") > calendar.first)
            & (F.col("week_start") <= calendar.last)
        )
    )
    units, prior_units, revenue, prior_revenue = map(
        F.col, ("units", "prior_units", "revenue", "prior_revenue")
    )
    prior_price = prior_revenue / prior_units
    components = {
        "prior_revenue": prior_revenue,
        "revenue": revenue,
        "volume_effect": (units - prior_units) * prior_price,
        "price_effect": revenue - prior_price * units,
        "gained_revenue": F.when(prior_units.isNull(), revenue),
        "lost_revenue": F.when(units.isNull(), prior_revenue),
    }
    totals = (
        snap_to_zero(sum_or_zero(component)).alias(name)
        for name, component in components.items()
    )
    return (
        inner_join_category(weekly_sales, product)
        .groupBy("category", "week_start")
        .agg(*totals)
    )


def audit_discounts(
    observations: DataFrame, changes: DataFrame, days: int = 30
) -> DataFrame:
    """Compare the discount advertised in each item's latest listing with its actual prices in the preceding ``days``.

    The lookback window includes the price in effect when it starts. ``real_discount`` is relative to the highest price
    in the window. Both it and ``overstated_by`` are null for items with no price history.
    """
    price, date = F.col("price"), F.col("date")
    latest_aggs = max_by_columns(
        F.struct("date", "seq"), "date", "category", "price", "discount"
    )
    discounted_items = (
        observations.groupBy("itemid")
        .agg(*latest_aggs)
        .filter((price > 0) & F.col("discount").between(1, 99))
    )

    logged_prices, observed_prices = (
        df.select(
            "itemid",
            date.alias("day"),
            "price",
            F.struct(F.lit(source_priority).alias("turn"), "seq").alias("order"),
        )
        for source_priority, df in enumerate([changes, observations])
    )
    price_history = (
        logged_prices.unionByName(observed_prices)
        .filter(price > 0)
        .groupBy("itemid", "day")
    )
    price_history = price_history.agg(
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.max_by(price, "order").alias("last"),
    )

    age_days = F.datediff(date, "day")
    opening_price = last_known(F.when(age_days > days, F.col("last")), F.col("day"))
    low, high = (
        F.when(age_days.between(1, days), F.col(name)) for name in ("low", "high")
    )
    return (
        discounted_items.join(price_history, "itemid", "left")
        .groupBy(*discounted_items.columns)
        .agg(
            F.least(F.min(low), opening_price).alias("low_price"),
            F.greatest(F.max(high), opening_price).alias("high_price"),
        )
        .withColumn(
            "real_discount",
            snap_to_zero(100 * (F.col("high_price") - price) / F.col("high_price")),
        )
        .withColumn(
            "overstated_by", snap_to_zero(F.col("discount") - F.col("real_discount"))
        )
    )


def _union_lowest_prices(changes: DataFrame, prior_lows: DataFrame | None) -> DataFrame:
    df = changes.withColumn(
        "low",
        F.least(
            positive_or_null(F.col("price")), positive_or_null(F.col("previous_price"))
        ),
    )
    return (
        df
        if prior_lows is None
        else df.unionByName(prior_lows, allowMissingColumns=True)
    )


def compute_lowest_prices(
    changes: DataFrame, prior_lows: DataFrame | None = None
) -> DataFrame:
    """Compute each item's ``low``: its minimum positive price, new or previous, across the log and ``prior_lows``."""
    return (
        _union_lowest_prices(changes, prior_lows)
        .groupBy("itemid")
        .agg(F.min("low").alias("low"))
    )


def price_low_alerts(
    changes: DataFrame, prior_lows: DataFrame | None = None
) -> DataFrame:
    """Return the log rows whose positive price is below all of the item's earlier prices, based on ``seq`` order.

    ``prior_lows`` is the output of :func:`compute_lowest_prices` for the part of the log before ``changes``.
    """
    return (
        RangeSlicer(changes, ["itemid"], ["seq"])
        .scan(
            _union_lowest_prices(changes, prior_lows),
            earlier_low=running_min(F.col("low")),
        )
        .withColumn(
            "earlier_low",
            F.least("earlier_low", positive_or_null(F.col("previous_price"))),
        )
        .filter(positive_or_null(F.col("price")) < F.col("earlier_low"))
        .select("seq", "itemid", "date", "price", "earlier_low")
    )

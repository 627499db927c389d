"""Compare each category's most recent logged dates with the rest of its history.

Changes are computed as prior minus recent, so a positive change means that the recent value is
lower. A period's price is the mean of its daily mean prices. ``daily_summary`` is always the output
of ``sales.summarize_categories_daily``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.dates import DateLike, to_date_column
from shelfstats.functions.measures import (
    format_amount,
    format_change,
    pct_change,
    price_change,
)
from shelfstats.operators.calendar import (
    Calendar,
    date_window,
    fill_missing_dates,
    get_logged_dates,
)

CHANGE_COLUMNS = ("sales_change", "revenue_change", "price_change")

# Maps each measure to its aggregate function and source column in the daily summary.
_MEASURES = {
    "sales": (F.sum, "sales"),
    "revenue": (F.sum, "revenue"),
    "price": (F.avg, "avg_price"),
}


def get_recent_dates(
    changes: DataFrame, as_of: DateLike = None, n: int = 2
) -> DataFrame:
    """Return the latest ``n`` dates in the whole log on or before ``as_of``, which defaults to today."""
    return (
        get_logged_dates(changes)
        .filter(F.col("date") <= to_date_column(as_of))
        .orderBy(F.desc("date"))
        .limit(n)
    )


def label_periods(daily_summary: DataFrame, recent_dates: DataFrame) -> DataFrame:
    """Add ``period``: "recent" for the small set of dates from :func:`get_recent_dates`, otherwise "prior"."""
    labels = F.broadcast(recent_dates.withColumn("period", F.lit("recent")))
    return daily_summary.join(labels, "date", "left").fillna({"period": "prior"})


def compute_period_totals(labelled_df: DataFrame) -> DataFrame:
    """Aggregate each category's sales, revenue and price for both periods. A period without facts yields nulls."""
    return labelled_df.groupBy("category").agg(
        *(
            agg_func(F.when(F.col("period") == period, F.col(column))).alias(
                f"{period}_{measure}"
            )
            for measure, (agg_func, column) in _MEASURES.items()
            for period in ("prior", "recent")
        )
    )


def _with_pct_changes(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "sales_change": pct_change(F.col("prior_sales"), F.col("recent_sales")),
            "revenue_change": pct_change(
                F.col("prior_revenue"), F.col("recent_revenue")
            ),
            "price_change": price_change(F.col("prior_price"), F.col("recent_price")),
        }
    )


def compare_periods(
    daily_summary: DataFrame, changes: DataFrame, as_of: DateLike = None, n: int = 2
) -> DataFrame:
    """Compare the last ``n`` logged dates up to ``as_of`` with all other dates, including later ones, per category."""
    return _with_pct_changes(
        compute_period_totals(
            label_periods(daily_summary, get_recent_dates(changes, as_of, n))
        )
    )


def build_period_comparison_history(
    daily_summary: DataFrame, changes: DataFrame, n: int = 2
) -> DataFrame:
    """Build a point-in-time comparison for every logged date, ``as_of``, using only the facts up to that date.

    Window aggregates over each category's days compute all dates in one pass.
    """
    dense_daily = fill_missing_dates(
        daily_summary, ["category"], Calendar.of(changes), filler=None
    )
    windows = {
        "prior": date_window("category").rowsBetween(Window.unboundedPreceding, -n),
        "recent": date_window("category").rowsBetween(1 - n, Window.currentRow),
    }
    totals = dense_daily.join(
        F.broadcast(get_logged_dates(changes)), "date", "left_semi"
    ).select(
        F.col("date").alias("as_of"),
        "category",
        *(
            agg_func(column).over(window).alias(f"{period}_{measure}")
            for measure, (agg_func, column) in _MEASURES.items()
            for period, window in windows.items()
        ),
    )
    return _with_pct_changes(
        totals.filter(F.coalesce("prior_sales", "recent_sales").isNotNull())
    )


def compute_category_kpis(
    totals: DataFrame, comparison: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each watchlist term's category totals and changes, as numbers and as formatted text.

    A term matches the first category, in sort order, whose lowercased name equals it. For unmatched
    terms, all numbers are null and the text columns indicate missing data.
    """
    amount_cols = ("sales", "revenue", "avg_price")
    kpis = (
        totals.join(comparison, "category")
        .groupBy(F.lower("category").alias("term"))
        .agg(F.min(F.struct("category", *amount_cols, *CHANGE_COLUMNS)).alias("card"))
    )
    formatted_cols = {
        f"{name}_text": format_amount(F.col(name)) for name in amount_cols
    } | {
        "sales_change_text": format_change(F.col("sales_change"), "%"),
        "revenue_change_text": format_change(F.col("revenue_change"), "%"),
        "price_change_text": format_change(F.col("price_change")),
    }
    return (
        watchlist.join(kpis, "term", "left")
        .select("term", "card.*")
        .withColumns(formatted_cols)
    )

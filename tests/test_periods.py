import pytest
from pyspark.sql import functions as F

from shelfstats.functions.measures import format_amount, pct_change
from shelfstats.operators import periods, sales
from tests.rows import day, table, values


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, day(1), 10.0, 4),
        (2, day(1), 20.0, 6),
        (3, day(2), 30.0, 10),
        (4, day(3), 40.0, 5),
    ]
    return table(
        spark,
        "product_changes",
        "itemid date price itemsoldcntshow",
        [*rows, (5, day(4), 40.0, -1)],
    )


@pytest.fixture(scope="module")
def facts(spark, log):
    return sales.build_sales_facts(
        log,
        table(
            spark, "product", "itemid category", [(item, "Été") for item in range(6)]
        ),
    )


def test_recent_dates_include_days_whose_rows_were_dropped(log):
    assert values(periods.get_recent_dates(log), "date") == [day(3), day(4)]
    assert values(periods.get_recent_dates(log, as_of="2024-01-02", n=3), "date") == [
        day(1),
        day(2),
    ]


def test_period_price_is_mean_of_daily_means(log, facts):
    comparison = periods.compare_periods(
        sales.summarize_categories_daily(facts), log, as_of=day(4)
    )
    assert tuple(comparison.first())[1:] == pytest.approx(
        (20, 5, 460, 200, 22.5, 40, 75, 56.5217391, -17.5)
    )


def test_dates_after_as_of_date_count_as_prior_period(log, facts):
    comparison = periods.compare_periods(
        sales.summarize_categories_daily(facts), log, as_of=day(0)
    )
    assert values(comparison, "prior_sales recent_sales sales_change") == [
        (25, None, None)
    ]


def test_kpis_format_numbers_and_match_terms_to_lowercased_category(spark, log, facts):
    comparison = periods.compare_periods(
        sales.summarize_categories_daily(facts), log, as_of=day(4)
    )
    watchlist = table(spark, "watchlist", "term", [("été",), ("Été",)])
    kpis = periods.compute_category_kpis(
        sales.category_totals(facts), comparison, watchlist
    )
    text_columns = " ".join(name for name in kpis.columns if name.endswith("_text"))
    assert values(kpis, f"term category {text_columns}") == [
        ("Été", None, *["Not Available"] * 6),
        ("été", "Été", "25.00", "660.00", "25.00", "+75.00%", "+56.52%", "-17.50"),
    ]


def test_format_amount_rounds_exact_binary_value_half_to_even(spark):
    amounts = [2.675, 0.125, 0.375, 0.005, 1234.5, -1234567.891, 1e15]
    formatted = (
        spark.range(1)
        .select(*(format_amount(F.lit(amount)) for amount in amounts))
        .first()
    )
    assert list(formatted) == [f"{amount:,.2f}" for amount in amounts]


def test_pct_change_is_null_when_prior_is_null_or_near_zero(spark):
    changes = spark.range(1).select(
        *(pct_change(F.lit(prior), F.lit(5)) for prior in (0, 1e-9, None, 10))
    )
    assert list(changes.first()) == [None, None, None, 50.0]

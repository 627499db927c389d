"""Tests that streams reading the change log converge to the batch results after rows are retracted."""

import pytest
from pyspark.sql import functions as F

from shelfstats.jobs.log_upkeep import append_to_log, rollback_changes
from shelfstats.jobs.tracking import forward_log
from shelfstats.operators import forecast, series
from shelfstats.operators.corrections import build_feed_rows
from shelfstats.operators.sales import (
    summarize_categories_daily,
    build_item_facts,
    build_sales_facts,
)
from shelfstats.sources import files
from shelfstats.streaming import items, sales
from tests.rows import day, table, values


def _batch_daily_sales(log, product):
    facts = build_sales_facts(log, product)
    daily = summarize_categories_daily(facts).join(
        facts.groupBy("date", "category").count(), ["date", "category"]
    )
    return daily.select(
        "date",
        "category",
        F.col("count").alias("n_items"),
        "sales",
        "revenue",
        "avg_price",
    )


def _batch_forecasts(log, product):
    daily = forecast.build_category_series(
        series.counter_series(log), product, ["itemsoldcntshow"]
    )
    return forecast.forecast_categories(daily, window=2)[1].drop("measure")


def _start_alerts(store, output, feed):
    return items.start_price_alerts(output, feed, store=store)


def test_feed_flags_first_change_only_for_item_days_with_retractions(sliced):
    changes = table(
        sliced,
        "product_changes",
        "itemid",
        [(1,), (1,), (2,), (2,), (1,), (3,), *40 * [(2,)]],
    )
    retracted = changes.filter("seq BETWEEN 2 AND 4")
    log = changes.filter("seq NOT BETWEEN 2 AND 4")
    actual = values(
        build_feed_rows(changes.filter("seq > 4"), retracted, log, retracted),
        "seq withdrawn opens_day",
    )
    assert actual[:3] == [(2, True, False), (3, True, True), (4, True, False)]
    assert actual[3:] == [
        (5, False, False),
        (6, False, None),
        *((seq, False, seq == 7) for seq in range(7, 47)),
    ]

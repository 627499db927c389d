"""Tests that compare sketch estimates and model predictions with exact results or holdout data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfstats.jobs import learning
from shelfstats.models import categories, demand, segments
from shelfstats.operators import sketches
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.sales import build_item_facts
from shelfstats.plans import common_sql as sql
from shelfstats.plans import estimates
from shelfstats.plans.common import create_seeded_store
from shelfstats.sources.folder import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import day, table, values


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_items_are_within_tolerance(spark, folder):
    exact_sql = f"""WITH {sql.FACTS_CTE}
        SELECT category, period, count(*) AS selling_days, count(DISTINCT itemid) AS n_items
        FROM facts, unnest([strftime(date, '%Y-%m'), 'all']) p(period)
        WHERE category IS NOT NULL AND units > 0 GROUP BY category, period"""
    counts = (
        estimates.approx_active_items(spark, folder)
        .toPandas()
        .merge(run_sql(exact_sql, folder).to_pandas(), "outer")
    )
    assert (
        (counts.approx_items - counts.n_items).abs()
        <= np.maximum(0.05 * counts.n_items, 2)
    ).all()


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    prices_sql = f"WITH {sql.FACTS_CTE} SELECT category, price FROM facts WHERE category IS NOT NULL AND price IS NOT NULL"
    prices_by_category = dict(
        iter(run_sql(prices_sql, folder).to_pandas().groupby("category").price)
    )
    rows = estimates.approx_price_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, pct)
        for name in sorted(prices_by_category)
        for pct in (10, 25, 50, 75, 90)
    ]
    for category, pct, n_prices, price in rows:
        prices = prices_by_category[category]
        assert n_prices == len(prices) and (prices == price).any()
        assert (
            100 * (prices < price).mean() <= pct + 1
            and 100 * (prices <= price).mean() >= pct - 1
        )


def test_sketches_stay_accurate_for_large_category(spark):
    facts = spark.range(200_000).selectExpr(
        "'all sorts' AS category",
        "id div 2 AS itemid",
        "make_date(2024, int(id % 2) + 1, 1) AS date",
        "1 AS diff_sales",
        "double(id) AS price",
    )
    assert values(
        sketches.estimate_active_items(facts), "approx_items"
    ) == pytest.approx([100_000] * 3, rel=0.03)
    expected = [20_000, 50_000, 100_000, 150_000, 180_000]
    assert values(
        sketches.estimate_price_quantiles(facts), "approx_price", "pct"
    ) == pytest.approx(expected, abs=1000)


def test_noisy_items_have_at_least_five_percent_of_category_rows(spark, folder):
    exact_sql = f"""WITH {sql.ITEMS_CTE}
        SELECT itemid, category, (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_rows,
               count(*) AS approx_rows
        FROM product_changes JOIN items USING (itemid) WHERE category IS NOT NULL GROUP BY itemid, category
        QUALIFY 20 * approx_rows >= category_rows"""
    assert_matches_sql(estimates.approx_noisy_items(spark, folder), exact_sql, folder)


def test_saved_demand_model_beats_naive_baseline(spark, output, data_dir):
    learning.train_demand_model(create_seeded_store(spark, data_dir), output)
    predictions = output.read("demand_predictions")
    weekly_units_sql = f"""WITH {sql.FACTS_CTE}, {sql.BOUNDS_CTE}
        SELECT itemid, sum(if(last_date - date < 7, units, 0))::BIGINT AS actual_units,
               sum(if(last_date - date BETWEEN 7 AND 13, units, 0))::BIGINT AS naive_units
        FROM facts, bounds GROUP BY itemid HAVING max(last_date - date) >= 7"""
    assert_matches_sql(predictions.drop("predicted_units"), weekly_units_sql, data_dir)

    log_units = np.log1p(predictions.toPandas())
    errors = log_units[["predicted_units", "naive_units"]].sub(
        log_units.actual_units, axis="index"
    )
    model_rmsle, naive_rmsle = np.sqrt((errors**2).mean(skipna=False))
    assert (log_units.predicted_units >= 0).all() and model_rmsle <= 0.9 * naive_rmsle
    assert tuple(output.read("demand_errors").first()) == pytest.approx(
        (len(log_units), model_rmsle, naive_rmsle)
    )
    assert PipelineModel.load(output.mark(learning.DEMAND_MODEL)).stages


def test_data_after_cutoff_does_not_leak_into_demand_predictions(spark, awkward_dir):
    log = read_table(spark, awkward_dir, "product_changes")
    cutoff = F.date_sub(Calendar.of(log).last, 7)
    noise = F.when(F.col("date") > cutoff, F.hash("seq") % 500).otherwise(0)
    perturbed_log = log.withColumns(
        {name: F.col(name) + noise for name in ("itemsoldcntshow", "price")}
    )

    def fit_predict(changes):
        history = demand.build_weekly_history(build_item_facts(changes), cutoff)
        return demand.predict(demand.fit(history), history).drop("actual_units")

    assert_same_rows(fit_predict(perturbed_log), fit_predict(log))


def test_demand_model_trains_on_every_week_before_cutoff(spark):
    def build_history(early_units: int):
        units = {week: early_units if week < 8 else week % 5 for week in range(30)}
        rows = [
            (item_id, day(1 + 7 * week), item_id * units[week])
            for item_id in (1, 2, 3)
            for week in units
            if week != 12
        ]
        log = table(spark, "product_changes", "itemid date itemsoldcntshow", rows)
        return demand.build_weekly_history(build_item_facts(log), F.lit(day(7 * 30)))

    low_sales_model, high_sales_model = (
        demand.fit(build_history(units)).stages[-1] for units in (1, 500)
    )
    assert low_sales_model.summary.numInstances == 3 * 29
    assert not np.allclose(
        low_sales_model.coefficients, high_sales_model.coefficients, atol=0.01
    )


def test_single_week_of_history_falls_back_to_naive_forecast(spark, output):
    log = table(
        spark, "product_changes", "date itemsoldcntshow", [(day(1), 3), (day(7), 4)]
    )
    output.publish("product_changes", log)
    learning.train_demand_model(output, output, hold_out=False)
    assert values(
        output.read("demand_predictions"), "predicted_units"
    ) == pytest.approx([7])


def test_category_model_beats_majority_class_baseline(spark, output, data_dir):
    learning.train_category_model(create_seeded_store(spark, data_dir), output)
    suggestions = output.read("category_suggestions")
    non_training_sql = f"""WITH {sql.ITEMS_CTE}
        SELECT itemid, if(category IS NULL, 'unlabelled', 'holdout') AS item_role, category
        FROM items WHERE name <> '' AND (category IS NULL OR itemid % 5 = 0)"""
    assert_matches_sql(
        suggestions.select("itemid", "item_role", "category"),
        non_training_sql,
        data_dir,
    )

    holdout = suggestions.where("item_role = 'holdout'").toPandas()
    report = output.read("category_accuracy").first()
    assert report.model_accuracy == pytest.approx(
        (holdout.category == holdout.predicted_category).mean()
    )
    assert report.model_accuracy >= report.commonest_accuracy + 0.2


def test_category_prediction_uses_full_name_as_only_input(sliced):
    training = [
        (1, "mugs", "Red Mug"),
        (2, "mugs", "Tin Mug"),
        (3, "lamps", "Red Desk Lamp"),
        (4, "mugs", ""),
    ]
    non_training = [
        (5, "secret", "DESK lamp!"),
        (-10, "mugs", "DESK lamp!"),
        (6, None, "x " * 3000 + "lamp"),
        (7, None, "🔥"),
    ]
    items = categories.assign_splits(
        table(sliced, "product", "itemid category name", training + non_training)
    )
    training = items.where("item_role = 'training'")
    non_training = items.where("item_role <> 'training'")
    predictions = categories.predict(
        categories.fit(training),
        non_training,
        categories.get_majority_category(training),
    )
    assert values(predictions, "itemid predicted_category") == [
        (-10, "lamps"),
        (5, "lamps"),
        (6, "lamps"),
        (7, "mugs"),
    ]


def test_segments_converge_to_compact_clusters(spark, data_dir):
    result = estimates.item_demand_segments(spark, data_dir)
    profiles_sql = f"""WITH {sql.FACTS_CTE}
        SELECT itemid, sum(units)::BIGINT AS sales, count(*) FILTER (units > 0) AS selling_days,
               avg(price) FILTER (price > 0) AS avg_price
        FROM facts GROUP BY itemid HAVING avg_price IS NOT NULL"""
    assert_matches_sql(result.drop("segment"), profiles_sql, data_dir)

    items = result.toPandas()
    features = np.column_stack(
        [np.log1p(items.sales), items.selling_days, np.log(items.avg_price)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(items.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[items.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == items.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(items)), items.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_all_identical_items_form_single_segment(spark):
    rows = [(1, 0.1, 3), (2, 0.1, 3), (3, 0.1, 3), (4, None, 9), (5, 0.0, 9)]
    result = segments.assign_demand_segments(
        build_item_facts(
            table(spark, "product_changes", "itemid price itemsoldcntshow", rows)
        )
    )
    assert values(result, "itemid segment") == [(1, 0), (2, 0), (3, 0)]

"""Tests for change detection and sales facts, mostly against hand-computed results for a single day."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstats.operators import changes, sales, snapshot
from tests.compare import assert_same_rows
from tests.rows import day, table, values


@pytest.fixture(scope="module")
def product(spark):
    rows = [
        (1, "audio", 100.0, 10),
        (2, "clocks", 50.0, 5),
        (2, "gadgets", 55.0, 6),
        (3, "paper", 20.0, 7),
        (4, "paper", None, 1),
        (5, "paper", 30.0, 2),
    ]
    return table(spark, "product", "itemid category price itemsoldcntshow", rows)


@pytest.fixture(scope="module")
def observations(spark):
    rows = [
        (13, 1, 90.0, 15),
        (11, 1, 100.0, 12),
        (12, 1, 100.0, 12),
        (14, 2, 45.0, 5),
        (15, 3, 20.0, 4),
        (16, 4, None, 1),
        (16, 4, None, 1),
        (17, 9, None, 1),
        (18, 5, 30.0, 2),
        (19, 9, 10.0, 1),
    ]
    return table(spark, "observations", "seq itemid price itemsoldcntshow", rows)


@pytest.fixture(scope="module")
def log(observations, product):
    return changes.detect_changes(observations, product)


def test_changes_use_first_snapshot_row_as_baseline(log):
    assert values(log, "seq previous_price previous_sold") == [
        (11, 100.0, 10),
        (13, 100.0, 12),
        (14, 50.0, 5),
        (15, 20.0, 7),
        (16, None, 1),
    ]


STATES = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3, 4]),
    st.sampled_from([None, 0.0, 1.0, 1.0]),
    st.integers(0, 1),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(STATES, min_size=2, max_size=5),
    st.lists(STATES, min_size=60, max_size=90),
    st.integers(1, 7),
)
def test_changes_match_sequential_replay_for_any_partitioning(
    sliced, snapshot_rows, observed_rows, n_partitions
):
    states = {
        item_id: (price, sold) for item_id, price, sold in reversed(snapshot_rows)
    }
    expected = []
    for seq, (item_id, price, sold) in enumerate(observed_rows, 1):
        if item_id in states and (price is None or states[item_id] != (price, sold)):
            expected.append((seq, *states[item_id]))
            states[item_id] = price, sold

    columns = "itemid price itemsoldcntshow"
    observations = table(sliced, "observations", columns, observed_rows).repartition(
        n_partitions
    )
    log = changes.detect_changes(
        observations, table(sliced, "product", columns, snapshot_rows)
    )
    assert values(log, "seq previous_price previous_sold") == expected


def test_new_item_uses_first_observation_as_baseline(observations, product):
    log = changes.detect_changes(observations, product, insert_new=True)
    assert values(sales.filter_item(log, 9), "seq previous_price previous_sold") == [
        (19, None, 1)
    ]
    assert values(changes.find_new_items(observations, product), "seq itemid") == [
        (17, 9)
    ]


def test_apply_changes_updates_all_rows_of_changed_item(product, log):
    assert values(
        snapshot.apply_changes(product, log), "category price itemsoldcntshow", "seq"
    ) == [
        ("audio", 90.0, 15),
        ("clocks", 45.0, 5),
        ("gadgets", 45.0, 5),
        ("paper", 20.0, 4),
        ("paper", None, 1),
        ("paper", 30.0, 2),
    ]


def test_apply_changes_is_idempotent(product, log):
    updated = snapshot.apply_changes(product, log)
    assert not any(
        values(
            snapshot.flag_repairs(updated, snapshot.apply_changes(updated, log)),
            "repaired",
        )
    )


def test_deduplicated_snapshot_yields_same_changes(observations, product, log):
    assert_same_rows(
        changes.detect_changes(observations, snapshot.dedupe_snapshot(product)), log
    )


def test_category_join_matches_on_item_without_duplicating_rows(product, log):
    categories = values(snapshot.left_join_category(log, product), "category", "seq")
    assert categories == ["audio", "audio", "clocks", "paper", "paper"]


def test_facts_keep_first_daily_change_unless_counter_decreased(product, log):
    facts = sales.build_sales_facts(log, product)
    assert values(facts, "seq") == [11, 14, 16]
    assert values(sales.category_totals(facts), "category sales revenue avg_price") == [
        ("audio", 2, 200.0, 100.0),
        ("clocks", 0, 0.0, 45.0),
        ("paper", 0, 0.0, None),
    ]


def test_no_fact_when_first_daily_change_is_a_decrease(spark):
    log = table(
        spark, "product_changes", "previous_sold itemsoldcntshow", [(9, 5), (5, 50)]
    )
    assert sales.build_item_facts(log).isEmpty()


def test_uncategorized_items_count_in_daily_totals_but_not_category_totals(
    spark, product
):
    facts = sales.build_sales_facts(
        table(spark, "product_changes", "itemid itemsoldcntshow", [(1, 2), (77, 5)]),
        product,
    )
    assert values(sales.sum_sales_by_day(facts), "date sales") == [(day(1), 7)]
    assert values(sales.sum_category_sales_by_day(facts, "audio"), "date sales") == [
        (day(1), 2)
    ]
    assert values(sales.category_totals(facts), "category") == ["audio"]


def test_category_filter_matches_exactly_and_lookup_matches_lowercased_column(spark):
    df = table(spark, "product", "category", [("Paper",), ("paper",), ("paper ",)])
    assert values(sales.filter_category(df, "Paper"), "seq") == [1]
    assert values(sales.lookup_category(df, "paper"), "seq") == [1, 2]
    assert sales.lookup_category(df, "Paper").isEmpty()

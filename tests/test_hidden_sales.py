import random

import pytest

from shelfstats.operators import hidden_sales
from shelfstats.operators.hidden_sales import estimate_hidden_sales
from shelfstats.plans import estimates
from tests.compare import assert_same_rows
from tests.rows import day, make_data_dir, table, values


def _estimate_from_readings(spark, readings: dict[int, dict[int, int]]):
    """Estimate hidden sales from a change log built from counter readings by item and day (day 0 is the snapshot)."""
    rows = []
    for item_id, counters in readings.items():
        history = sorted(counters.items())
        rows += [
            (item_id, day(day_number), new, old)
            for (_, old), (day_number, new) in zip(history, history[1:])
            if new != old
        ]
    log = table(
        spark, "product_changes", "itemid date itemsoldcntshow previous_sold", rows
    )
    return estimate_hidden_sales(log, table(spark, "product", "itemid", [(1,)]))


def test_counter_increases_are_spread_over_unobserved_and_rounded_days(spark):
    readings = {
        1: {0: 10, 1: 11, 2: 12, 4: 18, 5: 19, 6: 20},
        2: {0: 1900, 2: 200, 4: 2100},
        3: {0: 50, 1: 0, 2: 54},
        4: {0: 50, 4: 0, 5: 50, 6: 53},
        5: {0: 500, 5: 5100},
        6: {0: 0, 1: 700, 2: 702},
    }
    estimated = values(
        _estimate_from_readings(spark, readings),
        "itemid date basis reported_units estimated_units",
    )
    assert [(item_id, date.day, *rest) for item_id, date, *rest in estimated] == [
        (1, 1, "exact", 1, 1),
        (1, 2, "exact", 1, 1),
        (1, 3, "unobserved", 0, 3),
        (1, 4, "unobserved", 6, 3),
        (1, 5, "exact", 1, 1),
        (1, 6, "exact", 1, 1),
        *((2, day_number, "rounded", 0, 50) for day_number in (1, 2, 3)),
        (2, 4, "rounded", 1900, 50),
        *((2, day_number, "projected", 0, 49.5) for day_number in (5, 6)),
        (3, 1, "unobserved", 0, 2),
        (3, 2, "unobserved", 54, 2),
        (4, 5, "rebound", 50, 0),
        (4, 6, "exact", 3, 3),
        *((5, day_number, "rounded", 0, 20) for day_number in (1, 2, 3, 4)),
        (5, 5, "rounded", 4600, 20),
        (5, 6, "projected", 0, 20),
        (6, 1, "rebound", 700, 0),
        (6, 2, "exact", 2, 2),
    ]


def test_ignores_spurious_readings_and_counts_sales_after_product_returns(spark):
    cases = {
        "a misread 1.25K": ([1200, 12500, 1300, 1400, 1500, 1600], 400),
        "two of those in a row": ([1200, 12500, 12600, 1300, 1400, 1500], 300),
        "a stray spike": ([50, 51, 777, 53, 54, 55], 5),
        "a return": ([50, 40, 43, 46, 49, 50], 10),
        "a deep dip of two days": ([800, 802, 12, 15, 808, 810], 10),
        "absent before 99": ([0, 99, 100, 101, 102, 103], 4),
        "absent before 150": ([0, 150, 151, 152, 153, 154], 4),
        "a launch": ([0, 150, 290, 440, 600, 730], 730),
    }
    estimated = _estimate_from_readings(
        spark,
        {
            item_id: dict(enumerate(counters))
            for item_id, (counters, _) in enumerate(cases.values())
        },
    )
    totals = values(
        estimated.groupBy("itemid").sum("estimated_units").toDF("itemid", "units"),
        "units",
        "itemid",
    )
    assert dict(zip(cases, totals)) == pytest.approx(
        {name: units for name, (_, units) in cases.items()}
    )


def test_estimates_are_closer_to_ground_truth_than_reported_units(spark):
    rng = random.Random(4)
    true_sales, readings = {}, {}
    for item_id in range(60):
        total = rng.randrange(800, 6000)
        daily_rate = rng.uniform(8, 70)
        readings[item_id] = {}
        for day_number in range(61):
            if day_number:
                true_sales[item_id, day(day_number)] = max(
                    round(rng.gauss(daily_rate, daily_rate**0.5)), 0
                )
                total += true_sales[item_id, day(day_number)]
            if day_number == 25 and item_id % 6 == 0:
                total -= 300
            if day_number not in (9, 10, 33):
                counter = total if total < 1000 else total // 100 * 100
                counter = counter // 10 if counter % 1000 == 0 else counter
                misparsed_counter = total // 10 * 100 if total >= 1000 else total
                readings[item_id][day_number] = rng.choices(
                    [0, misparsed_counter, counter], [1, 2, 97]
                )[0]

    rows_by_key = {
        (row.itemid, row.date): row
        for row in _estimate_from_readings(spark, readings).collect()
    }

    def sum_absolute_errors(column: str) -> float:
        return sum(
            abs((rows_by_key[key][column] if key in rows_by_key else 0) - units)
            for key, units in true_sales.items()
        )

    assert set(rows_by_key) <= set(true_sales)
    assert sum_absolute_errors("estimated_units") < 0.3 * sum(true_sales.values())
    assert sum_absolute_errors("estimated_units") < 0.1 * sum_absolute_errors(
        "reported_units"
    )
    assert sum(row.estimated_units for row in rows_by_key.values()) == pytest.approx(
        sum(true_sales.values()), rel=0.02
    )


def test_edge_case_log_yields_one_valid_row_per_item_and_day(spark, awkward_dir):
    estimated = estimates.estimate_hidden_sales(spark, awkward_dir).toPandas()
    assert len(estimated) and not estimated.duplicated(["itemid", "date"]).any()
    assert estimated.estimated_units.between(0, 10_000).all()


def test_partition_count_scales_with_log_size(spark, tmp_path, monkeypatch):
    rows = [
        (item_id, day(day_number), day_number, day_number - 1)
        for item_id in range(1000)
        for day_number in (1, 2, 2, 4)
    ]
    folder = make_data_dir(
        tmp_path, product_changes=("itemid date itemsoldcntshow previous_sold", rows)
    )
    expected = estimates.estimate_hidden_sales(spark, folder)
    n_bytes = (tmp_path / "product_changes.parquet").stat().st_size
    monkeypatch.setattr(hidden_sales, "_LOG_BYTES_PER_TASK", n_bytes // 20)
    estimated = estimates.estimate_hidden_sales(spark, folder)
    partition_sizes = values(
        estimated.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 400
    assert_same_rows(estimated, expected)

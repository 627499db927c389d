"""Every query with a SQL equivalent returns the same result as that SQL, on both typical and edge-case data."""

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfstats.plans import catalog, forecasts, history, pricing, sales
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_same_table, run_sql

QUERIES = catalog.get_queries()
WITH_SQL = [
    name for name, query in QUERIES.items() if catalog.get_equivalent_sql(query)
]
CALENDAR_MODULES = {module.__name__ for module in (forecasts, history, pricing, sales)}
SPARSE_QUERIES = [
    "category_moving_average",
    "category_forecast_backtest",
    "future_trends_refresh",
    "item_forecast_backtest",
]

CASES = [
    *(("ordinary", name) for name in WITH_SQL),
    *(("awkward", name) for name in WITH_SQL),
    *(
        ("five_days", name)
        for name in WITH_SQL
        if QUERIES[name].__module__ in CALENDAR_MODULES
    ),
    ("five_days", "stream_category_forecast"),
    *(("long_gaps", name) for name in SPARSE_QUERIES),
    *(("empty", name) for name in QUERIES),
]


def _with_outlier_dates(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    outlier_dates = [
        datetime.date(2023, 1, 5),
        datetime.date(2023, 11, 1),
        datetime.date(2024, 6, 1),
    ]
    log = tables["product_changes"]
    log[: len(outlier_dates)] = [
        (*row[:2], date, *row[3:]) for row, date in zip(log, outlier_dates)
    ]
    return tables


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "ordinary": data_dir,
        "awkward": awkward_dir,
        "five_days": write_tables(
            tmp_path_factory.mktemp("five_days"),
            generate_edge_case_tables(seed=3, n_days=5),
        ),
        "long_gaps": write_tables(
            tmp_path_factory.mktemp("gaps"),
            _with_outlier_dates(generate_edge_case_tables(seed=4, n_days=9)),
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, sliced, folders):
    """Yield a future per selected case. Cases run concurrently because each one leaves most cores idle."""

    def run_query(tables: str, name: str):
        return QUERIES[name](
            sliced if tables == "awkward" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_equivalent_sql(results, folders, tables, name):
    result = results[tables, name].result()
    if sql := catalog.get_equivalent_sql(QUERIES[name]):
        assert_same_table(result, run_sql(sql, folders[tables]))
    if tables != "five_days":
        assert (result.num_rows == 0) == (tables == "empty")

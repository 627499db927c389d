"""Tests for streaming queries with duplicate, late-arriving and interrupted deliveries."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfstats.jobs import tracking
from shelfstats.jobs.ingest import read_ledger
from shelfstats.jobs.maintenance import compact_store
from shelfstats.operators import forecast, series
from shelfstats.operators.sales import build_item_facts, summarize_items
from shelfstats.operators.skew import top_k_per_group
from shelfstats.operators.snapshot import inner_join_category
from shelfstats.plans import streams as plans
from shelfstats.sources import files, tables
from shelfstats.sources.folder import read_table
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.store import Store
from shelfstats.streaming import collection, items, sales
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_response_body, day, table, values


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that lands rows, runs a stream from its saved state until caught up, and reopens the store."""
    landing_dir = str(tmp_path / "landing")

    def run_stream(
        store: Store, start, df=None, file_format: str = "parquet", **options
    ) -> Store:
        if df is not None:
            write_delivery(df, landing_dir, file_format)
        start(store.latest(), landing_dir, **options).awaitTermination()
        return store.latest()

    return run_stream


@pytest.fixture
def two_items(spark, tmp_path) -> Store:
    store = tables.create_store(spark, str(tmp_path / "two_items"))
    store.publish(tables.SNAPSHOT, table(spark, "product", "itemid", [(1,), (2,)]))
    return store


def test_redelivered_observations_are_deduplicated(
    spark, store, output, awkward_dir, deliver
):
    observations = read_table(spark, awkward_dir, "observations")
    for predicate in ("seq < 150", "seq < 20", "seq > 100"):
        output = deliver(
            output, partial(items.start_changes, store), observations.filter(predicate)
        )
    assert_matches_sql(
        output.read(items.CHANGES), plans.STREAM_CHANGES_SQL, awkward_dir
    )


def test_late_arriving_older_listing_only_updates_first_seen(spark, output, deliver):
    observations = table(
        spark,
        "observations",
        "seq itemid date price",
        [(5, 1, day(3), None), (9, 1, day(1), 7.0)],
    )
    for predicate in ("seq = 5", "seq = 9"):
        output = deliver(
            output, items.start_latest_listings, observations.filter(predicate)
        )
    assert values(items.read_latest_listings(output), "first_seen last_seen price") == [
        (day(1), day(3), None)
    ]


def test_file_with_old_modification_time_is_still_processed(
    spark, output, tmp_path, deliver
):
    observations = table(spark, "observations", "itemid", [(1,), (2,)])
    deliver(output, items.start_latest_listings, observations.filter("seq = 1"))
    write_delivery(
        observations.filter("seq = 2"), str(tmp_path / "landing"), name="old"
    )
    for path in (tmp_path / "landing" / "old").iterdir():
        os.utime(path, (10**9, 10**9))
    assert values(
        items.read_latest_listings(deliver(output, items.start_latest_listings)),
        "itemid",
    ) == [1, 2]


def test_pages_are_deduplicated_regardless_of_delivery_order(
    spark, output, awkward_dir, deliver
):
    responses = read_table(spark, awkward_dir, "responses")
    for predicate in ("page >= 3", "page <= 50"):
        output = deliver(
            output, collection.start_health, responses.filter(predicate), "json"
        )
    assert_matches_sql(
        collection.read_health(output), plans.STREAM_COLLECTION_HEALTH_SQL, awkward_dir
    )


@pytest.mark.parametrize("committed", [False, True])
def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, two_items, output, deliver, monkeypatch, committed
):
    log = table(
        spark, "product_changes", "itemid itemsoldcntshow", [(1, 3), (1, 100), (2, 4)]
    )
    start = partial(sales.start_daily_sales, two_items)
    deliver(output, start, log.filter("seq = 1"))
    publish_manifest = files.create_text

    def crash(*args):
        if committed:
            publish_manifest(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", crash)
        deliver(output, start, log.filter("seq > 1"))

    assert values(sales.read_daily_sales(deliver(output, start)), "n_items sales") == [
        (2, 7)
    ]


def test_pages_replayed_after_crash_are_not_counted_as_duplicates(
    spark, two_items, deliver, monkeypatch
):
    pages = table(
        spark,
        "responses",
        "body",
        2
        * [
            (make_response_body({"itemId": "1", "itemSoldCntShow": "5", "review": ""}),)
        ],
    )

    def crash(_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(collection, "settle_snapshot", crash)
        deliver(two_items, collection.start_ingest, pages.filter("page = 1"), "json")
    deliver(two_items, collection.start_ingest)
    store = deliver(
        two_items, collection.start_ingest, pages.filter("page = 2"), "json"
    )
    assert values(read_ledger(store), "first_delivery n_repeats reason") == [
        (1, 0, None),
        (2, 0, "late"),
    ]
    assert values(tables.scan_products(store), "itemsoldcntshow", "itemid") == [5, 0]


def test_item_evicted_from_leaderboard_keeps_running_total(
    spark, two_items, output, deliver
):
    rows = [(1, day(1), 5), (2, day(1), 7), (1, day(2), 3)]
    log = table(spark, "product_changes", "itemid date itemsoldcntshow", rows)
    leaderboards = []
    for seq in (1, 2, 3):
        output = deliver(
            output,
            partial(sales.start_best_sellers, two_items),
            log.filter(f"seq = {seq}"),
            k=1,
        )
        leaderboards.append(values(output.read(sales.LEADERBOARD), "itemid sales"))
    assert leaderboards == [[(1, 5)], [(2, 7)], [(1, 8)]]


def _recategorize_products(product, step: int):
    """Simulate manual snapshot edits: step 1 reassigns or nulls categories, and step 2 replaces the largest one."""
    category = F.col("category")
    item_group = F.pmod("itemid", F.lit(5))
    edits = [
        category,
        F.when(item_group == 0, "fresh")
        .when(item_group == 1, None)
        .when(item_group == 2, "lamps")
        .otherwise(category),
    ]
    edits.append(F.when(category == "lamps", "p").otherwise(category))
    return product.withColumn("category", edits[step])


def test_leaderboard_matches_batch_result_when_categories_or_k_change(
    sliced, store, tmp_path, deliver
):
    store = Store(sliced, store.root)
    output = Store(sliced, str(tmp_path / "board"))
    log = tables.scan_changes(store)
    product = tables.scan_products(store)
    last_seq = -(10**6)
    for end_seq, edit_step, k in [
        (3_000, 0, 2),
        (3_030, None, 2),
        (3_060, 1, 2),
        (6_000, 2, 2),
        (6_030, None, 3),
    ]:
        if edit_step is not None:
            store.publish(tables.SNAPSHOT, _recategorize_products(product, edit_step))
        delivery = log.filter(F.col("seq").between(last_seq + 1, end_seq))
        last_seq = end_seq
        output = deliver(
            output, partial(sales.start_best_sellers, store), delivery, k=k
        )
        totals = inner_join_category(
            summarize_items(build_item_facts(log.filter(F.col("seq") <= last_seq))),
            tables.scan_products(store),
        )
        leaderboard = sales.read_board(output)
        expected = top_k_per_group(
            totals, ["category"], [F.desc("sales"), "itemid"], k, "sales_rank"
        )
        assert_same_rows(leaderboard, expected.select(*leaderboard.columns))


def test_forecasts_match_batch_result_after_late_rows_and_category_changes(
    sliced, store, tmp_path, deliver
):
    rows = [(1, 20, 5), (2, 21, 7), (2, 21, 9), (3, 21, 4), (5, 21, 0)]
    rows += [(2, 10, 1), (6, 19, 2)]
    rows += [(1, 30, 8), (1, 30, 6), (7, 28, 3)]
    rows += [(2, 21, 50), (2, 15, 99), (3, 29, 11), (7, 12, 1)]
    rows += [(6, 31, 20)]
    log = table(
        sliced,
        "product_changes",
        "itemid date itemsoldcntshow",
        [(i, day(n), sold) for i, n, sold in rows],
    )
    store = Store(sliced, store.root)
    output = Store(sliced, str(tmp_path / "forecasts"))
    product = table(
        sliced,
        "product",
        "itemid category",
        [(n, "lamps" if n % 3 else "q") for n in range(1, 8)],
    )
    start = partial(sales.start_forecasts, store)
    last_seq = 0
    for end_seq, edit_step in [(5, 0), (7, None), (10, 1), (14, None), (15, 2)]:
        if edit_step is not None:
            store.publish(tables.SNAPSHOT, _recategorize_products(product, edit_step))
        output = deliver(
            output,
            start,
            log.filter(F.col("seq").between(last_seq + 1, end_seq)),
            window=3,
        )
        last_seq = end_seq
        item_series = series.counter_series(log.filter(F.col("seq") <= last_seq))
        category_series = forecast.build_category_series(
            item_series, tables.scan_products(store), ["itemsoldcntshow"]
        )
        assert_same_rows(
            sales.read_forecasts(output),
            forecast.forecast_categories(category_series, 3)[1].drop("measure"),
        )
    with pytest.raises(StreamingQueryException, match="kept for a window of 3 days"):
        deliver(output, start, log, window=4)


def test_inserted_items_include_earlier_sales_without_reading_snapshot(
    spark, two_items, output, deliver, opened
):
    log = table(
        spark,
        "product_changes",
        "itemid itemsoldcntshow",
        [(1, 5), (3, 2), (4, 9), (5, 8), (2, 1)],
    )
    observations = table(
        spark,
        "observations",
        "itemid category",
        [(6, "mugs"), (3, "mugs"), (4, "lamps"), (5, None)],
    )
    start = partial(sales.start_best_sellers, two_items)
    for seq in (1, 2):
        tracking.track_observations(
            two_items, observations.filter(f"seq = {seq}"), insert_new=True
        )
    two_items.publish(
        tables.SNAPSHOT, tables.scan_products(two_items).replace("mugs", "cups")
    )
    deliver(output, start, log.filter("seq < 5"))

    tracking.track_observations(two_items, observations, insert_new=True)
    compact_store(two_items)
    opened.clear()
    leaderboard = sales.read_board(deliver(output, start, log.filter("seq = 5")))
    assert tables.SNAPSHOT not in opened and two_items.n_writes(tables.ADDITIONS) == 2
    assert values(leaderboard, "category itemid", "category sales_rank") == [
        ("cups", 3),
        *(("lamps", n) for n in (4, 1, 2)),
    ]


def test_stream_consumes_changes_forwarded_by_tracking_job(
    spark, two_items, output, tmp_path
):
    landing_dir = str(tmp_path / "forwarded")
    observations = table(
        spark,
        "observations",
        "itemid date itemsoldcntshow",
        [(1, day(1), 5), (1, day(9), 8)],
    )
    for predicate in ("seq = 1", "seq = 1", "seq = 2"):
        tracking.track_observations(two_items, observations.filter(predicate))
        tracking.forward_log(two_items, landing_dir)
        sales.start_daily_sales(two_items, output, landing_dir).awaitTermination()
    assert len(files.list_visible_names(spark, landing_dir)) == 2
    assert values(sales.read_daily_sales(output), "date sales") == [
        (day(1), 5),
        (day(9), 3),
    ]


def test_running_stream_processes_each_delivery(spark, output, tmp_path):
    log = table(
        spark,
        "product_changes",
        "price previous_price",
        [(9.0, 10.0), (9.0, 10.0), (8.0, 20.0)],
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = items.start_price_alerts(output, str(landing_dir), interval="0 seconds")
    try:
        for predicate in ("seq = 1", "seq > 1"):
            write_delivery(log.filter(predicate), str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(output.read(items.PRICE_ALERTS), "seq earlier_low") == [
        (1, 10.0),
        (3, 9.0),
    ]


@pytest.mark.parametrize(
    ("start", "needs_snapshot", "source", "state"),
    [
        (items.start_changes, True, "observations", "item_states"),
        (items.start_latest_listings, False, "observations", "latest_listings"),
        (items.start_price_alerts, False, "product_changes", "item_lows"),
        (sales.start_best_sellers, True, "product_changes", "item_sales"),
        (sales.start_forecasts, True, "product_changes", "recent_counters"),
    ],
)
def test_delivery_reads_and_writes_state_only_for_affected_items(
    spark, output, deliver, opened, start, needs_snapshot, source, state
):
    def make_table(name: str, n_items: int, day_number: int):
        template = table(
            spark, name, "date itemsoldcntshow", [(day(day_number), day_number)]
        )
        exploded = template.withColumn(
            "itemid", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_items)))
        )
        return exploded.withColumn("seq", F.col("itemid") + day_number * 10**6)

    output.publish(tables.SNAPSHOT, make_table("product", 100_000, 0))
    start = partial(start, output) if needs_snapshot else start
    seeded_store = deliver(output, start, make_table(source, 100_000, 1))
    with seeded_store.commit() as commit:
        tables.update_product_states(
            commit, tables.scan_products(seeded_store).withColumn("price", F.lit(1.0))
        )
    opened.clear()
    updated_store = deliver(seeded_store, start, make_table(source, 10, 2))

    assert (
        len({partition["bucket"] for partition in updated_store.partitions(state)})
        == 64
    )
    assert state in opened and tables.SNAPSHOT not in opened
    assert all(
        len({path.rpartition("/")[2] for path in paths}) <= 10
        for paths in opened.values()
    )
    assert set(
        values(updated_store.read_added(state, seeded_store.version), "itemid")
    ) == set(range(1, 11))


def test_processed_days_are_stored_as_bitmaps_without_executor_state(
    spark, two_items, output, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    day_numbers = [-20_000, *range(45, 62)]
    rows = [(1, day(n), 1) for n in day_numbers if n != 50] + [
        (1, day(n), 9) for n in day_numbers
    ]
    log = table(spark, "product_changes", "itemid date itemsoldcntshow", rows)
    for units in (1, 9):
        write_delivery(log.filter(F.col("itemsoldcntshow") == units), landing_dir)
        query = sales.start_daily_sales(two_items, output, landing_dir)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert values(sales.read_daily_sales(output), "date sales") == [
        (day(n), 9 if n == 50 else 1) for n in day_numbers
    ]
    assert (
        output.read(f"{sales.DAILY_SALES}_arrivals").select("block").distinct().count()
        == 3
    )


def test_stream_fails_when_deduplication_state_is_missing(
    spark, two_items, output, deliver
):
    log = table(spark, "product_changes", "itemid", [(1,)])
    with output.commit() as commit:
        commit.mark(f"{sales.DAILY_SALES}_batch", -1)
    with pytest.raises(StreamingQueryException, match="start with a new output"):
        deliver(output, partial(sales.start_daily_sales, two_items), log)

"""Replaying late pages gives the same store as on-time ingestion. All pages, including malformed ones, are synthetic."""

import pytest

from shelfstats.jobs import ingest, late_pages, tracking
from shelfstats.jobs.late_pages import replay_late_pages
from shelfstats.jobs.log_upkeep import get_log_generation, rollback_changes
from shelfstats.operators import listings
from shelfstats.sources import tables
from shelfstats.sources.landing import write_delivery, scan_responses
from shelfstats.sources.store import Store
from tests.compare import assert_same_rows
from tests.rows import make_response_body, table, values


def _make_responses(spark, *pages: tuple):
    """Build responses from (run, page, sold counts by item) tuples. A page without counts gets a malformed body."""

    def make_body(sold_counts: dict) -> str:
        defaults = {"price": "10", "review": ""}
        return make_response_body(
            *(
                defaults | {"itemId": item, "itemSoldCntShow": f"{n} sold"}
                for item, n in sold_counts.items()
            )
        )

    rows = [
        (run, page, make_body(sold_counts) if sold_counts else "{")
        for run, page, sold_counts in pages
    ]
    return table(spark, "responses", "batch_id page body", rows)


def _make_store(spark, path) -> Store:
    store = tables.create_store(spark, str(path))
    with store.commit() as commit:
        tables.replace_products(
            commit, table(spark, "product", "itemid", [(1,), (2,), (2,)])
        )
    return store


@pytest.mark.parametrize(
    ("session", "insert_new"), [("spark", False), ("sliced", True)]
)
def test_replay_matches_on_time_ingest_and_skips_older_files(
    request, tmp_path, monkeypatch, session, insert_new
):
    spark = request.getfixturevalue(session)
    landing = str(tmp_path / "landing")
    scanned_paths = []
    # In run 3, item 2 matches its stored value, so it only counts as a change once the late page is applied.
    # The late page is also the first occurrence of item 9.
    old = [(1, 1, {1: 2, 8: 1})]
    on_time = [(2, 1, {1: 3}), (2, 2, None), (3, 1, {1: 9, 2: 0, 8: 2, 9: 7})]
    late = [(2, 2, {1: 5, 2: 4, 9: 6, "x": 1})]
    unreplayable = [(2, 1, {1: 4}), (2, 3, None)]
    store = _make_store(spark, tmp_path / "store")
    expected = _make_store(spark, tmp_path / "expected")
    for name, delivery in {"a": old, "b": on_time, "c": late + unreplayable}.items():
        write_delivery(_make_responses(spark, *delivery), landing, "json", name)
        ingest.ingest_landing(store, landing, insert_new=insert_new)
    ingest.ingest_responses(
        expected, _make_responses(spark, *old, *on_time, *late), insert_new=insert_new
    )

    def scan_spy(session, paths):
        scanned_paths.extend(paths)
        return scan_responses(session, paths)

    monkeypatch.setattr(late_pages, "scan_responses", scan_spy)
    version = store.version
    assert [replay_late_pages(store), replay_late_pages(store)] == [1, 0]
    assert (store.version, get_log_generation(store)) == (version + 1, 1)
    assert {path.split("/")[-2] for path in scanned_paths} == {"b", "c"}

    log_columns = "batch_id page pos itemid previous_sold itemsoldcntshow"
    assert values(store.read(tables.LOG), log_columns, "seq") == values(
        expected.read(tables.LOG), log_columns, "seq"
    )
    assert_same_rows(*(tables.scan_products(s).drop("seq") for s in (store, expected)))
    assert (
        values(store.read(tracking.RETRACTED_CHANGES), "batch_id")
        == [2, 3, 3][: 2 + insert_new]
    )
    assert values(
        ingest.read_ledger(store).filter("batch_id = 2"),
        "page disposition reason n_changes",
    ) == [
        (1, "ingested", None, 1),
        (2, "ingested", "late", 2),
        (3, "quarantined", "late", 0),
    ]
    quarantined = values(store.read(ingest.QUARANTINE), "page reason")
    assert quarantined == [(1, "late"), (2, "bad_json"), (2, "itemid"), (3, "late")]


def test_replay_commits_nothing_when_exact_result_is_impossible(
    spark, tmp_path, monkeypatch
):
    store = _make_store(spark, tmp_path / "store")
    feed = str(tmp_path / "feed")
    assert replay_late_pages(store) == 0
    on_time = _make_responses(spark, (1, 1, {1: 2}), (2, 1, {1: 8}))
    late = _make_responses(spark, (1, 2, {1: 5}), (2, 2, {2: 1}))
    for delivery in (on_time, late):
        ingest.ingest_responses(store, delivery)
    tracking.forward_log(store, feed)

    def assert_replay_fails(message: str, responses, error=ValueError) -> None:
        version = store.version
        with pytest.raises(error, match=message):
            replay_late_pages(store, responses=responses)
        assert store.latest().version == version

    assert_replay_fails("name the landing folder", None)
    assert_replay_fails(
        "1 ingested pages were not found",
        _make_responses(spark, (1, 1, {1: 2}), (2, 1, {1: 7})),
    )
    with monkeypatch.context() as patch:
        patch.delattr(late_pages.ledger, "release_pages")
        assert_replay_fails("release_pages", on_time, AttributeError)

    assert replay_late_pages(store, first_run=2, responses=on_time) == 1
    assert values(tables.scan_changes(store), "seq itemid itemsoldcntshow") == [
        (1, 1, 2),
        (3, 1, 8),
        (4, 2, 1),
    ]
    tracking.forward_log(store, feed)
    forwarded = spark.read.parquet(f"{feed}/*-{store.version}")
    assert values(forwarded, "seq withdrawn") == [(2, True), (3, False), (4, False)]

    tracking.track_observations(
        store, table(spark, "observations", "itemid itemsoldcntshow", [(1, 20)])
    )
    assert_replay_fails("added 1 log rows and withdrawn 0", on_time.union(late))
    rollback_changes(store, 4)
    assert_replay_fails("added 0 log rows and withdrawn 1", on_time.union(late))


def test_filtering_usable_pages_parses_json_no_more_often_than_classification(
    spark, tmp_path
):
    write_delivery(
        _make_responses(spark, (1, 1, {1: 2}), (1, 2, None)), str(tmp_path), "json"
    )
    pages = scan_responses(spark, str(tmp_path))
    usable = listings.filter_usable_responses(pages)
    classified = listings.with_page_outcome(pages)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (usable, classified)
    ]
    assert 0 < plans[0].count("from_json") <= plans[1].count("from_json")
    assert values(usable, "page") == [1]


def test_replay_parses_late_page_listings_once(spark, tmp_path, monkeypatch):
    store = _make_store(spark, tmp_path / "store")
    landing = str(tmp_path / "landing")
    parsed = []
    for page in (1, 2):
        write_delivery(_make_responses(spark, (1, page, {1: page})), landing, "json")
        ingest.ingest_landing(store, landing)
    read_pages = listings.read_pages

    def read_pages_spy(responses, sold_mode):
        parsed.extend(values(responses, "page"))
        return read_pages(responses, sold_mode)

    monkeypatch.setattr(listings, "read_pages", read_pages_spy)
    assert replay_late_pages(store) == 1
    assert parsed == [1, 2]

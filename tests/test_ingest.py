"""Tests for the jobs that write the change log and snapshot: idempotency, crash recovery and bad input."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from shelfstats.jobs import ingest, maintenance, tracking
from shelfstats.jobs import listings as listing_jobs
from shelfstats.operators import ledger, listings
from shelfstats.operators.listings import LISTING_KEY, ListingParseError, list_runs
from shelfstats.sources import tables
from shelfstats.sources.folder import read_table
from shelfstats.sources.landing import write_delivery
from shelfstats.sources.store import MissingTableError, Store
from tests.rows import make_response_body, day, table, values


def _make_listing(itemid: int, sold: str) -> dict:
    return {
        "itemId": str(itemid),
        "price": "10",
        "itemSoldCntShow": f"{sold} sold",
        "review": "",
    }


def _make_run_responses(spark, *runs: tuple):
    """Build one response page per run from (batch_id, *listings) tuples."""
    return table(
        spark,
        "responses",
        "batch_id page body",
        [(run, 1, make_response_body(*items)) for run, *items in runs],
    )


@pytest.fixture
def one_item(spark, tmp_path) -> Store:
    store = tables.create_store(spark, str(tmp_path / "one_item"))
    with store.commit() as commit:
        tables.replace_products(commit, table(spark, "product", "itemid", [(1,)]))
    return store


def test_crash_before_snapshot_commit_causes_no_data_loss_or_duplicates(
    spark, one_item, monkeypatch
):
    responses = _make_run_responses(
        spark, (1, _make_listing(1, "5")), (2, _make_listing(1, "8"))
    )
    write_snapshot = tables.replace_products

    def write_then_crash(commit, product):
        write_snapshot(commit, product)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "replace_products", write_then_crash)
        ingest.ingest_responses(one_item, responses.filter("batch_id = 1"))

    restarted = Store(spark, one_item.root)
    assert values(tables.scan_changes(restarted), "itemsoldcntshow") == [5]
    assert values(tables.scan_products(restarted), "itemsoldcntshow") == [0]
    ingest.ingest_responses(restarted, responses)
    assert values(
        tables.scan_changes(restarted), "seq previous_sold itemsoldcntshow"
    ) == [(1, 0, 5), (2, 5, 8)]
    assert values(tables.scan_products(restarted), "itemsoldcntshow") == [8]


def test_ingest_without_snapshot_raises_missing_table_error(spark, output):
    with pytest.raises(MissingTableError, match="no table 'product'"):
        ingest.ingest_responses(
            output, _make_run_responses(spark, (1, _make_listing(1, "5")))
        )
    assert output.version == 0


def test_ingest_supports_insert_new_and_scaled_sold_mode(spark, one_item):
    responses = _make_run_responses(
        spark, (1, _make_listing(2, "5K"), _make_listing(2, "6K"))
    )
    ingest.ingest_responses(one_item, responses, sold_mode="scaled", insert_new=True)
    assert values(
        tables.scan_changes(one_item), "itemid previous_sold itemsoldcntshow"
    ) == [(2, 5000, 6000)]
    assert values(tables.scan_products(one_item), "seq itemid itemsoldcntshow") == [
        (1, 1, 0),
        (2, 2, 6000),
    ]


def test_bad_input_is_quarantined_with_payload_without_failing_ingest(
    spark, one_item, tmp_path
):
    landing = str(tmp_path / "landing")
    write_delivery(
        _make_run_responses(
            spark, (1, _make_listing(1, "lots"), _make_listing(1, "5"))
        ),
        landing,
        "json",
    )
    # Simulate a landing file that was truncated mid-line.
    Path(landing, "cut.json").write_text('{"batch_id": 2, "run_da')

    for _ in range(2):
        ingest.ingest_landing(one_item, landing)

    assert values(tables.scan_changes(one_item), "itemsoldcntshow") == [5]
    ((reason, payload),) = values(one_item.read(ingest.QUARANTINE), "reason payload")
    assert (reason, json.loads(payload)["itemsoldcntshow"]) == (
        "itemsoldcntshow",
        "lots sold",
    )
    (line,) = values(one_item.read(ingest.BROKEN_LINES), "payload")
    assert json.loads(line)["body"] == '{"batch_id": 2, "run_da'
    assert values(ingest.read_ledger(one_item), "batch_id disposition n_repeats") == [
        (1, "ingested", 0)
    ]


def test_collecting_run_again_overwrites_only_that_run(spark, output, tmp_path):
    first = _make_run_responses(
        spark,
        (1, _make_listing(1, "1"), _make_listing(9, "?")),
        (2, _make_listing(2, "2")),
        (3, _make_listing(3, "3")),
    )
    for name, responses in (
        ("first", first),
        ("again", _make_run_responses(spark, (1, _make_listing(1, "7")), (3,))),
    ):
        write_delivery(responses, str(tmp_path / name), "json")
        ingest.collect_observations(output, str(tmp_path / name))
    assert values(output.read(ingest.OBSERVATIONS), "batch_id itemsoldcntshow") == [
        (1, 7),
        (2, 2),
    ]
    assert output.read(ingest.QUARANTINE).isEmpty()


def test_out_of_order_run_is_quarantined(spark, one_item):
    sold_counts = []
    for run, sold in ((2, "30"), (1, "20"), (3, "31")):
        ingest.ingest_responses(
            one_item, _make_run_responses(spark, (run, _make_listing(1, sold)))
        )
        sold_counts += values(tables.scan_products(one_item), "itemsoldcntshow")
    assert sold_counts == [30, 30, 31]
    assert values(tables.scan_changes(one_item), "previous_sold itemsoldcntshow") == [
        (0, 30),
        (30, 31),
    ]
    ((run, reason, payload),) = values(
        one_item.read(ingest.QUARANTINE), "batch_id reason payload"
    )
    assert (run, reason, json.loads(payload)["body"]) == (
        1,
        "late",
        make_response_body(_make_listing(1, "20")),
    )


def test_every_landed_page_is_ingested_quarantined_or_counted_as_duplicate(
    spark, one_item, tmp_path
):
    # The truncated body is synthetic.
    first = (1, 1, make_response_body(_make_listing(1, "5")))
    failed = (1, 2, "{cut off")
    late = (1, 3, make_response_body(_make_listing(1, "9")))
    refetched = (1, 2, make_response_body(_make_listing(1, "7")))
    next_run = (2, 1, make_response_body())
    deliveries = [
        [first, first, failed],
        [late, late, first, next_run],
        [],
        [late, refetched, failed],
        [refetched],
    ]
    landing = str(tmp_path / "landing")
    for pages in deliveries:
        write_delivery(
            table(spark, "responses", "batch_id page body", pages), landing, "json"
        )
        ingest.ingest_landing(one_item, landing)

    columns = "batch_id page first_delivery n_repeats disposition reason n_changes"
    entries = values(ingest.read_ledger(one_item), columns)
    assert entries == [
        (1, 1, 1, 2, "ingested", None, 1),
        (1, 2, 1, 3, "quarantined", "bad_json", 0),
        (1, 3, 2, 2, "quarantined", "late", 0),
        (2, 1, 2, 0, "ingested", None, 0),
    ]
    assert sum(1 + entry[3] for entry in entries) == sum(map(len, deliveries))
    quarantined = values(one_item.read(ingest.QUARANTINE), "page reason payload")
    assert [
        (reason, json.loads(payload)["body"]) for _, reason, payload in quarantined
    ] == [
        ("bad_json", failed[2]),
        ("late", refetched[2]),
        ("late", late[2]),
    ]
    for stored in (tables.scan_changes(one_item), tables.scan_products(one_item)):
        assert values(stored, "itemsoldcntshow") == [5]

    ingest.collect_observations(one_item, landing)
    assert (
        values(one_item.read(ingest.QUARANTINE), "page reason payload") == quarantined
    )


def test_only_one_usable_response_per_page_is_ingested_from_delivery(spark, one_item):
    bodies = {sold: make_response_body(_make_listing(1, str(sold))) for sold in (5, 8)}
    pages = [(1, 503, None), *((1, 200, body) for body in 2 * [*bodies.values()])]
    ingest.ingest_responses(
        one_item, table(spark, "responses", "page status body", pages)
    )
    (sold,) = values(tables.scan_changes(one_item), "itemsoldcntshow")
    quarantined = values(one_item.read(ingest.QUARANTINE), "reason payload")
    assert {reason: json.loads(payload)["body"] for reason, payload in quarantined} == {
        "conflict": bodies[5 + 8 - sold],
        "http_error": None,
    }
    assert values(ingest.read_ledger(one_item), "disposition n_repeats n_changes") == [
        ("ingested", 4, 1)
    ]


def test_delivery_that_fails_reconciliation_is_not_committed(
    spark, one_item, monkeypatch
):
    pages = table(
        spark,
        "responses",
        "batch_id body",
        [
            (1, make_response_body()),
            (1, make_response_body()),
            (2, make_response_body(_make_listing(1, "5"))),
        ],
    )
    ingest.ingest_responses(one_item, pages.filter("page = 1"))
    version = one_item.version
    late_pages = ledger.late_pages
    monkeypatch.setattr(ledger, "late_pages", lambda *args: late_pages(*args).limit(0))
    with pytest.raises(
        RuntimeError,
        match="3 responses landed.*'ingested': 1, 'quarantined': 0, 'repeated': 1",
    ):
        ingest.ingest_responses(one_item, pages)
    assert one_item.latest().version == version


@pytest.mark.parametrize("kept", ["batch_id = 1", "false"])
def test_reconciliation_detects_pages_dropped_during_parsing(
    spark, one_item, monkeypatch, kept
):
    version = one_item.version
    read_delivery = listings.read_delivery
    monkeypatch.setattr(
        listings, "read_delivery", lambda *args: read_delivery(*args).filter(kept)
    )
    with pytest.raises(RuntimeError, match="2 responses landed"):
        ingest.log_run_changes(
            one_item,
            _make_run_responses(spark, (1,), (2,)),
            receipt=lambda commit: None,
        )
    assert one_item.latest().version == version


def test_lines_double_counted_by_task_retry_do_not_fail_delivery(
    spark, one_item, monkeypatch
):
    original_counting = ingest._counting
    monkeypatch.setattr(
        ingest, "_counting", lambda df, count: original_counting(df, 2 * count)
    )
    ingest.ingest_responses(one_item, _make_run_responses(spark, (1,)))
    assert values(ingest.read_ledger(one_item), "disposition n_repeats") == [
        ("ingested", 0)
    ]


@pytest.mark.parametrize(("run", "n_scans"), [(2, 1), (1, 2)], ids=["repeated", "late"])
def test_delivery_is_rescanned_only_to_quarantine_late_pages(
    spark, one_item, tmp_path, scans, run, n_scans
):
    ingest.ingest_responses(one_item, _make_run_responses(spark, (2,)))
    (ledger_write,), landing = one_item.writes(ingest.LEDGER), str(tmp_path / "landing")
    write_delivery(_make_run_responses(spark, (run,), (2,)), landing, "json")
    scans.clear()
    ingest.log_run_changes(
        one_item, ingest.scan_responses(spark, landing), receipt=lambda commit: None
    )
    scanned = scans["write"] + scans["fetch"]
    assert sum(ledger_write in path for path in scanned) == n_scans
    assert sum(landing in path for path in scanned) == n_scans


def test_late_page_counts_reconcile_with_nulls_duplicates_and_corrupt_lines(
    spark, one_item, tmp_path
):
    ingest.ingest_responses(one_item, _make_run_responses(spark, (2,)))
    # The incomplete pages and the truncated line are synthetic.
    pages = [
        {"batch_id": 1, "body": "no page"},
        {"batch_id": 1, "term_pos": 1, "page": 1},
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("1.json", "2.json"):
        (landing / name).write_text(
            "\n".join([*map(json.dumps, 2 * pages), "{cut off"])
        )
        ingest.ingest_landing(one_item, str(landing))
    entries = values(
        ingest.read_ledger(one_item).filter("batch_id = 1"), "page n_repeats reason"
    )
    assert entries == [(None, 3, "late"), (1, 3, "late")]
    quarantined = values(one_item.read(ingest.QUARANTINE), "page payload")
    assert [(page, json.loads(payload)["body"]) for page, payload in quarantined] == [
        (None, "no page"),
        (1, None),
    ]


def test_ledger_scan_is_pruned_to_incoming_runs(spark, one_item, opened):
    ingest.ingest_responses(one_item, _make_run_responses(spark, (1,), (2,), (3,)))
    opened.clear()
    ingest.ingest_responses(one_item, _make_run_responses(spark, (2,), (4,)))
    assert {path.rpartition("=")[2] for path in opened[ingest.LEDGER]} == {"2", "4"}


@pytest.mark.parametrize("job", [ingest.ingest_landing, ingest.collect_observations])
def test_rerun_reads_only_new_deliveries(spark, one_item, tmp_path, monkeypatch, job):
    landing = str(tmp_path / "landing")
    opened = []
    original_scan = ingest.scan_responses

    def scan_spy(session, paths):
        responses = original_scan(session, paths)
        opened.append(
            {unquote(Path(path).parent.name) for path in responses.inputFiles()}
        )
        return responses

    monkeypatch.setattr(ingest, "scan_responses", scan_spy)
    for run in (1, 2):
        write_delivery(
            _make_run_responses(spark, (run, _make_listing(1, str(run)))),
            landing,
            "json",
            name=f"run [{run}]",
        )
        job(one_item, landing)
    version = one_item.version
    job(one_item, landing)
    assert opened == [{"run [1]"}, {"run [2]"}]
    assert one_item.version == version


def test_refetched_page_overwrites_only_that_page(spark, output, tmp_path):
    landing = str(tmp_path / "landing")
    for pages in (
        [(1, make_response_body(_make_listing(1, "1"))), (2, "{cut off")],
        [(2, make_response_body(_make_listing(2, "2")))],
    ):
        write_delivery(table(spark, "responses", "page body", pages), landing, "json")
        ingest.collect_observations(output, landing)
    assert values(output.read(ingest.OBSERVATIONS), "page itemid") == [(1, 1), (2, 2)]
    assert output.read(ingest.QUARANTINE).isEmpty()


def test_collected_files_are_rescanned_only_to_locate_redelivered_run(
    spark, output, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    scan_calls = []
    original_scan = ingest.scan_responses
    monkeypatch.setattr(
        ingest,
        "scan_responses",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    body = make_response_body({"itemId": "1", "review": ""})
    pages = table(
        spark,
        "responses",
        "batch_id page body",
        [(1, 1, body), (2, 1, body), (1, 2, body)],
    )
    for run in (1, 2):
        write_delivery(
            pages.filter(f"batch_id = {run} AND page = 1"),
            str(landing),
            "json",
            f"run-{run}",
        )
    ingest.collect_observations(output, str(landing))
    assert sum(scan_calls) == 1

    # Of the files collected earlier, only those of run 2 remain, so run 1 is rebuilt from scratch.
    (landing / "run-1").rename(tmp_path / "archived")
    write_delivery(pages.filter("page = 2"), str(landing), "json", "run-3")
    ingest.collect_observations(output, str(landing))
    assert sum(scan_calls) == 3 and values(
        output.read(ingest.OBSERVATIONS), "batch_id page"
    ) == [(1, 2), (2, 1)]


def test_new_items_do_not_reuse_existing_seq(spark, one_item):
    tracking.track_observations(
        one_item, table(spark, "observations", "itemid", [(8,), (7,)]), insert_new=True
    )
    assert values(tables.scan_products(one_item), "seq itemid") == [
        (1, 1),
        (2, 8),
        (3, 7),
    ]
    assert values(one_item.read(tracking.ADMITTED_ITEMS), "listing_seq itemid") == [
        (1, 8),
        (2, 7),
    ]


def test_merge_raw_listings_is_idempotent(spark, one_item):
    raw = table(
        spark,
        "raw_listings",
        "itemid itemsoldcntshow",
        [("1", "3"), ("x", "1"), ("2", "4"), ("2", "6")],
    )
    tracking.merge_raw_listings(one_item, raw)
    version = one_item.version
    tracking.merge_raw_listings(one_item, raw)

    assert one_item.version == version
    assert values(tables.scan_changes(one_item), "seq itemid previous_sold") == [
        (1, 1, 0),
        (2, 2, 4),
    ]
    assert values(tables.scan_products(one_item), "itemid price itemsoldcntshow") == [
        (1, None, 3),
        (2, None, 6),
    ]
    assert values(one_item.read(tracking.REJECTED_LISTINGS), "seq reason") == [
        (2, "itemid")
    ]


def test_strict_validation_raises_and_writes_nothing(spark, output):
    raw = table(spark, "raw_listings", "discount", [("5% Off",), ("5% off",)])
    with pytest.raises(ListingParseError, match="Row 2: cannot read discount"):
        listing_jobs.load_valid_deliveries(output, raw, fail_on_bad=True)
    assert not Path(output.root).exists()


def test_accepted_delivery_is_retracted_when_reload_fails_validation(spark, output):
    raw = table(
        spark,
        "raw_listings",
        "date price",
        [(day(1), "1"), (day(2), "1"), (day(2), "")],
    )
    listing_jobs.load_valid_deliveries(output, raw.filter("seq < 3"))
    listing_jobs.load_valid_deliveries(output, raw.filter("seq > 1"))
    assert values(output.read(listing_jobs.ACCEPTED_LISTINGS), "seq") == [1]
    assert values(
        output.read(listing_jobs.DELIVERY_VALIDATION_RESULTS), "accepted", "date"
    ) == [True, False]


def test_archiving_source_is_idempotent(spark, output):
    observations = table(spark, "observations", "itemid", [(1,), (1,)])
    listing_jobs.archive_listings(
        output,
        _make_run_responses(spark, (1, _make_listing(1, "1"))),
        observations=observations,
    )
    listing_jobs.archive_listings(output, observations=observations)
    assert values(output.read(listing_jobs.ARCHIVE), "source") == [
        "observations",
        "observations",
        "responses",
    ]


@pytest.mark.parametrize("loads", [(1, 2, 1), (2, 1, 2)])
def test_same_day_runs_are_archived_independently(spark, output, loads):
    for run in loads:
        listing_jobs.archive_listings(
            output,
            _make_run_responses(
                spark, (run, _make_listing(run, "1"), *2 * [_make_listing(9, "1")])
            ),
        )
    assert values(output.read(listing_jobs.ARCHIVE), "itemid") == [1, 2, 9, 9, 9, 9]


@pytest.mark.parametrize("loads", ["aba", "bab"])
def test_same_day_search_terms_are_validated_and_loaded_independently(
    spark, output, loads
):
    raw = table(spark, "raw_listings", "category", [("a",), ("b",), ("b",)])
    for term in loads:
        listing_jobs.load_valid_deliveries(
            output, raw.filter(F.col("category") == term)
        )
    assert values(output.read(listing_jobs.ACCEPTED_LISTINGS), "seq category") == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
    ]
    assert values(
        output.read(listing_jobs.DELIVERY_VALIDATION_RESULTS), "category n_listings"
    ) == [("a", 1), ("b", 2)]


def test_legacy_import_assigns_seq_by_sort_columns_with_many_duplicates(
    sliced, tmp_path
):
    rows = [(day(2), 5.0)] * 60 + [
        (day(1), None),
        (day(2), None),
        (day(2), -1.0),
        (day(1), 7.0),
    ]
    legacy = table(sliced, "product_changes", "date price", rows).drop("seq")
    store = Store(sliced, str(tmp_path))
    maintenance.import_legacy_log(store, legacy, order_by=["price"])
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    assert values(tables.scan_changes(store), "seq date price") == [
        (seq, *row) for seq, row in enumerate(sorted_rows, 1)
    ]
    with pytest.raises(ValueError, match="already has rows in product_changes"):
        maintenance.import_legacy_log(store, legacy, order_by=["price"])


def test_legacy_import_rejects_invalid_schema(spark, output):
    legacy = (
        table(spark, "product_changes", "itemid", [(1,)])
        .drop("date")
        .withColumn("price", F.lit("1"))
    )
    with pytest.raises(
        ValueError,
        match="date should be date but is missing; price should be double .* no column at",
    ):
        maintenance.import_legacy_log(output, legacy, order_by=["at"])

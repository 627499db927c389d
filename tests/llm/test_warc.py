import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfstats.llm.__main__ import main
from shelfstats.llm.capture_index import build_capture_index, merge_runs, url_key
from shelfstats.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.rows import values

# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
PAGES = [
    (1, "<p>é😀</p>", "https://a.example/"),
    (9, "<p>é😀</p>", "https://b.example/é x\r\nWARC-Type: revisit"),
    (4, "<p>é😀</p>", None),
    (2, None, "https://a.example/empty"),
    (3, "", "https://a.example/empty"),
    (5, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", "https://a.example/"),
    (6, random.Random(13).randbytes(600_000).hex(), "https://a.example/long"),
    *[(7, "twice", "https://c.example/")] * 2,
    (None, "twice", "https://d.example/"),
]


def _make_pages_df(spark, rows):
    return make_documents_df(spark, rows, "url").toDF("page_id", "html", "url")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("crawl") / "an archive")
    pages_df = with_conflicting_columns(_make_pages_df(spark, PAGES)).withColumn(
        "fetched", F.timestamp_seconds(F.col("page_id") * 86_400)
    )
    assert write_archives(
        pages_df.repartition(3), archive_dir, captured_at="fetched"
    ) == len(PAGES)
    return archive_dir


def test_pages_round_trip_with_deduplicated_payloads(spark, archive):
    records = resolve_revisits(read_archives(spark, archive)).collect()
    revisit_targets = {1: 9, 4: 9, 2: 3, None: 7}
    expected = Counter()
    for page_id, html, _ in PAGES:
        payload = (html or "").encode()
        refers_to = revisit_targets.get(page_id)
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, refers_to, *type_and_payload] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert Counter(tuple(row[name] for name in columns) for row in records) == expected
    metadata_by_page = {row.page_id: (row.url, row.date) for row in records}
    assert metadata_by_page[9] == (
        "https://b.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        "1970-01-10T00:00:00Z",
    )
    assert metadata_by_page[4][0] == "about:invalid"


def test_each_record_can_be_fetched_by_its_offset(spark, archive):
    for row in read_archives(spark, archive, with_payloads=False).collect():
        record = gzip.decompress(
            Path(row.file.removeprefix("file:")).read_bytes()[row.offset :][
                : row.length
            ]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        lines = header.decode().split("\r\n")
        assert (
            f"WARC-Record-ID: {row.record_id}" in lines
            and f"Content-Length: {len(block) - 4}" in lines
        )


def test_write_respects_min_revisit_bytes_and_refuses_to_overwrite(
    spark, tmp_path, archive
):
    write_archives(
        _make_pages_df(spark, PAGES), str(tmp_path / "new"), min_revisit_bytes=6
    )
    assert values(
        read_archives(spark, str(tmp_path / "new")).filter("record_type = 'revisit'"),
        "page_id",
    ) == [1, 4]
    with pytest.raises(FileExistsError):
        write_archives(_make_pages_df(spark, PAGES), archive)


def test_truncated_file_raises_error(spark, tmp_path, archive):
    (tmp_path / "cut.warc.gz").write_bytes(
        next(Path(archive).glob("*.warc.gz")).read_bytes()[:-9]
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive_and_index(spark, tmp_path):
    assert write_archives(_make_pages_df(spark, []), str(tmp_path / "empty")) == 0
    assert (
        build_capture_index(
            read_archives(spark, str(tmp_path / "empty"), with_payloads=False)
        ).count()
        == 0
    )


def test_cli_archives_and_indexes_pages(spark, tmp_path):
    _make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    main(
        [
            "archive",
            "--data",
            str(tmp_path),
            "--folder",
            str(tmp_path / "warc"),
            "--write",
            str(tmp_path / "index"),
        ]
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert values(index_df, "position") == list(range(len(PAGES))) and any(
        (tmp_path / "warc").glob("*.warc.gz")
    )


def test_url_key_canonicalizes_equivalent_urls(spark):
    cases = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@example.org/a?x=1&y=2": "org,example)/a?x=1&y=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    keys_df = make_documents_df(spark, enumerate(cases)).withColumn(
        "key", url_key(F.col("text"))
    )
    assert values(keys_df, "key", "doc_id") == list(cases.values())


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=1)), max_size=9))
def test_loser_tree_merge_matches_stable_sort(key_lists):
    runs = [
        [(key, f"run {run_id}") for key in sorted(keys)]
        for run_id, keys in enumerate(key_lists)
    ]
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        sum(runs, []), key=lambda entry: entry[0]
    )


def test_capture_index_is_globally_sorted_when_skewed_url_spans_ranges(spark):
    rng = random.Random(14)
    hosts = [
        rng.choice(["hot", "hot", f"h{rng.randrange(99)}", f"z{rng.randrange(9)}"])
        for _ in range(900)
    ]
    rows = [
        (offset, f"http://{host}.example/", f"2024-01-{rng.randint(10, 19)}", "f")
        for offset, host in enumerate(hosts)
    ]
    rows += [rows[0]] * 150 + [(None, None, None, None)]
    records_df = with_conflicting_columns(
        make_documents_df(spark, rows, "date", "file").toDF(
            "offset", "url", "date", "file"
        )
    ).repartition(4)
    index_rows = build_capture_index(records_df, run_rows=70, block_rows=3).collect()

    sorted_rows = [
        rows[-1],
        *sorted(rows[:-1], key=lambda row: (row[1], row[2], row[0])),
    ]
    assert [
        (row.position, row.offset, row.url, row.date, row["a.b"]) for row in index_rows
    ] == [(position, *row[:3], "mine") for position, row in enumerate(sorted_rows)]
    urls = [row[1] for row in sorted_rows]
    assert [row.capture_number for row in index_rows] == [
        position - urls.index(url) for position, url in enumerate(urls)
    ]

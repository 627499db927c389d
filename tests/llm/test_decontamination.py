"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstats.llm import queries, wu_manber
from shelfstats.llm.decontamination import _Matcher, find_contamination, remove_spans
from shelfstats.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    measure_peak_memory,
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(word.encode().lower() for word in _WORD_PATTERN.findall(text or ""))


def _build_ngram_index(items: list[tuple], window: int) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    return ngram_index


def _brute_force_overlap(text: str | None, ngram_index: dict[tuple, set]) -> tuple:
    words = _tokenize(text)
    word_matches = list(_WORD_PATTERN.finditer(text or ""))
    hits = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                hits.update(range(start, start + length))
                matched_ids.update(item_ids)
    runs = zip(
        sorted(pos for pos in hits if pos - 1 not in hits),
        sorted(pos for pos in hits if pos + 1 not in hits),
    )
    spans = [
        (first, last + 1, word_matches[first].start(), word_matches[last].end())
        for first, last in runs
    ]
    return (
        len(words),
        len(hits),
        spans,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def _make_benchmark_df(spark, items: list[tuple]):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def _assert_matches_brute_force(
    spark, rows: list[tuple], items: list[tuple], window: int = 10, **options
) -> list:
    actual = find_contamination(
        make_documents_df(spark, rows),
        _make_benchmark_df(spark, items),
        window,
        **options,
    ).collect()
    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.text)) for row in actual
    )
    ngram_index = _build_ngram_index(items, window)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            list(map(tuple, row.spans)),
            row.item_ids,
        ) == _brute_force_overlap(row.text, ngram_index)
    return actual


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_search_finds_all_matches_without_false_positives(
    length, hashes_collide, monkeypatch
):
    if hashes_collide:
        monkeypatch.setattr(wu_manber, "_FIBONACCI", np.uint64(2**63))
    rng = np.random.default_rng(length)
    symbols = rng.integers(-1, 4, 3_000).astype(np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(
        np.vstack([windows[[0, 127, 128, -1]], rng.integers(0, 5, (3, length))]), axis=0
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*PatternSet.of(patterns).search(symbols))) == list(
        map(tuple, expected)
    )


def test_shift_table_skips_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    hash_counts = []
    original_hashes = wu_manber._hashes
    patterns = PatternSet.of(
        np.lib.stride_tricks.sliding_window_view(rng.integers(0, 500, 2_000), 10).copy()
    )
    monkeypatch.setattr(
        wu_manber,
        "_hashes",
        lambda *args: hash_counts.append(len(args[1])) or original_hashes(*args),
    )
    assert len(patterns.stops(rng.integers(0, 500, 100_000))) < 1_500
    assert sum(hash_counts) < 15_000


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 400], ids=["one shard", "several shards"]
)
def test_injected_and_random_overlaps_match_brute_force(sliced, shard_bytes):
    rng = random.Random(1)
    items = [
        (item_id, generate_prose(rng, rng.choice([2, 3, 5, 12, 30]), "é b"))
        for item_id in range(5, 20)
    ]
    items += [
        (5, items[3][1]),
        (100, items[3][1]),
        (None, "only this one"),
        (7, None),
        (8, "?!"),
    ]
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(60), "é b")) for doc_id in range(40)
    ]
    rows += [
        (50, f"😀 {items[3][1].replace('b', 'B').replace(' ', '_-')} z"),
        (51, "Only, THIS one."),
    ]
    rows += [(doc_id, rows[40][1]) for doc_id in range(60, 120)]
    actual = {
        row.doc_id: row
        for row in _assert_matches_brute_force(
            sliced, rows, items, 4, shard_bytes=shard_bytes
        )
    }
    assert {"100", "5", "8"} <= set(actual[50].item_ids)
    assert (actual[51].n_hit, actual[51].item_ids) == (3, [])


def test_match_requires_full_ngram_in_one_document(spark):
    words = "one two three four five six seven eight nine ten eleven".split()
    texts = [
        words[:5],
        words[5:],
        words[:9],
        words[1:],
        words[1:],
        ["xone", *words[1:10]],
        ["ÉA"],
        ["éA"],
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    actual = _assert_matches_brute_force(spark, rows, [(1, " ".join(words)), (2, "éa")])
    assert [row.n_hit for row in sorted(actual)] == [0, 0, 0, 10, 10, 0, 0, 1]


def _make_matcher(texts: list[str], window: int, block_bytes: int) -> _Matcher:
    return _Matcher.of(
        pa.table({"item_id": list(map(str, range(len(texts)))), "text": texts}),
        window,
        block_bytes,
    )


_PHRASES = st.lists(
    st.sampled_from(["a ", "a ", "B,", "é😀 ", "a", " -- "]), max_size=40
).map("".join)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(_PHRASES, min_size=1, max_size=4),
    _PHRASES,
    st.integers(1, 6),
    st.integers(1, 25),
)
def test_matches_brute_force_for_any_block_size(items, filler, window, block_bytes):
    text = f"{filler} {items[0]} z {filler}"
    (row,) = (
        _make_matcher(items, window, block_bytes).findings(pa.array([text])).to_pylist()
    )
    n_words, _, spans, item_ids = _brute_force_overlap(
        text, _build_ngram_index(list(enumerate(items)), window)
    )
    assert (row["n_words"], row["item_ids"]) == (n_words, item_ids)
    assert [tuple(span.values()) for span in row["spans"]] == spans


def test_peak_memory_is_bounded_by_block_size():
    passage = generate_prose(random.Random(2), 5_000)
    text = pa.array([f"{passage} é " * 250])
    (blockwise, peak_bytes), (single_block, _) = (
        measure_peak_memory(
            lambda: _make_matcher([passage[:200]], 10, size).findings(text)
        )
        for size in (2**16, 2**30)
    )
    assert blockwise == single_block and len(single_block[0]["spans"]) == 250
    assert peak_bytes < 40 * 2**16 < text.nbytes / 2


@pytest.mark.parametrize("block_bytes", [2**20, 5_000], ids=["whole texts", "blocks"])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, block_bytes):
    rows = [*edge_case_rows(), (20, "la " * 50_000)]
    _assert_matches_brute_force(
        spark, rows, [*edge_case_rows(300), (30, "la " * 40)], block_bytes=block_bytes
    )
    assert not any(
        row.n_hit
        for row in _assert_matches_brute_force(spark, rows, [], block_bytes=block_bytes)
    )
    assert _assert_matches_brute_force(spark, [], edge_case_rows(30)) == []


@pytest.mark.parametrize("shard_bytes", [2**20, 4])
def test_preserves_other_columns_and_removes_matched_spans(spark, shard_bytes):
    rows = [
        (1, "Né: a b, keep c d!", "old", "mine"),
        (2, "clean", "old", "mine"),
        (3, None, "old", "mine"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, "N_Hit", "digest")
    )
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(_make_benchmark_df(spark, [(1, "A B."), (2, "c d")])),
        10,
        shard_bytes,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "digest",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
    ]
    cleaned_df = result_df.select(
        "doc_id", "digest", "payload", remove_spans(F.col("text"), F.col("spans"))
    )
    expected = ["Né: , keep !", "clean", None]
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (doc_id, "mine", "mine", text) for doc_id, text in enumerate(expected, 1)
    ]


def test_queries_match_brute_force_on_corpus(spark, data_dir):
    docs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    ngram_index = _build_ngram_index(
        [(item["item_id"], item["text"]) for item in items], 10
    )
    actual = {
        row.doc_id: row for row in queries.benchmark_overlap(spark, data_dir).collect()
    }
    assert len(actual) == len(docs) and 0 < sum(
        row.contaminated for row in actual.values()
    ) < len(docs)
    for doc in docs:
        n_words, n_hit, _, item_ids = _brute_force_overlap(doc["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    texts = {
        row.doc_id: row.text
        for row in queries.decontaminated_texts(spark, data_dir).collect()
    }
    assert all(
        (texts[doc["doc_id"]] != doc["text"]) == actual[doc["doc_id"]].contaminated
        for doc in docs
    )

"""Test that fill-in-the-middle (FIM) output matches a reference implementation and round-trips losslessly."""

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

from shelfstats.llm import queries
from shelfstats.llm.fill_in_middle import (
    Sentinels,
    _find_split_points,
    fill_in_middle,
    restore_text,
)
from shelfstats.llm.skip_list import SkipList
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    measure_peak_memory,
)

_UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _reference_fim(
    doc_id: int | None, text: str | None, fim_percent: int = 50, spm_percent: int = 80
) -> tuple:
    text = text or ""
    digest = _sha256(f"42:{'' if doc_id is None else doc_id}")
    units = _UNIT_PATTERN.findall(text)
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.lists(st.integers(1, 10**6), max_size=300), st.integers(0, 99))
def test_skip_list_lookup_matches_prefix_sums_for_any_seed(widths, seed):
    offsets = SkipList.of(np.array(widths, int), seed).points_before(
        np.arange(len(widths) + 1)
    )
    assert offsets.tolist() == [sum(widths[:rank]) for rank in range(len(widths) + 1)]


def test_skip_list_levels_get_sparser_and_each_spans_full_text():
    levels = SkipList.of(np.full(100_000, 3)).lanes
    assert 6 <= len(levels) <= 16 and 23_000 < len(levels[1].units) < 27_000
    assert {(level.units[:-1].sum(), level.points.sum()) for level in levels} == {
        (100_000, 300_000)
    }


@settings(deadline=None)
@given(st.text("aé😀 \t\v\x1c", max_size=40), st.integers(1, 12))
def test_split_points_are_correct_for_any_rank_and_block_size(text, block_bytes):
    units = _UNIT_PATTERN.findall(text)
    ranks = np.arange(len(units) + 1)
    actual = _find_split_points(
        pa.array([text] * len(ranks)), np.stack([ranks, ranks // 2]), block_bytes
    ).to_pylist()
    expected = [
        (len(units), units[: rank // 2], units[rank // 2 : rank]) for rank in ranks
    ]
    assert [tuple(split.values()) for split in actual] == [
        (n, *(len("".join(part)) for part in parts)) for n, *parts in expected
    ]


def test_peak_memory_is_bounded_by_block_size():
    text = pa.array([f"{generate_prose(random.Random(2), 5_000)} é " * 250])
    draws = np.array([[1_000_003], [70_001]])
    blockwise, peak_bytes = measure_peak_memory(
        lambda: _find_split_points(text, draws, 2**16)
    )
    assert blockwise == _find_split_points(text, draws, 2**30)
    assert peak_bytes < 20 * 2**16 < text.nbytes / 4


@pytest.mark.parametrize(
    ("rates", "block_bytes"),
    [((50, 80), 2**20), ((100, 50), 2**20), ((0, 80), 2**20), ((100, 50), 1_000)],
)
def test_edge_case_and_random_texts_match_reference_and_round_trip(
    spark, rates, block_bytes
):
    rng = random.Random(0)
    fragments = [*"ab é😀\0  \x1c\t\n\v\f\r<>", "<P", "S>", "  ", "<M"]
    rows = [
        (i * 7**20 // 99, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for i in range(-300, 300)
    ]
    rows += [
        *edge_case_rows(250_000),
        *(
            (i, f"holds {sentinel} itself")
            for sentinel in Sentinels()
            for i in range(4)
        ),
    ]
    examples_df = fill_in_middle(
        make_documents_df(spark, rows), *rates, block_bytes=block_bytes
    )
    actual = examples_df.select(
        "*", restore_text(F.col("output"), F.col("form"))
    ).collect()
    assert sorted(repr(row[:2]) for row in actual) == sorted(map(repr, rows))
    for row in actual:
        assert row[2:] == (
            *_reference_fim(row.doc_id, row.text, *rates),
            row.text or "",
        )
    assert {row.form for row in actual} == (
        {"plain", "psm", "spm"} if rates[0] else {"plain"}
    )


def test_round_trips_custom_sentinels_and_seeds_and_rejects_ambiguous_sentinels(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "a <P> b c d e f") for doc_id in range(20)]
    )
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    restored = restore_text(F.col("output"), F.col("form"), sentinels).alias("restored")
    seed1_rows, seed2_rows = (
        fill_in_middle(docs_df, 100, 50, seed, sentinels)
        .select("*", restored)
        .collect()
        for seed in (1, 2)
    )
    assert seed1_rows != seed2_rows and all(
        row.form != "plain" and row.restored == row.text
        for row in seed1_rows + seed2_rows
    )
    for ambiguous in (Sentinels("|p|"), Sentinels("<S>"), Sentinels("")):
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(docs_df, sentinels=ambiguous)


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, None, "old", "mine")], "Form", "cuts")
    )
    (row,) = fill_in_middle(docs_df).collect()
    added_columns = {
        "n": 0,
        "form": "plain",
        "prefix_chars": None,
        "middle_chars": None,
        "output": "",
    }
    assert row.asDict() == {
        "doc_id": 1,
        "text": None,
        **dict.fromkeys(["cuts", *CONFLICTING_COLUMNS], "mine"),
        **added_columns,
    }
    assert fill_in_middle(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_corpus(spark, data_dir):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        *split_fields, output = _reference_fim(doc["doc_id"], doc["text"])
        expected.append(
            (doc["doc_id"], *split_fields, _sha256(output), _sha256(doc["text"] or ""))
        )
    assert sorted(
        map(tuple, queries.infilling_audit(spark, data_dir).collect())
    ) == sorted(expected)

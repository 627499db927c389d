import itertools
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstats.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from shelfstats.llm.tokens import Encoder, tokenize_documents
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def _tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(_tokenizer_path(request.param))
    reference_tokenizer.encode_special_tokens = True
    return (
        Encoder(Path(_tokenizer_path(request.param)).read_text()),
        reference_tokenizer,
    )


FRAGMENTS = [
    *" \n\t\r.,'sa1é中😀\xa0\x85 　\x1c\0",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    ids, bounds = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(bounds)
    ] == expected


def _min_bin_count(lengths: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    options = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + first <= capacity
    }
    return min(
        _min_bin_count(rest, capacity, option)
        for option in [*options, (*bin_loads, first)]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(0, size), max_size=7)
        )
    )
)
def test_lower_bound_is_valid_and_best_fit_picks_fullest_bin(case):
    capacity, lengths = case
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths, int), capacity)
        <= _min_bin_count(lengths, capacity)
    )
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                (load for load in bin_loads.values() if load + length <= capacity),
                default=0,
            )
        )
        bin_loads[bin_id] = offset + length


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([35] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([60] * 6 + [45] * 6), 100) == 9


def _assert_contiguous_packing(rows: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(11)
    reference_tokenizer = Tokenizer.from_file(_tokenizer_path())
    rows = edge_case_rows(3_000) + [
        (10 + i, generate_prose(rng, rng.randint(1, 40))) for i in range(200)
    ]
    rows += [(1_000 + size, " a" * size) for size in (62, 63, 64, 127)]
    packed_df = pack_pieces(
        tokenize_documents(
            with_conflicting_columns(make_documents_df(spark, rows)), max_length=64
        ),
        64,
    )
    pieces = packed_df.collect()
    _assert_contiguous_packing(pieces, 64)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(itertools.pairwise(boundaries))
        )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
            for row in pieces
        )
        == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in pieces
    )


def test_exchanges_reduce_sequence_count_and_partition_stats_are_correct(spark):
    rng = random.Random(12)
    lengths = [rng.randint(15, 60) for _ in range(3_000)] + [None]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"length": lengths}))
    )
    sequence_counts = []
    for max_exchanges in (0, 2):
        rows = pack_pieces(
            pieces_df, 100, partition_rows=150, max_exchanges=max_exchanges
        ).collect()
        _assert_contiguous_packing(rows, 100)
        assert len(rows) == 3_001 and rows[0].row == "mine"
        partitions = defaultdict(list)
        for row in rows:
            partitions[
                row.partition, row.partition_sequences, row.partition_bound
            ].append(row)
        for (_, n_sequences, lower_bound), partition_rows in partitions.items():
            assert n_sequences == len({row.sequence_id for row in partition_rows})
            assert (
                n_sequences
                >= lower_bound
                == bin_count_lower_bound(
                    np.array([row.length or 0 for row in partition_rows]), 100
                )
            )
        sequence_counts.append(len({row.sequence_id for row in rows}))
    assert sequence_counts[1] < sequence_counts[0]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(tokenize_documents(make_documents_df(spark, []))).count() == 0
    with pytest.raises(Exception, match="fits no sequence"):
        pack_pieces(spark.range(1).selectExpr("id + 11 AS length"), 10)

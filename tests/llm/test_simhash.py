import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash

from shelfstats.llm.simhash import Ring, drop_near_duplicates, find_simhash_groups
from tests.llm.corpus import (
    make_documents_df,
    brute_force_components,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


@cache
def _reference_simhash(text: str | None, size: int) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _make_corpus() -> list[tuple]:
    """Build chains of texts that each differ from the previous text by one word, plus edge-case rows."""
    rng = random.Random(9)
    texts = ["Two WORDS", "two\x0b\twords ", "two\xa0words", "ÉA", "Éa", "éa"]
    for _ in range(4):
        words = generate_prose(rng, 300).split()
        for _ in range(40):
            words[rng.randrange(len(words))] = generate_prose(rng, 1)
            texts.append(" ".join(words))
    return [
        *zip(rng.sample(range(10, 10**12), len(texts)), texts),
        *edge_case_rows(5_000),
    ]


def _expected_rows(rows: list[tuple], size: int, distance: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [_reference_simhash(text, size) for _, text in rows]
    components = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    )
    return [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in zip(ids, fingerprints, components)
    ]


@pytest.mark.parametrize(("size", "distance", "block_rows"), [(3, 2, 1_024), (5, 4, 3)])
def test_groups_match_brute_force(spark, size, distance, block_rows):
    actual = find_simhash_groups(
        with_conflicting_columns(make_documents_df(spark, _make_corpus())),
        size,
        distance,
        block_rows,
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        _expected_rows(_make_corpus(), size, distance)
    )
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 20
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_ring_filter_keeps_exactly_the_pairs_within_hamming_distance(distance):
    rng = random.Random(distance)
    ring = Ring.for_distance(distance)
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, distance + 2)) for _ in range(3_000)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    matched = set()
    for start, mask in enumerate(ring.key_masks):
        candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
        matched.update(
            candidates[
                ring.survivors(differences[candidates], np.full(len(candidates), start))
            ]
        )
    assert matched == {
        index for index, bits in enumerate(flipped_bits) if len(bits) <= distance
    }


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(make_documents_df(spark, _make_corpus()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[2] for row in _expected_rows(_make_corpus(), 3, 2)}
    )


def test_deduplication_shuffles_texts_once(spark, data_dir, capsys):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(
        no_broadcast_session.read.parquet(f"{data_dir}/documents.parquet")
    ).explain()
    shuffle_key_ids = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?identity#(\d+)", capsys.readouterr().out
    )
    assert len(shuffle_key_ids) == len(set(shuffle_key_ids)) == 2


def test_empty_input_has_no_groups(spark):
    assert find_simhash_groups(make_documents_df(spark, [])).count() == 0

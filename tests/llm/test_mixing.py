import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfstats.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values


def _make_corpus() -> list[tuple]:
    rng = random.Random(10)
    sources = ["B"] * 2 + ["a"] * 150 + ["b"] * 40 + ["é"] * 15 + [None] * 30
    rows = [
        (10 + i, generate_prose(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    return [*rows, *((*row, "b") for row in edge_case_rows(300)), (9, "", "wordless")]


def _reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the word budget by weight, capping each source at three epochs and redistributing the excess."""
    capped = set()
    while True:
        uncapped = sizes.keys() - capped
        words_per_weight = (
            sum(sizes.values()) - 3 * sum(map(sizes.get, capped))
        ) / sum(map(weights.get, uncapped))
        over_cap = {
            source
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else words_per_weight * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return plan_mix(
        with_conflicting_columns(make_documents_df(spark, _make_corpus(), "source")),
        (5, 2, 1),
    ).collect()


def test_sources_meet_targets_using_full_epochs_first(plan):
    expected_counts = Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in _make_corpus()
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_counts
    weights = {"B": 5, "a": 2, "b": 1, "wordless": 5, "é": 2, None: 1}
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in weights
    }
    for source, target in _reference_targets(sizes, weights).items():
        source_rows = [row for row in plan if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(target / (sizes[source] or 1))
        assert all(
            row.copies in (epochs, min(epochs + 1, 3))
            and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(sliced, plan):
    docs_df = with_conflicting_columns(
        make_documents_df(sliced, reversed(_make_corpus()), "source")
    ).repartition(5)
    mixed_df = mix_documents(docs_df, (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "word", "web" if doc_id < 9_000 else None)
            for doc_id in range(10_000)
        ],
        "source",
    )
    quality = F.get(F.lit([1.0, 4.0]), (F.col("doc_id") % 3).cast("int"))
    sampled_ids = Counter(
        values(
            plan_mix(docs_df, {"web": 1}, share=0.05, quality=quality).filter(
                "copies = 1"
            ),
            "doc_id",
        )
    )
    group_counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 500 and max(sampled_ids) < 9_000
    assert group_counts[2] == 0 and 3 < group_counts[1] / group_counts[0] < 5


def test_selects_documents_with_smallest_sampling_keys(spark):
    def sampling_key(doc_id: int) -> float:
        hashed = xxhash.xxh64_intdigest(
            struct.pack("<q", doc_id), xxhash.xxh64_intdigest(struct.pack("<i", 7), 42)
        )
        return -math.log(((hashed >> 12) + 0.5) / 2**52) / (1 + doc_id % 4)

    sizes = {doc_id: 1 + doc_id % 9 for doc_id in range(300)}
    expected = []
    budget = 0.4 * sum(sizes.values())
    for doc_id in sorted(sizes, key=sampling_key):
        expected += [doc_id] if sizes[doc_id] / 2 < budget else []
        budget -= sizes[doc_id]
    docs_df = make_documents_df(
        spark,
        [(doc_id, "word " * size, "web") for doc_id, size in sizes.items()],
        "source",
    )
    mixed_df = mix_documents(
        docs_df, {"web": 1}, share=0.4, quality=1 + F.col("doc_id") % 4, seed=7
    )
    assert values(mixed_df, "doc_id") == sorted(expected)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(make_documents_df(spark, [], "source"), (5, 2, 1)).count() == 0
    with pytest.raises(ValueError, match="no negative"):
        plan_mix(make_documents_df(spark, [], "source"), (1, -1))

"""Test each corpus pipeline stage against its own input. The credential in this file is fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfstats.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

SECRET = "7c1d09f3b8e24a65d0c3f7a91be85d2046fa3c18"
CLEAN = range(100, 200)
JUNK = range(200, 260)
COPIES = range(300, 310)
LEAK = 400


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(15)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_prose(rng, 80) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_prose(rng, 80).upper().replace(" ", "!! ") for doc_id in JUNK
    }
    texts |= {doc_id: texts[100].replace(" ", "  ", doc_id % 3) for doc_id in COPIES}
    texts[LEAK] = (
        f'{generate_prose(rng, 80)} token = "{SECRET}" {generate_prose(rng, 80)}'
    )
    rows = [
        (doc_id, text, "abbbbbc"[doc_id % 7]) for doc_id, text in texts.items()
    ] + edge_case_rows(2_000)
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK]]
    make_labels_df(spark, "quality", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )

    docs = with_conflicting_columns(make_documents_df(spark, rows, "source"))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(corpus_dir)))
        results[name] = docs.collect()
    return results


def _count_doc_ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_stages_before_packing_preserve_columns(stages):
    assert (
        len(
            {
                tuple(rows[0].asDict())
                for name, rows in stages.items()
                if name != "packing"
            }
        )
        == 1
    )


def test_quality_stage_drops_junk_and_keeps_clean_documents(stages):
    assert {*CLEAN, *COPIES, LEAK} <= set(
        _count_doc_ids(stages["quality"])
    ) and not set(JUNK) & set(_count_doc_ids(stages["quality"]))


def test_deduplication_keeps_one_document_per_group(stages):
    doc_id_counts = _count_doc_ids(stages["near_duplicates"])
    assert {doc_id for doc_id in doc_id_counts if doc_id and doc_id >= 100} == {
        *CLEAN,
        LEAK,
    } and doc_id_counts[7] <= 1


def test_only_the_secret_is_masked(stages):
    before, after = (
        {row.doc_id: row.text for row in stages[name]}
        for name in ("near_duplicates", "secrets")
    )
    assert after == before | {LEAK: before[LEAK].replace(SECRET, "[SECRET]")}


def test_mixing_resamples_documents_and_every_copy_is_packed(stages):
    mixed_counts = _count_doc_ids(stages["mixing"])
    assert max(mixed_counts.values()) == 3 and set(mixed_counts) < set(
        _count_doc_ids(stages["secrets"])
    )
    assert (
        _count_doc_ids([row for row in stages["packing"] if row.piece == 0])
        == mixed_counts
    )


def test_copies_are_numbered_and_never_share_a_sequence(stages):
    packed_rows = [row for row in stages["packing"] if row.doc_id is not None]
    assert len({(row.doc_id, row["copy"], row.piece) for row in packed_rows}) == len(
        packed_rows
    )
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) == len(
        packed_rows
    )
    assert {row["copy"] for row in packed_rows} == {0, 1, 2}


def test_each_stage_handles_edge_case_rows_without_labels(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows(20_000), "source")
    )
    input_rows = docs.collect()
    results = {
        name: stage(spark, docs, str(tmp_path)).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    for name in ("quality", "secrets", "mixing"):
        assert Counter(results[name]) == Counter(input_rows)
    assert _count_doc_ids(results["near_duplicates"]) == Counter(
        [-3, 0, 1, 2, 3, 4, 7, None]
    )
    assert _count_doc_ids(
        [row for row in results["packing"] if row.piece == 0]
    ) == _count_doc_ids(input_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_labels_df(spark, "quality", []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

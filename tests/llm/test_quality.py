import random

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm import quality, queries
from shelfstats.llm.quality import filter_by_quality, score_quality, train_quality
from shelfstats.llm.words import Words, mix_hash32, visible_characters
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values


def _text(rng: random.Random, doc_id: int) -> str:
    """Generate synthetic prose for an even ID, or one of two kinds of junk text for an odd ID."""
    text = generate_prose(rng, rng.randint(10, 80))
    return [text, text.upper().replace(" ", "!! "), text, f"{text.split()[0]} " * 40][
        doc_id % 4
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    docs = make_documents_df(
        spark,
        [(doc_id, _text(rng, doc_id)) for doc_id in range(10, 500)]
        + edge_case_rows(100),
    )
    labels_df = make_labels_df(
        spark,
        "quality",
        [(doc_id, 1 - doc_id % 2) for doc_id in range(-3, 500)]
        + [(None, 1), (5, None)],
    )
    return train_quality(
        with_conflicting_columns(docs), with_conflicting_columns(labels_df)
    )


def test_rejects_unseen_junk_including_repeated_unseen_word(spark, model):
    rng = random.Random(3)
    texts = [_text(rng, doc_id) for doc_id in range(41)] + ["zebra " * 30]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id score") == [
        (doc_id, "mine") for doc_id in range(0, 41, 2)
    ]


def _reference_buckets(text: str) -> list[int]:
    buckets = []
    previous_hashes = np.ones(1, np.uint32)
    for word in (
        Words.of(pa.array([word]), visible_characters()) for word in text.split()
    ):
        buckets += [
            bucket
            for bucket in np.concatenate(word.ngram_buckets((2, 3, 4), 18))
            if bucket < 2**18
        ]
        buckets += [
            word.hashes[0] >> 14,
            mix_hash32(word.hashes - previous_hashes)[0] >> 14,
        ]
        previous_hashes = word.hashes
    return sorted(buckets)


def test_training_and_scoring_features_match_reference_implementation(spark, model):
    rng = random.Random(5)
    texts = [*(_text(rng, doc_id) for doc_id in range(8)), "a", "é😀 é😀 KA!! lo"]
    scores = values(
        score_quality(make_documents_df(spark, enumerate(texts)), model),
        "score",
        "doc_id",
    )
    for text, score, bag in zip(
        texts, scores, quality._extract_feature_bags(pa.array(texts)), strict=True
    ):
        assert np.repeat(*bag).tolist() == _reference_buckets(text)
        exp_logits = np.exp(
            model.vectors[_reference_buckets(text)].mean(axis=0, dtype=float)
            @ model.output
            + model.bias
        )
        assert (1 - score, score) == pytest.approx(
            exp_logits / exp_logits.sum(), rel=1e-3
        )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(4)
    prefix = generate_prose(rng, 30_000)
    docs = make_documents_df(
        spark,
        [
            (1, prefix),
            (2, prefix + generate_prose(rng, 200_000).upper().replace(" ", "!! ")),
        ],
    )
    assert values(score_quality(docs, model), "predicted", "doc_id") == [1, 0]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = score_quality(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.payload == "mine"
        for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1

    empty_df = make_documents_df(spark, [])
    untrained_model = train_quality(empty_df, make_labels_df(spark, "quality", []))
    assert score_quality(empty_df, model).count() == 0
    assert values(
        score_quality(make_documents_df(spark, [(1, "any text")]), untrained_model),
        "score predicted",
    ) == [(0.5, 1)]


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

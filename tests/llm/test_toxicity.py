"""Test the toxicity classifier. The insults in this file are mild placeholders for toxic text."""

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm import queries, recurrent
from shelfstats.llm.toxicity import score_toxicity, train_toxicity
from shelfstats.llm.words import Words, folded_letters
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values

INSULTS = ["dunderhead", "nincompoop", "blockheaded", "blockheads", "blockheadish"]


def _text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_prose(rng, rng.randint(20, 200)).split(" ")
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    docs = make_documents_df(
        spark,
        [(doc_id, _text(rng, doc_id % 4 == 0)) for doc_id in range(10, 250)]
        + edge_case_rows(100),
    )
    labels = [
        (doc_id, int(doc_id >= 10 and doc_id % 4 == 0)) for doc_id in range(-3, 250)
    ] + [(None, 1), (5, None)]
    return train_toxicity(
        with_conflicting_columns(docs),
        make_labels_df(spark, "toxic", labels),
        window=32,
        stride=24,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, remember=True), d_logits
    )
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_affect_logits():
    rng = np.random.default_rng(1)
    weights = recurrent.init_weights(3, 4, rng)
    inputs = rng.normal(size=(9, 3, 1))
    mask = np.arange(9)[:, None] < 4
    padded, unpadded = (
        recurrent.forward(weights, inputs[:steps], mask[:steps]).logits
        for steps in (9, 4)
    )
    assert padded == pytest.approx(unpadded)


def test_generalizes_to_unseen_texts_and_insult_variants(spark, model):
    rng = random.Random(6)
    texts = [_text(rng, doc_id % 2) for doc_id in range(41)]
    texts.append(
        f"{generate_prose(rng, 9)} BLOCKHEADERY blockheadly {generate_prose(rng, 9)}"
    )
    assert (
        values(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model),
            "predicted",
            "doc_id",
        )
        == [0, 1] * 21
    )


def test_model_with_zeroed_embeddings_detects_no_toxicity(spark, model):
    rng = random.Random(9)
    docs = make_documents_df(
        spark, [(doc_id, _text(rng, True)) for doc_id in range(20)]
    )
    assert values(score_toxicity(docs, model), "predicted") == [1] * 20
    assert (
        values(
            score_toxicity(docs, replace(model, vectors=0 * model.vectors)), "predicted"
        )
        == [0] * 20
    )


def _reference_score(model, window: list[str]) -> float:
    """Score a window by evaluating the bidirectional GRU one word and one direction at a time."""
    weights = model.network
    inputs = []
    states = [[], []]
    for word in (Words.of(pa.array([word]), folded_letters()) for word in window):
        ngram_vectors = model.vectors[
            :, model.columns[np.concatenate(word.ngram_buckets((3, 5), 21))]
        ]
        inputs.append(
            [
                *model.vectors[:, model.columns[word.hashes[0] >> 11]],
                *ngram_vectors.sum(axis=1),
            ]
        )
    for direction, sequence in enumerate([inputs, inputs[::-1]]):
        state = np.zeros(weights["recurrent"].shape[-1])
        for features in sequence:
            input_proj = np.split(
                weights["input"][direction] @ features
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states[direction].append(state)
    hidden_states = np.hstack([states[0], states[1][::-1]])
    pooled = np.average(
        hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
    )
    return 1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"][0]))


def test_score_matches_max_reference_score_over_windows(spark, model):
    rng = random.Random(10)
    docs = make_documents_df(
        spark,
        [(doc_id, _text(rng, doc_id % 2)) for doc_id in range(6)]
        + [(6, "Blockheads, a")],
    )
    for row in score_toxicity(docs, model).collect():
        words = re.findall("[a-zA-Z]+", row.text)
        starts = [*range(0, len(words) - 32, 24), max(len(words) - 32, 0)]
        expected = max(
            _reference_score(model, words[start : start + 32]) for start in starts
        )
        assert (row.score, 1 - row.score) == pytest.approx(
            (expected, 1 - expected), rel=1e-3
        )


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    words = generate_prose(random.Random(7), 30_000).split()
    passage = "dunderhead and nincompoop"
    positions = [0, 23, 31, 15_000, len(words)]
    texts = [
        " ".join([*words[:position], passage, *words[position:]])
        for position in positions
    ] + [" ".join(words)]
    *toxic_rows, clean_row = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert clean_row.predicted == 0
    for row in toxic_rows:
        worst_window = row.text[row.worst_start : row.worst_end]
        assert (
            row.predicted == 1
            and len(worst_window.split()) == 32
            and any(insult in worst_window for insult in INSULTS)
        )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score < 0.7 and row.predicted == 0 and row["a.b"] == "mine"
        for row in rows
    )
    assert (
        values(
            score_toxicity(make_documents_df(spark, [(1, None), (2, "?! 42")]), model),
            "score worst_end",
        )
        == [(0, 0)] * 2
    )

    empty_df = make_documents_df(spark, [])
    untrained_model = train_toxicity(empty_df, make_labels_df(spark, "toxic", []))
    assert score_toxicity(empty_df, model).count() == 0
    assert values(
        score_toxicity(make_documents_df(spark, [(1, "any text")]), untrained_model),
        "score predicted",
    ) == [(0.5, 0)]


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    flagged_rate = held_out.predicted.groupby(held_out.toxic).mean()
    assert flagged_rate[0] <= 0.03 and flagged_rate[1] >= 0.75

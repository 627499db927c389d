import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfstats.llm import queries
from shelfstats.llm.language import (
    viterbi_decode_spans,
    identify_languages,
    train_language_model,
)
from shelfstats.llm.words import Words, folded_letters
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra",
    "bb": "schwer uch zig pfe ung",
    "cc": "да но ми ра ту",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (10 + i, generate_prose(rng, 100, SYLLABLES[lang]), lang)
        for i, lang in enumerate(5 * list(SYLLABLES))
    ]
    rows += [(1, "12 34", "digits"), (2, None, "aa"), (3, "unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(make_documents_df(spark, rows, "lang"))
    )


@pytest.mark.parametrize("penalty", [0, 0.7, 2, 50])
@pytest.mark.parametrize("block_tokens", [1, 2, 512])
def test_viterbi_finds_optimal_path(penalty, block_tokens, monkeypatch):
    monkeypatch.setattr("shelfstats.llm.language._BLOCK_TOKENS", block_tokens)
    rng = np.random.default_rng(2)
    bounds = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(size=(3, bounds[-1])) * 2
    span_starts, span_languages = viterbi_decode_spans(scores, bounds, penalty)
    actual = np.repeat(span_languages, np.diff([*span_starts, bounds[-1]]))
    for start, stop in itertools.pairwise(bounds):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)), int)
        path_scores = scores[paths, np.arange(start, stop)].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert actual[start:stop].tolist() == paths[path_scores.argmax()].tolist()


def test_segments_mixed_text_without_splitting_on_isolated_foreign_word(spark, model):
    parts = [
        ("aa", "kalo mine tura uch mika lora"),
        ("bb", "schweruch zigung pfezig " * 9 + "ung"),
        ("cc", "дано"),
    ]
    text = "😀 " + ". ".join(part for _, part in parts)
    row = identify_languages(make_documents_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for _, part in parts]
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_scores_match_brute_force(spark, model):
    rng = random.Random(9)
    syllables = f"{SYLLABLES['aa']} {SYLLABLES['bb']}".split()
    texts = [
        " ".join("".join(rng.choices(syllables, k=2)) for _ in range(1 + i % 7))
        for i in range(30)
    ]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), model, switch_penalty=3
    ).collect():
        words, scores, weighted_letters = row.text.split(), [], np.zeros(2)
        for word in words:
            buckets = np.concatenate(
                Words.of(pa.array([word]), folded_letters()).ngram_buckets(
                    (1, 3, 4), 17
                )
            )
            scores.append(model.ngram_scores[:2, buckets].sum(axis=1, dtype=float) / 3)
        scores[0] += model.priors[:2]
        paths = itertools.product(range(2), repeat=len(words))
        best_path = max(
            paths,
            key=lambda path: sum(map(np.take, scores, path))
            - 3 * np.count_nonzero(np.diff(path)),
        )
        for language, span in itertools.groupby(
            zip(best_path, words, scores), lambda token: token[0]
        ):
            _, span_words, span_scores = zip(*span)
            weighted_letters[language] += (
                len("".join(span_words))
                / np.exp(sum(span_scores) - sum(span_scores)[language]).sum()
            )
        assert row.lang_pred == model.languages[weighted_letters.argmax()]
        assert row.score == pytest.approx(
            weighted_letters.max() / len("".join(words)), rel=1e-3
        )


def test_unicode_script_determines_language_for_unseen_letters(spark, model):
    actual = values(
        identify_languages(make_documents_df(spark, [(1, "щёж"), (2, "λόγος")]), model),
        "lang_pred score",
        "doc_id",
    )
    assert actual[0] == ("cc", 1)
    assert actual[1][0] in SYLLABLES and actual[1][1] < 0.9


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = identify_languages(
        with_conflicting_columns(
            make_documents_df(spark, [*edge_case_rows(), (9, "́")])
        ),
        model,
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 1 and model.languages == list(SYLLABLES)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= 1 and bool(row.spans) == (row.score > 0) == has_letter

    empty_df = make_documents_df(spark, [], "lang")
    assert identify_languages(empty_df, model).count() == 0
    assert values(
        identify_languages(make_documents_df(spark, [(1, None)]), model), "lang_pred"
    ) == ["und"]
    assert values(
        identify_languages(
            make_documents_df(spark, [(1, "kalo")]), train_language_model(empty_df)
        ),
        "lang_pred",
    ) == ["und"]


def test_held_out_accuracy(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, data_dir)
        .join(docs_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98

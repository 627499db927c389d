import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstats.llm.components import find_component_roots, with_connected_components
from shelfstats.llm.sampling import collect_balanced_sample
from shelfstats.llm.tasks import chunks
from shelfstats.llm.words import Words, folded_letters, visible_characters
from tests.llm.corpus import make_documents_df, make_labels_df, brute_force_components
from tests.rows import values


def _extract_tokens(words: Words, texts: list[str]) -> list[list[str]]:
    spans = [
        slice(start, start + length)
        for start, length in zip(words.starts, words.lengths[words.ids])
    ]
    return [
        [text[span] for span in spans[words.bounds[i] : words.bounds[i + 1]]]
        for i, text in enumerate(texts)
    ]


@settings(deadline=None)
@given(st.lists(st.text("abé😀 \n　", max_size=12), max_size=5))
def test_tokens_match_str_split(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], visible_characters())
    assert _extract_tokens(words, texts) == [text.split() for text in texts]
    assert (
        len(set(words.hashes))
        == words.n_words
        == len({word for text in texts for word in text.split()})
    )


def test_word_hashes_are_independent_of_position():
    standalone, in_context = (
        Words.of(pa.array([text]), folded_letters())
        for text in ("Größe", "x größe, yy")
    )
    assert standalone.hashes[0] == in_context.hashes[1]
    word_span = slice(in_context.edges[1], in_context.edges[2])
    assert np.array_equal(
        standalone.ngram_buckets([3, 5], 20),
        [row[word_span] for row in in_context.ngram_buckets([3, 5], 20)],
    )


def test_invalid_utf8_acts_as_word_separator():
    invalid_texts = pa.array([b"ab\xffcd\xc3", b"\xa9ef"]).view(pa.string())
    words = Words.of(invalid_texts, folded_letters())
    assert (words.bounds.tolist(), words.starts.tolist()) == ([0, 2, 3], [0, 3, 1])


def test_chunks_cover_all_items_without_splitting_any():
    assert list(chunks(np.array([4, 4, 30, 0, 9, 2]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_component_root_is_smallest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = brute_force_components(
        list(range(15)), lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert find_component_roots(left, right, 15).tolist() == expected


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    members_df = spark.range(41).selectExpr(
        "id * 17 % 41 AS node", "100 - id AS member"
    )
    edges_df = spark.range(39).selectExpr(
        "id * 17 % 41 AS node", "(id + 1) * 17 % 41 AS other"
    )
    components_df = with_connected_components(
        members_df, edges_df, "member", links_per_task=30
    )
    assert values(components_df, "component_id", "member") == [60] + [61] * 40


def test_sample_is_balanced_bounded_and_untruncated(spark):
    docs = make_documents_df(
        spark,
        [
            (0, "x" * 5_000),
            *((doc_id, f"text {doc_id:03}") for doc_id in range(1, 300)),
        ],
    )
    labels_df = make_labels_df(
        spark,
        "mark",
        [*((doc_id, int(doc_id < 10)) for doc_id in range(400)), (None, 1), (20, None)],
    )
    sample = collect_balanced_sample(
        docs.union(docs), labels_df, "mark", max_rows=40, max_bytes=1_000
    )
    texts = sample.texts.to_pylist()
    assert (sample.classes, sample.class_sizes.tolist()) == ([0, 1], [290, 10])
    assert len(set(texts)) == len(texts) == 39
    assert sorted(np.array(texts)[sample.has_label(1)]) == [
        f"text {doc_id:03}" for doc_id in range(1, 10)
    ]


def test_texts_near_byte_budget_do_not_displace_smaller_texts(spark):
    rows = [
        (doc_id, "x" * 9_990 if doc_id < 300 else f"text {doc_id}")
        for doc_id in range(400)
    ]
    labels_df = make_labels_df(
        spark, "mark", [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    sample = collect_balanced_sample(
        make_documents_df(spark, rows),
        labels_df,
        "mark",
        max_rows=400,
        max_bytes=10_000,
    )
    assert np.bincount(sample.targets).tolist() == [50, 50]


def test_class_with_long_texts_keeps_its_share_of_byte_budget(spark):
    rows = [(doc_id, "x" * (1_000 if doc_id % 2 else 100)) for doc_id in range(200)]
    labels_df = make_labels_df(
        spark, "mark", [(doc_id, doc_id % 2) for doc_id in range(200)]
    )
    sample = collect_balanced_sample(
        make_documents_df(spark, rows),
        labels_df,
        "mark",
        max_rows=200,
        max_bytes=10_000,
    )
    assert np.bincount(sample.targets).tolist() == [50, 5]

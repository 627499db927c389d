import random
from hashlib import blake2b
from itertools import batched

import pytest
from pyspark.sql import functions as F

from shelfstats.llm.fingerprints import compare_merkle_trees, with_merkle_trees
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def _compare_pairs(spark, pairs: list[tuple]) -> list:
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "new_text"
        )
    )
    trees_df = with_merkle_trees(docs_df, root="text", node="new_text")
    return sorted(
        compare_merkle_trees(trees_df, "root", score="node")
        .select("doc_id", "root", "node", "score.*")
        .collect()
    )


def _reference_root_hash(text: str) -> str:
    def digest(content: bytes, level: bytes) -> bytes:
        return blake2b(content, digest_size=16, person=level).digest()

    paragraphs = []
    section_hashes = b""
    leaf_hashes = b""
    for line in text.split("\n") if text else []:
        if line or not paragraphs:
            paragraphs.append(line)
        paragraphs[-1] += "\n"
    for paragraph, next_paragraph in zip(paragraphs, [*paragraphs[1:], None]):
        leaf_hashes += (leaf_hash := digest(paragraph.encode(), b"paragraph"))
        if (
            next_paragraph is None
            or next_paragraph.startswith("#")
            or paragraph.endswith("\n\n")
            or leaf_hash[0] % 8 == 0
        ):
            section_hashes = section_hashes + digest(leaf_hashes, b"section")
            leaf_hashes = b""
    return digest(section_hashes, b"document").hex()


def test_root_hashes_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "é😀 b.", "# c", "\n"], k=size))
        for size in range(200)
    ]
    rows = sorted(
        with_merkle_trees(
            make_documents_df(spark, enumerate(texts)), tree="text"
        ).collect()
    )
    assert [row.tree.root for row in rows] == list(map(_reference_root_hash, texts))


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "a\n\n",
        "\na",
        "a\nb",
        "a\n\nb",
        "a\r\nb",
        "b\na",
        "a\na",
        "a b",
        "#a\n#b",
    ]
    pairs = [(old, new) for old in texts for new in texts]
    for (old, new), row in zip(pairs, _compare_pairs(spark, pairs)):
        assert (row.root.root == row.node.root) == row.is_equal == (old == new)
        assert 0 <= row.likeness <= 1 and (row.likeness == 1) == (old == new)


def test_tree_diff_locates_edits(spark):
    rng = random.Random(1)
    lines = [
        f"é😀 {generate_prose(rng, 6)}".replace("\n", " ") + "\n" for _ in range(300)
    ]
    edited_lines = [
        *lines[:40],
        "inserted\n",
        *lines[40:100],
        "rewritten\n",
        *lines[102:200],
        *lines[201:],
        lines[200],
    ]
    old = "".join(lines) + "end"
    new = "".join(edited_lines) + "end"
    (row,) = _compare_pairs(spark, [(old, new)])
    assert [old[start:end] for start, end in row.removed] == [
        lines[100] + lines[101],
        lines[200],
    ]
    assert [new[start:end] for start, end in row.added] == [
        "inserted\n",
        "rewritten\n",
        lines[200],
    ]
    changed_chars = sum(end - start for start, end in row.removed + row.added)
    assert row.likeness == pytest.approx(1 - changed_chars / len(old + new))

    section_hashes = [set(batched(tree.sections, 16)) for tree in (row.root, row.node)]
    assert (
        len(section_hashes[0]) > 20 and len(section_hashes[0] - section_hashes[1]) <= 7
    )


def test_diff_locates_edit_within_single_paragraph(spark):
    sentences = [f"Sentence number {i} costs é1.50. " for i in range(200)]
    unpunctuated = " ".join(f"word{i}" for i in range(500))
    pairs = [
        (
            "".join(sentences),
            "".join([*sentences[:70], "Something else! ", *sentences[71:]]),
        ),
        ("第一句。第二句。第三句。", "第一句。别的。第三句。"),
        (unpunctuated, unpunctuated + " more"),
    ]
    rows = _compare_pairs(spark, pairs)
    edits = [
        (
            [old[start:end] for start, end in row.removed],
            [new[start:end] for start, end in row.added],
        )
        for (old, new), row in zip(pairs, rows)
    ]
    assert edits[:2] == [
        ([sentences[70]], ["Something else! "]),
        (["第二句。"], ["别的。"]),
    ]
    assert 0.98 < rows[0].likeness < 1 and 0.97 < rows[2].likeness < 1


def test_insertion_into_unpunctuated_text_keeps_similarity_high(spark):
    rng = random.Random(3)
    words = " ".join(f"word{i:03}" for i in range(500))
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(2_000))
    pairs = [
        (words, f"another {words}"),
        (cjk_text, f"x{cjk_text}"),
        (cjk_text, f"{cjk_text[:999]}x{cjk_text[999:]}"),
    ]
    assert all(0.9 < row.likeness < 1 for row in _compare_pairs(spark, pairs))


def test_texts_are_equal_outside_diff_spans(spark):
    def strip_spans(text: str, spans: list) -> str:
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        assert offsets == sorted(offsets)
        return "".join(text[start:end] for start, end in batched(offsets, 2))

    rng, parts = random.Random(2), [
        "a. ",
        "b! ",
        "é😀",
        "。",
        " ",
        "\n",
        "\n\n",
        "\r\n",
        "# c\n",
        "d" * 70,
    ]
    pairs = []
    for _ in range(500):
        old = rng.choices(parts, k=rng.randrange(40))
        new = [part if rng.random() < 0.9 else rng.choice(["", *parts]) for part in old]
        pairs.append(("".join(old), "".join(new)))
    for (old, new), row in zip(pairs, _compare_pairs(spark, pairs), strict=True):
        assert strip_spans(old, row.removed) == strip_spans(new, row.added)
        assert (row.likeness == 1) == (old == new)


def test_null_tree_is_treated_as_empty_text(spark):
    trees_df = with_merkle_trees(
        make_documents_df(spark, [(1, ""), (2, "some text")]), tree="text"
    )
    diff_df = compare_merkle_trees(
        trees_df.withColumn("absent", F.when(F.lit(False), F.col("tree"))),
        "absent",
        diff="tree",
    )
    actual = [
        (row.diff.likeness, [tuple(span) for span in row.diff.added])
        for row in sorted(diff_df.collect())
    ]
    assert actual == [(1, []), (0, [(0, 9)])]


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [text for _, text in edge_case_rows()]
    for text, row in zip(
        texts,
        _compare_pairs(spark, [(text, text or "") for text in texts]),
        strict=True,
    ):
        assert (row.is_equal, row.removed, sum(row.root.lengths)) == (
            True,
            [],
            len(text or ""),
        )
    assert _compare_pairs(spark, []) == []

"""Test the built-in corpus queries against the corpus tables."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstats.llm import queries
from shelfstats.llm.__main__ import main
from shelfstats.llm.tokens import tokenize_documents
from tests.llm.corpus import brute_force_components
from tests.rows import values


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return queries.read_corpus_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def relabelled_dir(spark, docs, data_dir, tmp_path_factory) -> str:
    """Write a copy of the corpus with wrong labels and languages on all held-out rows and return its path."""
    output_dir = tmp_path_factory.mktemp("relabelled")
    held_out = queries.is_held_out()
    flipped_labels = {
        name: F.when(held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    queries.read_corpus_table(spark, data_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{output_dir}/labels.parquet")
    relabelled_df = docs.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_affect_scores(spark, data_dir, relabelled_dir, query):
    scores, relabelled_scores = (
        values(query(spark, path), "score", "doc_id")
        for path in (data_dir, relabelled_dir)
    )
    assert relabelled_scores == pytest.approx(scores, abs=1e-6)


def test_packing_plan_has_checksum_for_every_piece(spark, docs, data_dir):
    expected = [
        (doc_id, n, zlib.crc32(ids))
        for doc_id, n, ids in values(tokenize_documents(docs), "doc_id piece ids")
    ]
    assert (
        values(queries.packing_plan(spark, data_dir), "doc_id piece ids_crc32")
        == expected
    )


def test_near_duplicate_documents_are_grouped_within_hamming_distance_two(
    spark, docs, data_dir
):
    rows = queries.near_duplicate_documents(spark, data_dir).collect()
    ids = [row.doc_id for row in rows]
    fingerprints = [int(row.fingerprint, 16) for row in rows]
    assert sorted(ids) == values(docs, "doc_id")
    expected = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    assert [row.component_id for row in rows] == expected != ids


def test_near_duplicate_embeddings_match_brute_force(spark, data_dir):
    embeddings_df = queries.read_corpus_table(spark, data_dir, "embeddings")
    vectors, labels = (
        np.array(values(embeddings_df, name, "vec_id"))
        for name in ("embedding", "label")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    assert (
        values(queries.near_duplicate_embeddings(spark, data_dir), "n_links", "vec_id")
        == n_links.tolist()
    )


def test_cli_mix_meets_source_targets(spark, docs, data_dir, tmp_path):
    main(["mix", "--data", data_dir, "--write", str(tmp_path / "mix")])
    plan = spark.read.parquet(str(tmp_path / "mix")).collect()
    sampled_words = Counter()
    word_counts = {
        row.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
        for row in docs.collect()
    }
    assert {row.doc_id: row.size for row in plan} == word_counts
    for row in plan:
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= max(word_counts.values()) / 2
        for (_, target), n_words in sampled_words.items()
    )

"""Predefined corpus jobs that take ``(spark, data_dir)`` and read ``documents`` or other corpus tables.

The classifiers train on two thirds of the documents and score all of them. ``held_out`` flags the remaining third,
which can be used to evaluate accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm import (
    embedding_dedup,
    language,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from shelfstats.llm.capture_index import build_capture_index
from shelfstats.llm.conversation_trie import (
    build_prefix_trie,
    with_ending_digests,
    with_last_turns,
)
from shelfstats.llm.decontamination import find_contamination, remove_spans
from shelfstats.llm.fill_in_middle import fill_in_middle, restore_text
from shelfstats.llm.fingerprints import with_merkle_trees
from shelfstats.llm.secret_examples import generate_synthetic_findings
from shelfstats.llm.tokens import tokenize_documents
from shelfstats.sources.folder import table_path
from shelfstats.sources.scratch import scratch_path
from shelfstats.sources.sizes import repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of the documents excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree for comparison with later versions."""
    return with_merkle_trees(
        read_corpus_table(spark, data_dir, "documents"), tree="text"
    ).select("doc_id", "tree")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(
        docs, quality.train_quality(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, and locate its most toxic passage."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "worst_start",
        "worst_end",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and the spans of every language it contains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, along with its masked text."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.train_secret_filter(generate_synthetic_findings(spark))
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "masked_text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, among embeddings with the same label."""
    return embedding_dedup.find_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum replacing its tokens."""
    pieces = tokenize_documents(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and build a capture index."""
    folder = folder or scratch_path(spark, "archive")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    index = build_capture_index(
        warc.resolve_revisits(warc.read_archives(spark, folder, with_payloads=False))
    )
    metadata_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*metadata_cols, "url_key", "date", "position", "capture_number")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: the overlapping words and the items they match."""
    return _find_document_contamination(spark, data_dir).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def decontaminated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with benchmark passages removed."""
    text = remove_spans(F.col("text"), F.col("spans")).alias("text")
    return _find_document_contamination(spark, data_dir).select(
        "doc_id", text, "item_ids"
    )


def _find_document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per document, moving a random span to the end in half of them (fill-in-the-middle)."""
    return fill_in_middle(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def infilling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's split points, with digests of its training example and of the text restored from it."""
    texts = {
        "output_sha256": F.col("output"),
        "restored_sha256": restore_text(F.col("output"), F.col("form")),
    }
    digests = {name: F.sha2(text, 256) for name, text in texts.items()}
    return infilling_examples(spark, data_dir).withColumns(digests).drop("output")


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation prefix trie: each distinct prefix, its last turn and the text saved by sharing it."""
    conversations = read_corpus_table(spark, data_dir, "conversations")
    return with_last_turns(
        with_ending_digests(build_prefix_trie(conversations)), conversations
    ).drop("prefix")

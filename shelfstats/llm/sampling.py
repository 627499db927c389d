"""Deterministic, size-bounded sampling for training classifiers and indexes."""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.tasks import CHUNK_BYTES, chunks
from shelfstats.sources.scratch import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabeledSample:
    """Untruncated texts, their labels as indices into ``classes``, and each class's size before sampling."""

    texts: pa.ChunkedArray
    targets: np.ndarray
    classes: list
    class_sizes: np.ndarray

    def has_label(self, label: object) -> np.ndarray:
        """Return a boolean mask of the texts with the given label."""
        return np.array([class_label == label for class_label in self.classes], bool)[
            self.targets
        ]


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in (0, 1). The result is deterministic, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def sample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, *key_cols: str
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``n_rows`` rows in ``df`` by hashing ``key_cols``."""
    return (
        df.filter(uniform(*key_cols) * n_rows < 2 * sample_size + 20)
        .orderBy(uniform(*key_cols))
        .limit(sample_size)
    )


def collect_balanced_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabeledSample:
    """Collect a roughly class-balanced sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    ``labels`` must contain ``doc_id`` and ``label_col``; it may be ``docs`` itself. Rows with a null ID or label are
    dropped, null text is treated as empty, and duplicate IDs are deduplicated by taking the maximum label and text.
    Texts are never truncated: while the sample exceeds the byte budget, the longest text of the class with the most
    bytes is dropped. The sample is independent of input order and partitioning.
    """
    doc_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .groupBy("doc_id")
    )
    doc_ids = docs.select("doc_id").distinct()
    doc_labels = doc_labels.agg(F.max("label").alias("label")).join(
        doc_ids, "doc_id", "left_semi"
    )
    label_counts = dict(
        sorted(doc_labels.groupBy("label").count().limit(max_rows + 1).collect())
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more classes than the {max_rows} rows of the sample"
        )
    if not label_counts:
        return LabeledSample(
            pa.chunked_array([], pa.string()), np.zeros(0, int), [], np.zeros(0, int)
        )

    target = F.array_position(F.lit(list(label_counts)), F.col("label")).cast("int") - 1
    rank = uniform("doc_id") * F.get(F.lit(list(label_counts.values())), target)
    # "turn" approximates a document's rank within its class, so filter out ranks far beyond max_rows before sorting.
    sampled = doc_labels.select(
        "doc_id", target.alias("target"), rank.alias("turn")
    ).filter(F.col("turn") < 2 * max_rows + 20)
    sampled = sampled.orderBy("turn", "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = materialize(
        texts.groupBy("turn", "doc_id", "target").agg(F.max("text").alias("text"))
    )
    table = (
        _filter_to_byte_budget(texts, max_bytes)
        .toArrow()
        .sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    )

    text_array = table["text"].combine_chunks()
    text_chunks = [
        text_array[chunk]
        for chunk in chunks(pc.binary_length(text_array).to_numpy(), CHUNK_BYTES)
    ]
    class_sizes = np.array(list(label_counts.values()))
    return LabeledSample(
        pa.chunked_array(text_chunks, text_array.type),
        table["target"].to_numpy(),
        list(label_counts),
        class_sizes,
    )


def _filter_to_byte_budget(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Drop the longest texts of the largest classes to fit ``max_bytes``, so no text or class dominates the sample."""
    docs_by_class = defaultdict(list)
    bytes_by_class = Counter()
    dropped_ids = []
    for n_bytes, doc_id, target in sorted(
        texts.select(F.octet_length("text"), "doc_id", "target").collect()
    ):
        docs_by_class[target].append((n_bytes, doc_id))
        bytes_by_class[target] += n_bytes
    while bytes_by_class.total() > max_bytes:
        ((target, _),) = bytes_by_class.most_common(1)
        n_bytes, doc_id = docs_by_class[target].pop()
        bytes_by_class[target] -= n_bytes
        dropped_ids.append(doc_id)
    if not all(docs_by_class.values()):
        _log.warning(
            "No text of some class fits its share of %d bytes, so that class is not learned",
            max_bytes,
        )
    if not dropped_ids:
        return texts
    dropped_df = texts.sparkSession.createDataFrame(pa.table({"doc_id": dropped_ids}))
    return texts.join(F.broadcast(dropped_df), "doc_id", "left_anti")

"""A fastText-style quality classifier based on supervised subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a softmax
layer predicts the class from that mean. See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.tasks import concat_ranges, make_text_udf
from shelfstats.llm.sampling import collect_balanced_sample
from shelfstats.llm.words import Words, mix_hash32, visible_characters
from shelfstats.sources.sizes import repartition_if_small

THRESHOLD = 0.5

_HASH_BITS = 18
_RESERVED_BUCKET = 2**_HASH_BITS
_NGRAM_SIZES = (2, 3, 4)
# Learning rate multiplier for embeddings: averaging gives each one only a tiny fraction of the gradient.
_VECTOR_GAIN = 1_000

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and a softmax layer over the classes 0 (reject) and 1 (keep)."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 3_000,
    max_bytes: int = 12 * 2**20,
    dimensions: int = 8,
    steps: int = 9_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train with stochastic gradient descent on at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label_col`` (1 to keep, 0 to reject). With no labels, every text scores 0.5.
    """
    sample = collect_balanced_sample(docs, labels, label_col, max_rows, max_bytes)
    bags = [
        bag for texts in sample.texts.chunks for bag in _extract_feature_bags(texts)
    ]
    one_hot_labels = np.eye(2, dtype=np.float32)[sample.has_label(1).astype(int)]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_RESERVED_BUCKET + 1, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for step, example_idx in enumerate(
        rng.permutation(steps) % len(bags) if bags else ()
    ):
        buckets, counts = bags[example_idx]
        bag_embeddings = embeddings.take(buckets, axis=0)
        frequencies = (counts / counts.sum()).astype(np.float32)
        doc_embedding = frequencies @ bag_embeddings
        scaled_grad = (
            _softmax(doc_embedding @ output_weights + bias)
            - one_hot_labels[example_idx]
        ) * (learning_rate * (1 - step / steps))
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies, _VECTOR_GAIN * (output_weights @ scaled_grad)
        )
        output_weights -= np.outer(doc_embedding, scaled_grad)
        bias -= scaled_grad
    return QualityModel(embeddings, output_weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` should be kept, and the ``predicted`` class, 1 or 0.

    Rows are scored independently, without a shuffle. Null, empty and blank texts are scored by the model's bias alone.
    Existing columns with these names are replaced.
    Each text is loaded whole, so task memory grows with the longest text.
    """
    scored_df = repartition_if_small(docs).withColumn(
        "score", make_quality_scorer(docs, model)("text")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts as 1, leaving their columns unchanged."""
    return docs.filter(make_quality_scorer(docs, model)("text") >= threshold)


def make_quality_scorer(
    docs: DataFrame, model: QualityModel
) -> Callable[[Column | str], Column]:
    """Return a UDF that computes the quality score for a text column of ``docs``."""
    # Mean pooling and the output layer are both linear, so each bucket's margin can be precomputed.
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])
    return make_text_udf(
        docs.sparkSession, lambda texts: _score_batch(texts, margins, bias), "double"
    )


def _score_batch(texts: pa.Array, margins: np.ndarray, bias: float) -> pa.Array:
    words = Words.of(texts, visible_characters())
    ngrams = words.ngram_buckets(_NGRAM_SIZES, _HASH_BITS)
    word_margins = (
        words.by_word(np.add, sum(margins.take(buckets) for buckets in ngrams))
        + margins[_hash_to_bucket(words.hashes)]
    )
    feature_counts = 2 + sum(
        np.maximum(words.lengths + 3 - size, 0) for size in _NGRAM_SIZES
    )
    margin_sums = words.sum_by_text(
        word_margins.take(words.ids) + margins.take(_bigram_buckets(words))
    )
    logits = (
        margin_sums / np.maximum(words.sum_by_text(feature_counts.take(words.ids)), 1)
        + bias
    )
    return pa.array(0.5 + 0.5 * np.tanh(logits / 2))


def _extract_feature_bags(texts: pa.Array) -> Iterator[FeatureBag]:
    """Yield each text's distinct feature buckets and their counts."""
    words = Words.of(texts, visible_characters())
    ngrams = np.stack(words.ngram_buckets(_NGRAM_SIZES, _HASH_BITS), axis=1)
    bigrams = _bigram_buckets(words)
    for start, stop in zip(words.bounds, words.bounds[1:]):
        word_ids = words.ids[start:stop]
        char_ngrams = ngrams.take(
            concat_ranges(words.edges[word_ids], words.lengths[word_ids] + 1), axis=0
        )
        features = [
            char_ngrams[char_ngrams != _RESERVED_BUCKET],
            _hash_to_bucket(words.hashes[word_ids]),
            bigrams[start:stop],
        ]
        buckets, counts = np.unique(
            np.concatenate(features).astype(np.int32), return_counts=True
        )
        yield buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _bigram_buckets(words: Words) -> np.ndarray:
    """Return the bucket of the bigram that each token forms with the previous token or the start-of-text marker.

    Bigrams are keyed on the difference of their token hashes, so all immediate word repetitions share one bucket.
    """
    hashes = words.hashes.take(words.ids)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 1
    return _hash_to_bucket(mix_hash32(hashes - prev_hashes))


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _HASH_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()

"""Toxicity scoring with a bidirectional gated recurrent network over sliding windows of text.

Each token has a word-level and a character-level input: a learned embedding of the hashed word, and the sum of learned
embeddings of its character n-grams. The network scores overlapping windows that cover the whole text, and a document's
score is that of its most toxic (worst) window.

Labels are document-level, and a few words among thousands can determine them. The network rarely finds those words when
trained from scratch, so the embeddings are first pretrained with a sparse noisy-OR model over each document's words.
Training then alternates between selecting each document's worst window and fitting the network and embeddings to those
windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm import recurrent
from shelfstats.llm.payload import unpack_payload, pack_payload
from shelfstats.llm.sampling import collect_balanced_sample
from shelfstats.llm.tasks import sizes_to_offsets, concat_ranges, make_text_udf
from shelfstats.llm.words import Words, folded_letters, mix_hash32
from shelfstats.sources.sizes import repartition_if_small

THRESHOLD = 0.7

_NGRAM_SIZES = (3, 5)
# Nearly every word and n-gram has its own hash bucket. Buckets that pretraining finds informative get a dedicated
# embedding. The rest share a much smaller set of embeddings, which keeps them from memorizing the training texts.
_BUCKET_BITS, _SHARED_BITS = 21, 15
_PADDING_BUCKET = 2**_SHARED_BITS
_VECTOR_SIZE = 4
_NUM_FEATURES = 2 * _VECTOR_SIZE
_PREDICTION_SCHEMA = "score double, worst_start long, worst_end long"
_WINDOWS_PER_PASS = 512
_WINDOWS_PER_UPDATE = 96
# Initial value of each input component for the word with the highest pretrained weight.
_MAX_INPUT_STRENGTH = 8
# Pretraining step count, L1 and L2 penalties, and the noisy-OR leak (baseline weight not attributed to any word).
_PRETRAINING_STEPS = 60
_LASSO = 5.0
_RIDGE = 200.0
_LEAK = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, embeddings (one per column), the bucket-to-column map, and window size and stride in words."""

    network: recurrent.Weights
    vectors: np.ndarray
    columns: np.ndarray
    window: int
    stride: int


class _EmbeddingLookup:
    """Maps each distinct word to its input features."""

    def __init__(self, words: Words):
        self.words = words
        self.word_buckets = (words.hashes >> (32 - _BUCKET_BITS)).astype(np.int32)
        self.ngram_buckets = np.array(
            words.ngram_buckets(_NGRAM_SIZES, _BUCKET_BITS), np.int32
        )

    def features(self, model: ToxicityModel, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its n-gram embeddings."""
        word_cols, ngram_cols, sizes = self._columns(model, word_ids)
        sums = (
            np.add.reduceat(
                row.take(ngram_cols).sum(axis=0), sizes_to_offsets(sizes)[:-1]
            )
            for row in model.vectors
        )
        return np.stack([*model.vectors.take(word_cols, axis=1), *sums], axis=1)

    def move_vectors(
        self, model: ToxicityModel, word_ids: np.ndarray, delta: np.ndarray
    ) -> None:
        """Propagate an update of the :meth:`features` output to the embeddings, scaled down across a word's n-grams."""
        word_cols, ngram_cols, sizes = self._columns(model, word_ids)
        for row, word_delta, ngram_delta in zip(model.vectors, *np.split(delta.T, 2)):
            np.add.at(row, word_cols, word_delta)
            for columns in ngram_cols:
                np.add.at(
                    row,
                    columns,
                    np.repeat(
                        ngram_delta / np.float32(len(ngram_cols) * sizes) ** 2, sizes
                    ),
                )
        model.vectors[:, _PADDING_BUCKET] = 0

    def _columns(
        self, model: ToxicityModel, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.words.lengths[word_ids]
        ngram_buckets = self.ngram_buckets.take(
            concat_ranges(self.words.edges[word_ids], sizes), axis=1
        )
        return (
            model.columns.take(self.word_buckets[word_ids]),
            model.columns.take(ngram_buckets),
            sizes,
        )


class _Windows:
    """Sliding windows covering all tokens of each text. The last window is aligned to the end of its text."""

    def __init__(self, words: Words, window: int, stride: int):
        n_tokens = np.diff(words.bounds)
        max_start = np.maximum(n_tokens - window, 0)
        counts = np.where(n_tokens > 0, 1 - (-max_start // stride), 0)
        self.text = np.repeat(np.arange(words.n_texts), counts)
        self.start = words.bounds[self.text] + np.minimum(
            concat_ranges(0, counts) * stride, max_start[self.text]
        )
        self.size = np.minimum(n_tokens, window)[self.text]
        self._firsts = sizes_to_offsets(counts)[:-1][counts > 0]

    def tokens(self, batch: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index at each (step, window) and a mask that is false for padding."""
        steps = np.arange(self.size[batch].max())[:, None]
        mask = steps < self.size[batch]
        return self.start[batch] + steps * mask, mask

    def logits(self, network: recurrent.Weights, get_features) -> np.ndarray:
        """Compute the logit of every window, using ``get_features`` to map token indices to features."""
        logits = np.empty(len(self.text))
        for batch_start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            tokens, mask = self.tokens(batch)
            logits[batch] = recurrent.forward(
                network, get_features(tokens).mT, mask
            ).logits
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words. Ties go to the first window."""
        return np.lexsort((-scores, self.text))[self._firsts]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = 5_000,
    max_bytes: int = 18 * 2**20,
    window: int = 96,
    stride: int = 80,
    hidden: int = 8,
    phases: int = 3,
    updates: int = 50,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` maps ``doc_id`` to the column named by ``label``: 1 for toxic, 0 for clean. Each of the ``phases``
    reselects the worst windows and takes ``updates`` gradient steps. If the training sample has no words, the model
    scores 0.5 for any text that has words.
    """
    if not 0 < stride <= window:
        raise ValueError("The stride must be positive and no longer than the window")
    sample = collect_balanced_sample(docs, labels, label, max_rows, max_bytes)
    is_toxic = sample.has_label(1)
    words = Words.of(sample.texts, folded_letters())
    lookup = _EmbeddingLookup(words)
    windows = _Windows(words, window, stride)
    rng = np.random.default_rng(seed)
    network = recurrent.init_weights(_NUM_FEATURES, hidden, rng)
    model = ToxicityModel(
        network, *_init_embeddings(_pretrain(lookup, is_toxic)), window, stride
    )
    if not words.n_words:
        network["output"][:] = 0
        return model

    def score_windows(phase: int) -> np.ndarray:
        features = lookup.features(model, np.arange(words.n_words))
        if phase:
            return windows.logits(network, lambda tokens: features[words.ids[tokens]])
        prefix_sums = np.concatenate(
            [[0], np.cumsum(features.sum(axis=1)[words.ids], dtype=np.float64)]
        )
        return prefix_sums[windows.start + windows.size] - prefix_sums[windows.start]

    optimizer = recurrent.Adam(network)
    for phase in range(phases):
        worst_windows = windows.worst(score_windows(phase))
        for update in range(updates):
            batch = rng.choice(worst_windows, _WINDOWS_PER_UPDATE)
            tokens, mask = windows.tokens(batch)
            word_ids = words.ids[tokens.ravel()]
            output = recurrent.forward(
                network,
                lookup.features(model, word_ids).reshape(*tokens.shape, -1).mT,
                mask,
                True,
            )
            d_logits = (
                recurrent.sigmoid(output.logits) - is_toxic[windows.text[batch]]
            ) / len(batch)
            gradients, d_features = recurrent.backward(network, output, d_logits)
            step_size = learning_rate * (
                1 - (phase * updates + update) / (phases * updates)
            )
            optimizer.step(gradients, step_size)
            lookup.move_vectors(
                model,
                word_ids,
                d_features.mT.reshape(-1, _NUM_FEATURES) * (-step_size * len(batch)),
            )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 or 0) and the worst window's code point span ``worst_start:worst_end``.

    Rows are scored independently, without a shuffle and without truncating ``text``. A text that is null or has no
    letters gets a score of 0 and the span 0:0. Existing columns with these names are replaced.
    Each text is loaded whole, so task memory grows with the longest text.
    """
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _predict_batch(texts, model),
        _PREDICTION_SCHEMA,
    )
    scored = (
        repartition_if_small(docs)
        .select(pack_payload(), predict_udf("text").alias("verdict"))
        .select("*", "verdict.*")
    )
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return unpack_payload(scored, "score", "predicted", "worst_start", "worst_end")


def _predict_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = Words.of(texts, folded_letters())
    lookup = _EmbeddingLookup(words)
    windows = _Windows(words, model.window, model.stride)
    features = lookup.features(model, np.arange(words.n_words))
    logits = windows.logits(
        model.network, lambda tokens: features.take(words.ids.take(tokens), axis=0)
    )
    worst = windows.worst(logits)
    text_ids = windows.text[worst]
    first = windows.start[worst]
    last = windows.start[worst] + windows.size[worst] - 1
    scores = np.zeros(words.n_texts)
    spans = np.zeros((2, words.n_texts), np.int64)
    scores[text_ids] = recurrent.sigmoid(logits[worst])
    spans[:, text_ids] = (
        words.starts[first],
        words.starts[last] + words.lengths[words.ids[last]],
    )
    return pa.StructArray.from_arrays(
        [scores, *spans], ["score", "worst_start", "worst_end"]
    )


def _pretrain(lookup: _EmbeddingLookup, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a noisy-OR weight per bucket, where a text is clean with probability ``exp(-sum)`` over its distinct words.

    The penalized likelihood is concave and is maximized with multiplicative gradient updates. A word that only
    co-occurs with toxic words gains no weight, since they already explain its texts. Weights are normalized so that
    the highest word weight is 1.
    """
    words, n_buckets = lookup.words, 2**_BUCKET_BITS
    unique_texts = np.array(_deduplicate_texts(words, is_toxic), np.int32)
    unique_words = [
        np.unique(words.ids[words.bounds[text_id] : words.bounds[text_id + 1]])
        for text_id in unique_texts
    ]
    text_ids = np.repeat(unique_texts, list(map(len, unique_words)))
    word_ids = np.concatenate([unique_texts[:0], *unique_words])
    n_clean = np.bincount(word_ids[~is_toxic[text_ids]], minlength=words.n_words)
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]

    vocab_ids = np.arange(words.n_words, dtype=np.int32)
    buckets = np.concatenate([lookup.word_buckets, *lookup.ngram_buckets])
    bucket_words = np.concatenate(
        [vocab_ids, *len(_NGRAM_SIZES) * [np.repeat(vocab_ids, words.lengths + 1)]]
    )
    buckets, bucket_words = (
        buckets[buckets < n_buckets],
        bucket_words[buckets < n_buckets],
    )
    cost = np.bincount(buckets, n_clean[bucket_words], n_buckets) + _LASSO
    weights = np.full(n_buckets, 1e-5)
    for _ in range(_PRETRAINING_STEPS):
        word_weights = np.bincount(bucket_words, weights[buckets], words.n_words)
        p_clean = np.exp(-_LEAK - np.bincount(text_ids, word_weights[word_ids]))
        word_gradients = np.bincount(
            word_ids, (p_clean / (1 - p_clean))[text_ids], words.n_words
        )
        gain = np.bincount(buckets, word_gradients[bucket_words], n_buckets)
        weights *= np.sqrt(np.minimum(gain / (cost + _RIDGE * weights), 4))
        weights[weights < 1e-6] = 0
        buckets, bucket_words = (
            buckets[is_active := weights[buckets] > 0],
            bucket_words[is_active],
        )
    return weights / max(word_weights.max(initial=0), 1e-3)


def _init_embeddings(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial embeddings and the bucket-to-column map.

    Shared embeddings start at zero, and the padding embedding stays at zero.
    """
    informative = np.flatnonzero(weights)
    columns = np.arange(len(weights) + 1, dtype=np.int32) >> (
        _BUCKET_BITS - _SHARED_BITS
    )
    columns[informative] = _PADDING_BUCKET + 1 + np.arange(len(informative))
    first_row = np.concatenate(
        [np.zeros(_PADDING_BUCKET + 1), _MAX_INPUT_STRENGTH * weights[informative]],
        dtype=np.float32,
    )
    return np.tile(first_row, (_VECTOR_SIZE, 1)), columns


def _deduplicate_texts(words: Words, is_toxic: np.ndarray) -> list[int]:
    """Return the indices of texts that are not near-duplicates of an earlier text with the same label.

    Texts are compared by a sketch of their 16 smallest bigram hashes. Without deduplication, every rare word in a
    frequently copied toxic text would look toxic.
    """
    first_text_by_hash, unique_texts = {}, []
    for text_id, label in enumerate(is_toxic.tolist()):
        hashes = words.hashes[
            words.ids[words.bounds[text_id] : words.bounds[text_id + 1]]
        ]
        sketch = np.sort(mix_hash32(hashes[1:] ^ mix_hash32(hashes[:-1])))[:16].tolist()
        matches = [
            first_text_by_hash.setdefault((label, bigram_hash), text_id)
            for bigram_hash in sketch
        ]
        if all(
            match_id == text_id or 2 * matches.count(match_id) <= len(matches)
            for match_id in matches
        ):
            unique_texts.append(text_id)
    return unique_texts

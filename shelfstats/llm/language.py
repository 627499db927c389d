"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages written in that script, and naive Bayes over its character
n-grams scores them. Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each language
switch, so that a quoted sentence starts a new span but an isolated loanword does not.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfstats.llm.payload import unpack_payload, pack_payload
from shelfstats.llm.tasks import (
    CHUNK_BYTES,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
)
from shelfstats.llm.sampling import collect_balanced_sample
from shelfstats.llm.words import Words, folded_letters
from shelfstats.sources.sizes import repartition_if_small

UNDETERMINED = "und"

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

_HASH_BITS = 17
_NGRAM_SIZES = (1, 3, 4)
# Minimum fraction of a language's words that must use a script for it to count as one of that language's scripts.
_MIN_SCRIPT_SHARE = 0.02
# Score for a word in a script that the language does not use. It outweighs any switch penalty.
_EXCLUDED_SCORE = -1e4
_BLOCK_TOKENS = 512
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, n-gram bucket log probabilities and script bitmasks."""

    languages: list[str]
    priors: np.ndarray
    ngram_scores: np.ndarray
    scripts: np.ndarray


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    *,
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Train on the languages in ``label_col``, using at most ``max_rows`` documents and ``max_bytes`` of text.

    Unlabelled rows are skipped, as are languages whose sampled texts contain no letters.
    """
    sample = collect_balanced_sample(docs, docs, label_col, max_rows, max_bytes)
    words = Words.of(sample.texts, folded_letters())
    ngrams = words.ngram_buckets(_NGRAM_SIZES, _HASH_BITS)
    word_scripts = _detect_scripts(words)
    token_languages = sample.targets[words.text_of_token]
    language_ids = np.unique(token_languages)

    ngram_probs = np.zeros((len(language_ids), 2**_HASH_BITS + 1), np.float32)
    scripts = np.zeros(len(language_ids), np.int32)
    for row, language in enumerate(language_ids):
        word_counts = np.bincount(
            words.ids[token_languages == language], minlength=words.n_words
        )
        ngram_counts = sum(
            np.bincount(
                buckets, np.repeat(word_counts, words.lengths + 1), 2**_HASH_BITS + 1
            )
            for buckets in ngrams
        )
        ngram_probs[row, :-1] = ngram_counts[:-1] / ngram_counts[:-1].sum()
        script_bits = 1 << np.arange(len(SCRIPT_RANGES))
        scripts[row] = sum(
            bit
            for bit in script_bits
            if word_counts[word_scripts & bit > 0].sum()
            >= _MIN_SCRIPT_SHARE * word_counts.sum()
        )
    # Smooth towards the mean of all languages to bound the influence of any single n-gram, even with a small sample.
    smoothed_probs = (
        ngram_probs + 0.01 * ngram_probs.sum(axis=0) / max(len(language_ids), 1) + 1e-8
    )
    class_sizes = sample.class_sizes[language_ids]
    language_names = [str(sample.classes[language]) for language in language_ids]
    return LanguageModel(
        language_names,
        np.log(class_sizes / max(class_sizes.sum(), 1)),
        np.log(smoothed_probs),
        scripts,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, which lists each span's ``start:end`` code points and ``lang``.

    ``lang_pred`` is the language whose spans contain the most letters, weighting each span by its label probability,
    and ``score`` is that weighted count as a fraction of all letters. Ties go to the language that sorts first. Texts
    that are null or have no letters get ``und``, score 0 and no spans, as do all texts if the model has no languages.
    Rows are labelled independently, without a shuffle, and existing columns with these names are replaced.
    Each text is loaded whole, so task memory grows with the longest text.
    """
    # Each chunk holds a score per token and language, so use smaller chunks when there are many languages.
    chunk_bytes = CHUNK_BYTES * 8 // max(len(model.languages), 8)
    identify_udf = make_text_udf(
        docs.sparkSession,
        partial(_identify_batch, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    predictions_df = (
        repartition_if_small(docs)
        .select(pack_payload(), identify_udf("text").alias("found"))
        .select("*", "found.*")
    )
    return unpack_payload(predictions_df, "lang_pred", "score", "spans")


def viterbi_decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the Viterbi paths of a batch of texts and return each span's start token and language, in order.

    ``scores`` is indexed by (language, token), and text ``i`` covers tokens ``bounds[i]:bounds[i + 1]``.
    """
    lattice = _build_viterbi_lattice(scores, bounds, penalty)
    has_tokens = np.diff(bounds) > 0
    # A path switches into a language right after the last token where it trailed the best by more than the penalty.
    switch_points = np.concatenate([[-1], np.flatnonzero(lattice < -penalty)])
    span_starts = [np.zeros(0, int)]
    span_languages = [np.zeros(0, int)]
    text_start = bounds[:-1][has_tokens]
    span_end = bounds[1:][has_tokens]
    while len(span_end):
        language = lattice[:, span_end - 1].argmax(axis=0)
        row_offset = language * lattice.shape[1]
        span_start = np.maximum(
            switch_points[np.searchsorted(switch_points, row_offset + span_end - 1) - 1]
            + 1
            - row_offset,
            text_start,
        )
        span_starts.append(span_start)
        span_languages.append(language)
        text_start, span_end = (
            text_start[span_start > text_start],
            span_start[span_start > text_start],
        )
    sort_order = np.argsort(np.concatenate(span_starts))
    return (
        np.concatenate(span_starts)[sort_order],
        np.concatenate(span_languages)[sort_order],
    )


def _build_viterbi_lattice(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score for each (language, token), relative to the best path to that token.

    Texts are split into blocks that are processed together, each initialized as if it started the text. Carried-over
    scores are clamped at ``-penalty``, so the effect of a block's initial state fades quickly. A block is recomputed
    until its initial state matches the final state of the previous block.
    """
    n_blocks = -(-np.diff(bounds) // _BLOCK_TOKENS)
    block_index = concat_ranges(0, n_blocks)
    block_starts = np.repeat(bounds[:-1], n_blocks) + block_index * _BLOCK_TOKENS
    block_sizes = np.diff(np.append(block_starts, bounds[-1]))
    continuation_blocks = np.flatnonzero(block_index)
    lattice = np.empty_like(scores)
    initial_states = np.zeros((len(scores), len(block_starts)), scores.dtype)
    stale_blocks = np.arange(len(block_starts))
    while len(stale_blocks):
        longest_first = stale_blocks[np.argsort(-block_sizes[stale_blocks])]
        # Order tokens by position within their block, so each step of the recurrence is vectorized across blocks.
        active_counts = np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes[longest_first[0]])
        )
        tokens = block_starts[longest_first][
            concat_ranges(0, active_counts)
        ] + np.repeat(np.arange(len(active_counts)), active_counts)
        states = scores.take(tokens, axis=1)
        prev_state = initial_states[:, longest_first]
        for start, width in zip(
            sizes_to_offsets(active_counts).tolist(), active_counts.tolist()
        ):
            state = states[:, start : start + width]
            state += np.maximum(prev_state[:, :width], -penalty)
            state -= np.maximum.reduce(state)
            prev_state = state
        lattice[:, tokens] = states
        final_states = np.maximum(
            lattice[:, block_starts[continuation_blocks] - 1], -penalty
        )
        stale_blocks = continuation_blocks[
            (final_states != initial_states[:, continuation_blocks]).any(axis=0)
        ]
        initial_states[:, continuation_blocks] = final_states
    return lattice


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, folded_letters())
    is_letter = np.strings.isalpha(words.spelling[:-1].view("U1"))
    letters_per_token = words.by_word(np.add, is_letter.astype(np.int32)).take(
        words.ids
    )
    letters_per_text = words.sum_by_text(letters_per_token)

    weighted_counts = np.zeros((words.n_texts, len(model.languages) + 1))
    first_token = last_token = language = np.zeros(0, int)
    if model.languages and words.n_words:
        scores = _score_words(words, model).take(words.ids, axis=1)
        scores[:, words.bounds[:-1][np.diff(words.bounds) > 0]] += model.priors[:, None]
        first_token, language = viterbi_decode_spans(scores, words.bounds, penalty)
        last_token = np.append(first_token[1:], len(words.ids)) - 1
        span_scores = np.add.reduceat(scores, first_token, axis=1, dtype=np.float64)
        exp_scores = np.exp(span_scores - span_scores.max(axis=0))
        confidence = exp_scores[language, np.arange(len(first_token))] / exp_scores.sum(
            axis=0
        )
        np.add.at(
            weighted_counts,
            (words.text_of_token[first_token], language + 1),
            confidence * np.add.reduceat(letters_per_token, first_token),
        )
        first_token, last_token, language = np.stack(
            [first_token, last_token, language]
        )[:, letters_per_text[words.text_of_token[first_token]] > 0]

    language_names = pa.array([UNDETERMINED, *model.languages])
    span_ends = words.starts[last_token] + words.lengths[words.ids[last_token]]
    spans = [
        words.starts[first_token].astype(np.int64),
        span_ends,
        language_names.take(language + 1),
    ]
    spans = pa.StructArray.from_arrays(spans, ["start", "end", "lang"])
    columns = [
        language_names.take(weighted_counts.argmax(axis=1)),
        np.minimum(weighted_counts.max(axis=1) / np.maximum(letters_per_text, 1), 1),
        pa.ListArray.from_arrays(
            np.searchsorted(first_token, words.bounds).astype(np.int32), spans
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return the log probability of each (language, distinct word), relative to the word's best candidate."""
    matches_script = (model.scripts[:, None] & _detect_scripts(words)) > 0
    is_candidate = matches_script | ~matches_script.any(axis=0)
    ngrams = words.ngram_buckets(_NGRAM_SIZES, _HASH_BITS)
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        log_likelihood = words.by_word(
            np.add,
            sum(model.ngram_scores[language].take(buckets) for buckets in ngrams),
        )
        scores[language] = np.where(
            is_candidate[language], log_likelihood / len(ngrams), -np.inf
        )
    return np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE)


def _detect_scripts(words: Words) -> np.ndarray:
    """Return a bitmask of the scripts used in each distinct word."""
    script_lookup = np.zeros(int(words.spelling.max()) + 1, np.int32)
    for bit, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            script_lookup[first : last + 1] = 1 << bit
    return words.by_word(np.bitwise_or, script_lookup.take(words.spelling[:-1]))

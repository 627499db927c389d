"""Detect passages that documents share with a benchmark, so that a model is not trained on its evaluation data.

Texts are tokenized into words: runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Each n-gram
of ``window`` words in a benchmark item is a pattern, and a shorter item is a single pattern. The tasks that read the
documents search them for all patterns at once (see ``wu_manber``).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.payload import PAYLOAD, unpack_payload, pack_payload
from shelfstats.llm.tasks import (
    CHUNK_BYTES,
    to_binary_array,
    split_into_blocks,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    make_text_udf,
)
from shelfstats.llm.wu_manber import PatternSet
from shelfstats.operators.skew import skew_join, scan, total
from shelfstats.sources.scratch import materialize
from shelfstats.sources.sizes import repartition_if_small

NGRAM_SIZE = 10
SHARD_BYTES = 4 * 2**20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_WORD_SEPARATOR_PATTERN = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")
_UNKNOWN_WORD = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Annotate each document (``doc_id``, ``text``) with its overlap with a benchmark (``item_id``, ``text``).

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a match. ``spans`` are the runs of
    matched words, as zero-based, half-open ranges of words (``first_word``, ``end_word``) and code points (``start``,
    ``end``). ``item_ids`` lists the matched items as sorted strings. Existing columns with these names are replaced.

    A null text has no words, duplicate documents are preserved, and ``doc_id`` may be null. Items that share an id
    count as one. An item with a null id still matches but is not listed. An empty benchmark matches nothing.
    Each task needs about 30 times ``block_bytes`` of memory on top of the texts; longer texts are searched in blocks.

    A benchmark of up to ``shard_bytes`` is sent to every task, and no documents are shuffled. A larger one is split
    into shards of that size plus one item. Each shard requires a pass over the documents, and the matches are joined.
    """
    if min(window, block_bytes) < 1:
        raise ValueError(
            f"window and block_bytes must be at least 1, not {window} and {block_bytes}"
        )

    def match_shard(shard: DataFrame) -> Column:
        matcher = _Matcher.of(shard.toArrow(), window, block_bytes)
        return make_text_udf(
            docs.sparkSession, matcher.findings, _MATCHES_SCHEMA, block_bytes
        )("text").alias("found")

    docs, (first_shard, *other_shards) = repartition_if_small(docs), _shard_benchmark(
        benchmark, shard_bytes
    )
    if not other_shards:
        result = docs.select(pack_payload(), match_shard(first_shard)).select(
            PAYLOAD, "found.*"
        )
    else:
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        shard_results = (
            docs.select(digest, match_shard(shard)).select("digest", "found.*")
            for shard in other_shards
        )
        matches = (
            materialize(df.filter(F.size("spans") > 0).dropDuplicates(["digest"]))
            for df in shard_results
        )
        result = docs.select(pack_payload(), "doc_id", digest, match_shard(first_shard))
        result = _merge_shard_matches(result, reduce(DataFrame.union, matches))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return unpack_payload(
        result.withColumn("n_hit", n_hit), "n_words", "n_hit", "spans", "item_ids"
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` returned by :func:`find_contamination` from the text. A null text stays null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    text_bytes = F.octet_length("text")
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        text_bytes > 0
    )
    if (items.agg(F.sum(text_bytes)).first()[0] or 0) <= shard_bytes:
        return [items]
    sharded = scan(
        items, [], [F.xxhash64("item_id", "text")], bytes_before=total(text_bytes)
    )
    sharded = materialize(
        sharded.withColumn("shard", F.floor(F.col("bytes_before") / shard_bytes))
    )
    shard_ids = sharded.agg(F.collect_set("shard")).first()[0]
    return [
        sharded.filter(F.col("shard") == shard_id).select(*items.columns)
        for shard_id in sorted(shard_ids)
    ]


def _merge_shard_matches(docs: DataFrame, shard_matches: DataFrame) -> DataFrame:
    """Merge each document's matches with ``shard_matches``, which has at most one row per text digest and shard."""
    array_cols = ("spans", "item_ids")
    by_digest = shard_matches.groupBy("digest").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
    )
    merged = {
        name: F.sort_array(F.concat(f"found.{name}", F.coalesce(name, F.array())))
        for name in array_cols
    }
    return (
        skew_join(docs, by_digest, "digest", spread_by="doc_id")
        .withColumns(merged)
        .withColumns(
            {
                "spans": _merge_overlapping_spans(F.col("spans")),
                "item_ids": F.array_distinct("item_ids"),
            }
        )
        .select(PAYLOAD, "found.n_words", *array_cols)
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        return (
            F.when(span["end_word"] <= last["end_word"], acc)
            .when(
                span["first_word"] <= last["end_word"],
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(spans, F.array().cast(_SPANS_SCHEMA), merge_span)


@dataclass(frozen=True)
class _Split:
    """A batch of texts tokenized into words. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.

    ``spaced`` holds the text bytes, with zeros between words and around each text. ``text_starts``, ``starts`` and
    ``ends`` are offsets into it.
    """

    spaced: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Split":
        data, offsets = get_bytes_and_offsets(texts)
        spaced = np.frombuffer(
            np.insert(data, offsets, 0).tobytes().translate(_WORD_BYTE_TABLE), np.uint8
        )
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        starts, ends = (np.flatnonzero(np.diff(spaced != 0)) + 1).reshape(-1, 2).T
        return cls(
            spaced, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def words(self) -> pa.Array:
        return to_binary_array(
            self.spaced[self.spaced != 0], sizes_to_offsets(self.ends - self.starts)
        )

    def code_points(
        self, offsets: np.ndarray, text_idx: np.ndarray | int = 0
    ) -> np.ndarray:
        """Convert byte offsets in ``spaced`` to code point offsets within the texts given by ``text_idx``."""
        continuations = np.flatnonzero(self.spaced & 0xC0 == 0x80)
        base = self.text_starts[text_idx]
        return (
            offsets
            - base
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, base)
            )
        )


@dataclass(frozen=True)
class _Windows:
    """The n-gram patterns of one length. Pattern ``p`` occurs in the items ``items[bounds[p]:bounds[p + 1]]``."""

    patterns: PatternSet
    bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, starts: np.ndarray, length: int, items: np.ndarray
    ) -> "_Windows":
        ngrams = sliding_window_view(word_ids, length)[starts]
        distinct, pattern_ids = np.unique(
            ngrams.view(f"V{length * word_ids.itemsize}").ravel(), return_inverse=True
        )
        pattern_ids, items = _distinct_pairs(pattern_ids, items)
        patterns = PatternSet.of(distinct.view(word_ids.dtype).reshape(-1, length))
        return cls(
            patterns, sizes_to_offsets(np.bincount(pattern_ids)), items.astype(np.int32)
        )

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        return self.items[
            concat_ranges(
                self.bounds[pattern_ids],
                self.bounds[pattern_ids + 1] - self.bounds[pattern_ids],
            )
        ]


@dataclass(frozen=True)
class _Matcher:
    """Matches texts against one benchmark shard.

    Each pattern length has its own tables, so a short item does not reduce the Wu-Manber shifts of longer patterns.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    by_length: list[_Windows]
    block_bytes: int

    @classmethod
    def of(cls, items: pa.Table, window: int, block_bytes: int) -> "_Matcher":
        ids = items["item_id"].combine_chunks()
        tokens = _Split.of(items["text"].combine_chunks())
        item_ids = ids.unique().sort()
        words = tokens.words().dictionary_encode()
        item_idx = pc.index_in(ids, item_ids).to_numpy()
        n_words = np.diff(tokens.bounds)
        lengths = np.minimum(n_words, window)
        by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            starts = concat_ranges(tokens.bounds[:-1], n_windows)
            window_items = np.repeat(item_idx, n_windows)
            by_length.append(
                _Windows.of(words.indices.to_numpy(), starts, length, window_items)
            )
        return cls(words.dictionary, item_ids, by_length, block_bytes)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return one row of matches per text. The input must fit in one block or be a single longer text."""
        if len(get_bytes_and_offsets(texts)[0]) > self.block_bytes:
            return self._findings_in_blocks(
                split_into_blocks(texts, _WORD_SEPARATOR_PATTERN, self.block_bytes)
            )
        tokens = _Split.of(texts)
        (text_idx, starts, ends), item_pairs = self._search(
            self._symbols(tokens), tokens.bounds
        )
        char_offsets = tokens.code_points(
            np.stack([tokens.starts[starts], tokens.ends[ends - 1]]), text_idx
        )
        spans = np.vstack(
            [
                starts - tokens.bounds[text_idx],
                ends - tokens.bounds[text_idx],
                char_offsets,
            ]
        )
        return self._rows(np.diff(tokens.bounds), text_idx, spans, item_pairs)

    def _findings_in_blocks(self, blocks: list[pa.Array]) -> pa.Array:
        """Search a long text block by block, carrying over trailing words so a match can span any number of blocks."""
        n_overlap = max(
            (windows.patterns.length - 1 for windows in self.by_length), default=0
        )
        words = np.zeros((3, 0), int)
        item_pairs = np.zeros((2, 0), int)
        block_spans = []
        n_words = 0
        n_chars = 0
        for tokens in map(_Split.of, blocks):
            new_words = np.vstack(
                [
                    self._symbols(tokens),
                    n_chars
                    + tokens.code_points(np.stack([tokens.starts, tokens.ends])),
                ]
            )
            word_ids, char_starts, char_ends = words = np.hstack(
                [words[:, max(words.shape[1] - n_overlap, 0) :], new_words]
            )
            n_words = n_words + new_words.shape[1]
            n_chars = n_chars + tokens.code_points(len(tokens.spaced) - 1)
            (_, starts, ends), block_pairs = self._search(
                word_ids, np.array([0, len(word_ids)])
            )
            first_word = n_words - len(word_ids)
            block_spans.append(
                np.stack(
                    [
                        first_word + starts,
                        first_word + ends,
                        char_starts[starts],
                        char_ends[ends - 1],
                    ]
                )
            )
            item_pairs = np.stack(
                _distinct_pairs(*np.hstack([item_pairs, block_pairs]))
            )
        starts, ends, char_starts, char_ends = np.hstack(block_spans)
        text_idx = np.zeros(len(starts), int)
        start_idx, end_idx = _find_run_boundaries(starts, ends, text_idx)
        spans = np.stack(
            [
                starts[start_idx],
                ends[end_idx],
                char_starts[start_idx],
                char_ends[end_idx],
            ]
        )
        return self._rows(np.array([n_words]), text_idx[start_idx], spans, item_pairs)

    def _symbols(self, tokens: _Split) -> np.ndarray:
        return (
            pc.index_in(tokens.words(), self.vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )

    def _search(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, start word, end word) of each run of matched words, and the sorted (text, item) pairs."""
        matches = [np.zeros((3, 0), int)]
        item_pairs = [np.zeros((2, 0), int)]
        for windows in self.by_length:
            starts, pattern_ids = windows.patterns.search(word_ids)
            ends = starts + windows.patterns.length
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            in_one_text = ends <= bounds[text_idx + 1]
            matches.append(np.stack([text_idx, starts, ends])[:, in_one_text])
            item_pairs.extend(
                _iter_text_item_pairs(
                    windows, text_idx[in_one_text], pattern_ids[in_one_text]
                )
            )
        text_idx, starts, ends = np.hstack(matches)
        start_idx, end_idx = _find_run_boundaries(starts, ends, text_idx)
        runs = np.stack([text_idx[start_idx], starts[start_idx], ends[end_idx]])
        return runs, np.stack(_distinct_pairs(*np.hstack(item_pairs)))

    def _rows(
        self,
        n_words: np.ndarray,
        span_text_idx: np.ndarray,
        spans: np.ndarray,
        item_pairs: np.ndarray,
    ) -> pa.Array:
        def group_by_text(text_idx: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(n_words) + 1)), values
            )

        item_text_idx, item_idx = item_pairs[
            :, item_pairs[1] < len(self.item_ids) - self.item_ids.null_count
        ]
        fields = {
            "n_words": n_words,
            "spans": group_by_text(
                span_text_idx, pa.StructArray.from_arrays(list(spans), _SPAN_FIELDS)
            ),
            "item_ids": group_by_text(item_text_idx, self.item_ids.take(item_idx)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_run_boundaries(
    starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``starts:ends`` ranges that start and end each maximal merged run within a text."""
    by_start = np.argsort(starts)
    by_end = np.argsort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[by_start[1:]] > ends[by_end[:-1]]) | (
        text_idx[by_start[1:]] != text_idx[by_start[:-1]]
    )
    return by_start[is_run_start], by_end[np.roll(is_run_start, -1)]


def _iter_text_item_pairs(
    windows: _Windows, text_idx: np.ndarray, pattern_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (text, item) pairs one text at a time, since a passage shared by many items multiplies the pair count."""
    text_idx, pattern_ids = _distinct_pairs(text_idx, pattern_ids)
    matched_texts, group_starts = np.unique(text_idx, return_index=True)
    for text, text_pattern_ids in zip(
        matched_texts, np.split(pattern_ids, group_starts[1:])
    ):
        yield np.stack(
            np.broadcast_arrays(text, np.unique(windows.items_of(text_pattern_ids)))
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) * 2**32 + right), 2**32)

"""Vectorized tokenization and hashed character n-grams for a batch of texts, stored as flat arrays.

Words repeat often in natural text, so the models compute features once per distinct word in a
batch and then map them back to the individual occurrences (tokens).
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfstats.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)

# Odd multipliers from Fibonacci hashing and the MurmurHash3 finalizer.
_GOLDEN = np.uint32(0x9E3779B1)
_MIX_A = np.uint32(0x85EBCA6B)
_MIX_B = np.uint32(0xC2B2AE35)
# Cased letters and the combining marks of all scripts lie in Unicode's first two planes.
_BMP_AND_SMP_SIZE = 0x20000


@cache
def visible_characters() -> np.ndarray:
    """Return a character map that splits on whitespace only, preserving case and punctuation."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * ~np.strings.isspace(code_points.view("U1"))


@cache
def folded_letters() -> np.ndarray:
    """Return a character map that lowercases letters, keeps combining marks and splits on everything else."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    char_map = code_points * np.strings.isalpha(code_points.view("U1"))
    char_map[:_BMP_AND_SMP_SIZE] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
        for character in map(chr, range(_BMP_AND_SMP_SIZE))
    ]
    return char_map


def mix_hash32(values: np.ndarray) -> np.ndarray:
    """Hash 32-bit values so that every output bit depends on every input bit. Zero maps to zero."""
    values = (values ^ (values >> 16)) * _MIX_A
    values = (values ^ (values >> 13)) * _MIX_B
    return values ^ (values >> 16)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, dictionary-encoded against its vocabulary of distinct words.

    Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``. Token ``t`` has word ID ``ids[t]`` and starts at code point
    ``starts[t]`` of its text. The code points of word ``w`` are stored in ``spelling``, between the zero delimiters
    at ``edges[w]`` and ``edges[w + 1]``.
    """

    bounds: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    spelling: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, char_map: np.ndarray) -> "Words":
        """Tokenize texts with ``char_map``, which maps each code point to its normalized form, or 0 for a delimiter."""
        chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
        counts, starts, tokens = zip(
            *(
                _tokenize(chunk, char_map)
                for chunk in chunks or [pa.array([], pa.string())]
            )
        )
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        vocab_bytes, byte_offsets = get_bytes_and_offsets(encoded.dictionary)
        code_points = np.concatenate(
            [np.zeros(1, np.uint32), vocab_bytes.view(np.uint32)]
        )
        token_offsets = sizes_to_offsets(np.concatenate(counts))
        return cls(
            token_offsets,
            encoded.indices.to_numpy(),
            np.concatenate(starts),
            code_points,
            byte_offsets // 4,
        )

    @property
    def n_texts(self) -> int:
        """The number of texts in the batch."""
        return len(self.bounds) - 1

    @property
    def n_words(self) -> int:
        """The number of distinct words in the batch."""
        return len(self.edges) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of code points in each distinct word."""
        return np.diff(self.edges) - 1

    @cached_property
    def text_of_token(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(self.n_texts, dtype=np.int32), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 32-bit hash of each distinct word."""
        return mix_hash32(
            self.by_word(
                np.bitwise_xor, mix_hash32(self.spelling[:-1] * _GOLDEN + self._room)
            )
        )

    def ngram_buckets(self, sizes: Sequence[int], bits: int) -> list[np.ndarray]:
        """Return, for each size, the hash bucket of the character n-gram starting at each position of ``spelling``.

        A word's n-grams include its zero delimiters. Positions where no n-gram fits get the sentinel bucket ``2**bits``.
        """
        padded = np.concatenate([self.spelling, np.zeros(max(sizes), np.uint32)])
        hashes = np.ones(len(self._room), np.uint32)
        buckets = []
        for size in range(1, max(sizes) + 1):
            hashes = (hashes ^ (hashes >> 15)) * _MIX_A + padded[
                size - 1 : size - 1 + len(hashes)
            ]
            if size in sizes:
                buckets.append(
                    np.where(
                        self._room >= size,
                        (hashes * _GOLDEN) >> (32 - bits),
                        np.intp(2**bits),
                    )
                )
        return buckets

    def by_word(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce one value per position of ``spelling`` to one value per distinct word."""
        return reducer.reduceat(values, self.edges[:-1])

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.text_of_token, values, self.n_texts)

    @cached_property
    def _room(self) -> np.ndarray:
        """The maximum length of an n-gram starting at each position of ``spelling``."""
        word_ends = np.repeat(self.edges[1:].astype(np.uint32), self.lengths + 1)
        return word_ends + 1 - np.arange(len(word_ends), dtype=np.uint32)


def _tokenize(
    texts: pa.Array, char_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the token count per text, and each token's start offset and zero-terminated code points."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    joined = np.insert(data, byte_offsets, 0).tobytes().decode(errors="replace")
    code_points = char_map.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    in_token = code_points != 0
    token_starts = np.flatnonzero(in_token[1:] & ~in_token[:-1])
    packed = code_points[1:][in_token[1:] | in_token[:-1]]
    text_starts = sizes_to_offsets(_count_code_points(texts) + 1)
    counts = np.diff(np.searchsorted(token_starts, text_starts))
    tokens = to_binary_array(
        packed, np.concatenate([[0], np.flatnonzero(packed == 0) + 1])
    )
    return (
        counts,
        (token_starts - np.repeat(text_starts[:-1], counts)).astype(np.int32),
        tokens,
    )


def _count_code_points(texts: pa.Array) -> np.ndarray:
    """Count the code points in each text.

    Spark does not validate UTF-8, so an invalid byte sequence is counted as one replacement character.
    """
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return np.array(
            [
                len(raw.decode(errors="replace"))
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return pc.utf8_length(texts).to_numpy()

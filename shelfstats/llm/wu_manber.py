"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of word IDs.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The search hashes only the last block of
symbols in the current window, and the shift table gives the distance that can safely be skipped. On a zero shift, the
block's hash selects a bucket of patterns, a prefix hash filters it, and the remaining candidates are compared in full.
"""

from dataclasses import dataclass

import numpy as np

from shelfstats.llm.tasks import concat_ranges

BLOCK = 3
# Symbols per stripe. Each stripe of the sequence has its own cursor, and all cursors advance in one vectorized step.
STRIPE = 128

_SLOTS_PER_PATTERN = 16
_FIBONACCI = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PatternSet:
    """A matrix of distinct patterns, one per row, and their lookup tables.

    Each entry of ``keys`` packs a pattern's suffix hash into the high 32 bits and its prefix hash into the low 32 bits.
    The keys are sorted, so each bucket is a contiguous range, and ``rows`` maps each key to its pattern's row index.
    """

    patterns: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "PatternSet":
        """Build the lookup tables for a pattern matrix with at least one row and one column."""
        n_patterns, length = patterns.shape
        block_size = min(BLOCK, length)
        bits = (n_patterns * _SLOTS_PER_PATTERN).bit_length()
        symbols = patterns.ravel()
        starts = np.arange(n_patterns) * length
        shifts = np.full(2**bits, length - block_size + 1, np.min_scalar_type(length))
        # Later offsets overwrite earlier ones, so a block that occurs at several offsets keeps its smallest shift.
        for offset in range(length - block_size + 1):
            shifts[_hashes(symbols, starts + offset, block_size, bits)] = (
                length - block_size - offset
            )
        keys = _keys(symbols, starts, length, bits)
        rows = np.argsort(keys).astype(np.int32)
        return cls(patterns, shifts, keys[rows], rows)

    @property
    def length(self) -> int:
        """The number of symbols in each pattern."""
        return self.patterns.shape[1]

    @property
    def _bits(self) -> int:
        return len(self.shifts).bit_length() - 1

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate start positions, which the shift table cannot skip."""
        block_size = min(BLOCK, self.length)
        n_starts = len(symbols) - self.length + 1
        cursors = np.arange(0, n_starts, STRIPE)
        limits = np.minimum(cursors + STRIPE, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hashes(
                    symbols, cursors + self.length - block_size, block_size, self._bits
                )
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row of every match, including overlaps, in no particular order."""
        candidates = self.stops(symbols)
        keys = _keys(symbols, candidates, self.length, self._bits)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(candidates, bucket_sizes)
        rows = self.rows[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self.patterns[rows, offset]
            starts, rows = starts[is_match], rows[is_match]
        return starts, rows


def _keys(
    symbols: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    prefix_len = length - min(BLOCK, length)
    return _hashes(
        symbols, starts + prefix_len, length - prefix_len, bits
    ) << 32 | _hashes(symbols, starts, prefix_len, 32)


def _hashes(
    symbols: np.ndarray, starts: np.ndarray, count: int, bits: int
) -> np.ndarray:
    """Return a ``bits``-bit hash of the ``count`` symbols at each start position."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(count):
        state = (
            state ^ (state >> 29) ^ symbols[starts + offset].astype(np.uint64)
        ) * _FIBONACCI
    return (state >> (64 - bits)).astype(np.int64)

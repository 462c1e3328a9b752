"""Multi-pattern search over a sequence of integer symbols, skipping most positions.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The block of symbols
at the end of the window determines how far the window can shift without missing a match. When the
shift is zero, the patterns that end in that block are verified against the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmart.llm.chunks import concat_ranges

BLOCK = 2
# Positions per stripe. Each stripe has one sliding window, and the scan is vectorized across them.
_STRIPE_SIZE = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PatternSet:
    """Equal-length patterns, stored as the rows of a matrix.

    ``shifts`` is the shift table, indexed by block hash. ``members`` holds the pattern indices
    sorted by ``keys``. Each key combines the hash of the last block (the bucket) with the hash of
    the preceding symbols.
    """

    patterns: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> PatternSet:
        """Build the lookup tables, sized so that most text blocks allow the maximum shift."""
        num_patterns, pattern_length = patterns.shape
        blocks = sliding_window_view(patterns, min(BLOCK, pattern_length), axis=1)
        max_shift = min(blocks.shape[1], 255)
        shifts = np.full(
            max(8 << num_patterns.bit_length(), 2**12), max_shift, np.uint8
        )
        for shift in reversed(range(max_shift)):
            shifts[_hash(blocks[:, -1 - shift]) % len(shifts)] = shift
        keys = _bucket_hash_keys(patterns, len(shifts))
        sort_order = np.argsort(keys).astype(np.int32)
        return cls(patterns, shifts, keys[sort_order], sort_order)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(text) < self.patterns.shape[1]:
            return np.zeros(0, int), np.zeros(0, int)
        windows = sliding_window_view(text, self.patterns.shape[1])
        starts = self._stops(windows)
        keys = _bucket_hash_keys(windows[starts], len(self.shifts))
        left = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - left
        starts = np.repeat(starts, counts)
        pattern_ids = self.members[concat_ranges(left, counts)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the offsets of candidate windows that the shift table cannot rule out."""
        offsets = np.arange(0, len(windows), _STRIPE_SIZE)
        limits = np.minimum(offsets + _STRIPE_SIZE, len(windows))
        candidates = []
        while len(offsets):
            shifts = self.shifts[_hash(windows[offsets, -BLOCK:]) % len(self.shifts)]
            candidates.append(offsets[shifts == 0])
            offsets = offsets + np.maximum(shifts, 1)
            offsets, limits = offsets[offsets < limits], limits[offsets < limits]
        return np.concatenate(candidates)


def _bucket_hash_keys(rows: np.ndarray, num_buckets: int) -> np.ndarray:
    return _hash(rows[:, -BLOCK:]) % num_buckets << 32 | _hash(rows[:, :-BLOCK])


def _hash(rows: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each row of a matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.int64)

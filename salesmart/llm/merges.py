"""Vectorised byte pair encoding (BPE) merges over batches of text pieces.

Pieces of similar length are padded into one matrix of token ids. At each step, every row merges its
leftmost lowest-rank pair and shifts the remaining tokens left, so the matrix shrinks by one column.
Rows with no remaining merges are removed from the matrix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from salesmart.llm.chunks import counts_to_offsets, concat_ranges

# Sentinel used for row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = 2**31 - 1
# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based algorithm.
MAX_WIDTH = 512
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EMPTY_SLOT = -1


@dataclass(frozen=True)
class PairTable:
    """Linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> PairTable:
        """Build the table from every split of a token into two valid tokens."""
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        capacity = 2 << len(pair_ranks).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_SLOT, np.int64),
            np.full(capacity, NO_TOKEN, np.int32),
        )
        for key, rank in pair_ranks.items():
            slot = table._slot_of(key)
            table.keys[slot], table.ranks[slot] = key, rank
        return table

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank of a single token pair."""
        return self.ranks.item(self._slot_of(left << 32 | right))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge ranks of a batch of token pairs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = (keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> 40).view(
            np.int64
        )
        pending = np.arange(len(keys))
        while len(pending):
            slots[pending] &= len(self.keys) - 1
            stored_keys = self.keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] += 1
        return self.ranks[slots].reshape(left.shape)

    def _slot_of(self, key: int) -> int:
        slot = (key * _HASH_MULTIPLIER % 2**64 >> 40) % len(self.keys)
        while self.keys.item(slot) not in (key, _EMPTY_SLOT):
            slot = (slot + 1) % len(self.keys)
        return slot


def merge_pieces(
    ids: np.ndarray, sizes: np.ndarray, pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible BPE merges to each piece.

    Both input and output are a flat array of token ids and the number of tokens in each piece.
    """
    starts = counts_to_offsets(sizes)[:-1]
    merged = ids.copy()
    counts = sizes.copy()
    width = 1
    while width < MAX_WIDTH:
        bucket = np.flatnonzero((sizes > width) & (sizes <= 2 * width))
        width *= 2
        matrix = np.full((len(bucket), width + 1), NO_TOKEN, np.int32)
        token_mask = np.arange(width + 1) < sizes[bucket, None]
        matrix[token_mask] = ids[concat_ranges(starts[bucket], sizes[bucket])]
        for piece_indices, rows in _iter_merged_rows(bucket, matrix, pair_table):
            counts[piece_indices] = (rows != NO_TOKEN).sum(axis=1)
            merged[concat_ranges(starts[piece_indices], counts[piece_indices])] = rows[
                rows != NO_TOKEN
            ]

    for piece_index in np.flatnonzero(sizes > MAX_WIDTH):
        start = starts[piece_index]
        tokens = _merge_long_piece(ids[start : start + sizes[piece_index]], pair_table)
        merged[start : start + len(tokens)], counts[piece_index] = tokens, len(tokens)
    return merged[concat_ranges(starts, counts)], counts


def _iter_merged_rows(
    piece_indices: np.ndarray, ids: np.ndarray, pair_table: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and token rows of the pieces that finish merging at each step.

    The last column is always padding, and serves as the neighbour of both ends of a row.
    """
    ranks = pair_table.look_up(ids, np.roll(ids, -1, axis=1))
    while len(piece_indices):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != NO_TOKEN
        yield piece_indices[~can_merge], ids[~can_merge]

        keep_mask = can_merge[:, None] & (
            np.arange(ids.shape[1]) != merge_pos[:, None] + 1
        )
        piece_indices = piece_indices[can_merge]
        merge_pos = merge_pos[can_merge]
        min_ranks = min_ranks[can_merge]
        new_shape = (len(piece_indices), ids.shape[1] - 1)
        ids = ids[keep_mask].reshape(new_shape)
        ranks = ranks[keep_mask].reshape(new_shape)
        rows = np.arange(len(piece_indices))
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = pair_table.look_up(
            ids[rows, merge_pos - 1], min_ranks
        )
        ranks[rows, merge_pos] = pair_table.look_up(min_ranks, ids[rows, merge_pos + 1])


def _merge_long_piece(piece: np.ndarray, pair_table: PairTable) -> list[int]:
    """Apply BPE merges using a linked list and a min-heap.

    A heap entry is stale if the rank at its position has changed.
    """
    padded = np.append(piece, np.int32(NO_TOKEN))
    ids = padded.tolist()
    ranks = pair_table.look_up(padded, np.roll(padded, -1)).tolist()
    prev_pos = list(range(-1, len(piece)))
    next_pos = list(range(1, len(piece) + 2))
    heap = sorted(
        rank << 32 | pos for pos, rank in enumerate(ranks) if rank != NO_TOKEN
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 2**32)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, NO_TOKEN, NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            ranks[left] = pair_table.rank(ids[left], ids[right])
            if ranks[left] != NO_TOKEN:
                heapq.heappush(heap, ranks[left] << 32 | left)
    return [token for token in ids if token != NO_TOKEN]

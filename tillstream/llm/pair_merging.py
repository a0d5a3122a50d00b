"""Vectorized byte pair encoding (BPE) merges over padded NumPy matrices.

Pieces of similar length are bucketed into one matrix of token ids, one piece per row. In each
iteration, every row merges its leftmost lowest-rank pair and shifts the remaining tokens left. Rows
with nothing left to merge are removed from the matrix.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tillstream.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    splitmix64_hash,
)

# Matrix width of each length bucket. Matrix merging is quadratic in the row length, so the rare
# longer pieces use a heap, which applies the merges in the same order.
WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256)
# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_RANK = 2**31 - 1


class PairTable:
    """Open-addressing hash table that maps each mergeable token pair to its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._mask = 2 ** (4 * len(merges)).bit_length() - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys = np.array(list(merges), np.int64)
        merge_ranks = np.array(list(merges.values()), np.int32)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = merge_ranks[is_inserted]
            keys = keys[~is_inserted]
            merge_ranks = merge_ranks[~is_inserted]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, which is also the id of the merged token."""
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._slots(keys.ravel())].reshape(keys.shape)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = (splitmix64_hash(keys) & self._mask).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & self._mask
        return slots


class PairMerger:
    """Encodes text pieces as token ids using a rank table that must include all single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._pairs = PairTable(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, pieces: Sequence[bytes]) -> RaggedArray:
        """Return each piece's token ids. A piece in the vocabulary maps directly to its id."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = sizes_to_bounds(sizes)[:-1]
        tokens = self._byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        is_token = piece_ranks != _NO_RANK
        tokens[starts[is_token]], sizes[is_token] = piece_ranks[is_token], 1

        # Each piece's merged tokens are written in place, starting at its first byte.
        buckets = np.where(is_token, -1, np.searchsorted(WIDTHS, sizes))
        for bucket, width in enumerate(WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(piece_indices), width), _NO_RANK, np.int32)
            token_mask = np.arange(width) < sizes[piece_indices, None]
            matrix[token_mask] = tokens[
                concat_ranges(starts[piece_indices], sizes[piece_indices])
            ]
            for finished, rows in self._merge_rows(piece_indices, matrix):
                sizes[finished] = (rows != _NO_RANK).sum(axis=1)
                tokens[concat_ranges(starts[finished], sizes[finished])] = rows[
                    rows != _NO_RANK
                ]
        for index in np.flatnonzero(buckets == len(WIDTHS)):
            merged = self._merge_long(pieces[index])
            tokens[starts[index] : starts[index] + len(merged)], sizes[index] = (
                merged,
                len(merged),
            )
        return tokens[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)

    def _merge_rows(
        self, piece_indices: np.ndarray, matrix: np.ndarray
    ) -> Iterator[RaggedArray]:
        """Yield the piece indices and padded tokens of the rows that finish in each iteration."""
        matrix = np.pad(matrix, [(0, 0), (1, 1)], constant_values=_NO_RANK)
        ranks = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(piece_indices):
            columns = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(piece_indices)), columns]
            active = merged != _NO_RANK
            yield piece_indices[~active], matrix[~active]
            piece_indices = piece_indices[active]
            columns = columns[active]
            merged = merged[active]
            matrix = _drop_cell_per_row(matrix[active], columns)
            ranks = _drop_cell_per_row(ranks[active], columns)
            rows = np.arange(len(piece_indices))
            matrix[rows, columns] = merged
            ranks[rows, columns - 1] = self._pairs.ranks(
                matrix[rows, columns - 1], merged
            )
            ranks[rows, columns] = self._pairs.ranks(merged, matrix[rows, columns + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece using a min-heap of candidate merges.

        Tokens form a linked list of byte offsets. An end offset of 0 marks a token that has been
        merged into its predecessor.
        """
        size = len(piece)
        ends = array("l", range(1, size + 1))
        prev_starts = array("l", range(-1, size))
        heap: list[int] = []

        def rank_at(start: int) -> int | None:
            is_pair = start >= 0 and 0 < ends[start] < size
            return (
                self._ranks.get(piece[start : ends[ends[start]]]) if is_pair else None
            )

        def push_candidate(start: int) -> None:
            if (rank := rank_at(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if rank_at(start) == rank:
                right_start = ends[start]
                ends[start], ends[right_start] = ends[right_start], 0
                prev_starts[ends[start]] = start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at ``columns[i]`` removed from each row ``i``."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])

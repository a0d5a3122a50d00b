"""Canonical, length-limited Huffman coding of token ids, vectorized across sequences."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillstream.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    parent_row_indices,
    run_bounds,
)

# A sequence is decoded in independent blocks of this many ids, each from its own bit offset.
BLOCK_TOKENS = 256
# Limits the size of the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    if not 0 < max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(counts)} ids codes of at most {max_bits} bits"
        )
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.r_[leaves, packages]
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < len(leaves))
        packages = items[by_weight[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    # Select the 2n - 2 lowest-weight items. A leaf's code length is the number of selected items
    # that contain it.
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(counts) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, assigned in order of code length, then id, and written MSB first.

    Ids must be below 2 ** 24.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order].astype(np.uint32)
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        self._table_spans = 1 << (self._width - lengths)
        self._length_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint8)
        self._length_of[self._ids] = lengths
        # Each code is left-aligned in a 64-bit word.
        self._code_of = np.zeros(len(self._length_of), np.uint64)
        table_offsets = sizes_to_bounds(self._table_spans)[:-1].astype(np.uint64)
        self._code_of[self._ids] = table_offsets << (64 - self._width)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return each sequence's encoded bytes and the bit offsets of its blocks within them."""
        sizes, ids = np.diff(bounds), ids.astype(np.intp)
        unpadded_offsets = sizes_to_bounds(self._length_of[ids])
        byte_bounds = sizes_to_bounds((np.diff(unpadded_offsets[bounds]) + 7) // 8)
        offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unpadded_offsets[bounds[:-1]], sizes
        )

        codes = self._code_of[ids]
        shifts = (offsets & 63).view(np.uint64)
        runs = run_bounds(offsets >> 6)
        word_indices = offsets[runs[:-1]] >> 6
        last_in_word = runs[1:] - 1
        words = np.zeros(byte_bounds[-1] // 8 + 2, np.uint64)
        words[word_indices] = np.bitwise_or.reduceat(codes >> shifts, runs[:-1])
        # Only the last code that starts in a word can overflow into the next word.
        words[word_indices + 1] |= (
            codes[last_in_word] << 1 << (63 - shifts[last_in_word])
        )

        block_bounds, sequence_indices, block_starts = _blocks(sizes)
        checkpoints = (
            offsets[bounds[sequence_indices] + block_starts]
            - 8 * byte_bounds[sequence_indices]
        )
        return (words.astype(">u8").view(np.uint8), byte_bounds), (
            checkpoints,
            block_bounds,
        )

    def decode(
        self, encoded: RaggedArray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode sequences of the given sizes, reading one token id from every block per step."""
        data, byte_bounds = encoded
        _, sequence_indices, block_starts = _blocks(sizes)
        block_sizes = np.minimum(sizes[sequence_indices] - block_starts, BLOCK_TOKENS)
        offsets = checkpoints + 8 * byte_bounds[sequence_indices]
        # A 32-bit window at each byte offset covers any code that starts in that byte.
        lookahead = np.ndarray(
            len(data) + 1, ">u4", np.pad(data, (0, 4)), strides=1
        ).astype(np.uint32)
        entries = np.empty((block_sizes.max(initial=0), len(offsets)), np.uint32)
        for step_entries in entries:
            bits = lookahead.take(offsets >> 3, mode="clip") << (
                offsets.astype(np.uint32) & 7
            )
            self._table.take(bits >> (32 - self._width), mode="clip", out=step_entries)
            offsets += step_entries & 0xFF
        return (
            np.ascontiguousarray(entries.T)[
                np.arange(len(entries)) < block_sizes[:, None]
            ]
            >> 8
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each lookahead bit pattern to ``token_id << 8 | code_length``."""
        return np.repeat(self._ids << 8 | self._length_of[self._ids], self._table_spans)


def _blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's block bounds, and each block's sequence index and token offset."""
    bounds = sizes_to_bounds(-(-sizes // BLOCK_TOKENS))
    sequence_indices = parent_row_indices(bounds)
    return (
        bounds,
        sequence_indices,
        (np.arange(bounds[-1]) - bounds[sequence_indices]) * BLOCK_TOKENS,
    )

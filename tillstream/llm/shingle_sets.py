"""Executor-side helpers for the Jaccard join: shingle sets, signatures and similarity checks.

A set is stored as its ``size``, the ``shingles`` that occur more than once in the corpus (rarest
first) and their ``frequencies``. Shingles that occur only once cannot be in any intersection.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    sizes_to_bounds,
    parent_row_indices,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from tillstream.llm.words import TokenizedTexts, hash_ngrams

# Log2 occurrence counts above which shingles are indexed in pairs and in triples, respectively.
PAIRED_FREQUENCY = 5
TRIPLED_FREQUENCY = 10
_COLUMNS_PER_BATCH = 4096


class Shingles:
    """Word shingles of an ASCII-lowercased text column. A short text yields a single shingle."""

    def __init__(self, texts: pa.ChunkedArray, length: int) -> None:
        words = TokenizedTexts(pc.ascii_lower(texts))
        rows = parent_row_indices(words.bounds)
        remaining = words.remaining()
        is_start = (remaining >= length) | (remaining == np.diff(words.bounds)[rows])
        self.fingerprints = hash_ngrams(words.hashes(), remaining, length)[is_start]
        self.rows = rows[is_start]


def with_shingle_sets(
    docs: pa.Table, shingles: Shingles, frequencies: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Add each document's shingle set, omitting the shingles if too few are shared for a match."""
    shared = np.flatnonzero(frequencies)
    sort_keys = shingles.fingerprints, frequencies, shingles.rows
    shared = shared[np.lexsort([key[shared] for key in sort_keys])]
    shared = shared[
        run_bounds(shingles.fingerprints[shared], shingles.rows[shared])[:-1]
    ]
    n_shared = np.bincount(shingles.rows[shared], minlength=len(docs))
    sizes = n_shared + np.bincount(shingles.rows[frequencies == 0], minlength=len(docs))
    can_match = is_similar(n_shared, sizes, n_shared, threshold)
    shared, bounds = shared[can_match[shingles.rows[shared]]], sizes_to_bounds(
        n_shared * can_match
    )
    return (
        docs.append_column("size", pa.array(sizes))
        .append_column("shingles", pack_binary(shingles.fingerprints[shared], bounds))
        .append_column("frequencies", pack_binary(frequencies[shared], bounds))
    )


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check the Jaccard threshold in integer arithmetic. Accepts NumPy arrays or Spark columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def compute_signatures(
    shingles: list[int], frequencies: bytes, size: int, threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to the number of unmatched shingles if it is the first match.

    Similar sets must use the same shingle grouping, which the smaller set determines. Signatures
    are therefore generated for every grouping that a match of equal or smaller size could use.
    """
    min_overlap = math.ceil(threshold * size)
    min_misses: dict[int, int] = {}
    for level in range(
        _grouping_level(min_overlap, threshold), _grouping_level(size, threshold) + 1
    ):
        for signature, misses in _generate_prefix_signatures(
            shingles, frequencies, size, min_overlap, 2**level // 2
        ):
            min_misses[signature] = min(misses, min_misses.get(signature, misses))
    return min_misses


def _grouping_level(size: int, threshold: Fraction) -> int:
    """Return the grouping level: level n has 2 ** n // 2 groups, and level 0 uses no combinations.

    Two sets can share one paired and two tripled shingles per group without sharing a signature.
    The level caps that total at half the minimum overlap, so similar sets always share a signature.
    """
    return math.floor(threshold * size / 6).bit_length()


def _generate_prefix_signatures(
    shingles: list[int], frequencies: bytes, size: int, min_overlap: int, n_groups: int
) -> Iterator[tuple[int, int]]:
    """Yield prefix-filter signatures until a set matching none cannot reach ``min_overlap``."""
    misses = size - len(shingles)
    groups: dict[tuple[int, int], list[int]] = defaultdict(list)
    for shingle, frequency in zip(shingles, frequencies):
        if size - misses < min_overlap:
            return
        if frequency <= PAIRED_FREQUENCY or not n_groups:
            yield shingle, misses
            misses += 1
            continue
        n_others = 1 if frequency <= TRIPLED_FREQUENCY else 2
        group = groups[n_others, shingle % n_groups]
        for others in combinations(group, n_others):
            yield (shingle + sum(others)) % 2**64, misses
        misses += len(group) >= n_others
        group.append(shingle)


def overlaps(pairs: pa.StructArray) -> pa.Array:
    """Return the intersection size of each pair of shingle sets."""
    sides = (side.to_numpy(zero_copy_only=False) for side in pairs.flatten())
    merged = (
        np.sort(np.frombuffer(left + right, np.uint64)) for left, right in zip(*sides)
    )
    return pa.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], pa.int64()
    )


def find_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Compare two blocks of sets and return at most one edge per set to merge their components."""
    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    overlap_matrix = _compute_overlap_matrix(left, right)
    rows, columns = np.nonzero(
        is_similar(overlap_matrix, left_sizes, right_sizes, threshold)
    )
    columns += len(left)
    components = np.r_[left["component"].to_numpy(), right["component"].to_numpy()]
    labels = components.copy()
    while (labels[rows] != labels[columns]).any():
        np.minimum.at(labels, rows, labels[columns])
        np.minimum.at(labels, columns, labels[rows])
    edges = np.unique(np.c_[components, labels][components != labels], axis=0)
    return pa.table({"set": edges[:, 0], "component": edges[:, 1]})


def _compute_overlap_matrix(left_block: pa.Table, right_block: pa.Table) -> np.ndarray:
    """Compute pairwise intersection sizes between two blocks by multiplying membership matrices."""
    sides = [
        unpack_binary(block["shingles"], np.uint64)
        for block in (left_block, right_block)
    ]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlap_matrix = np.zeros((len(left_block), len(right_block)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        left, right = (
            _build_membership_matrix(*side, common[start : start + _COLUMNS_PER_BATCH])
            for side in sides
        )
        overlap_matrix += (left @ right.T).astype(np.int64)
    return overlap_matrix


def _build_membership_matrix(
    shingles: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    candidates = np.flatnonzero(
        (shingles >= vocabulary[0]) & (shingles <= vocabulary[-1])
    )
    columns = np.searchsorted(vocabulary, shingles[candidates])
    is_match = vocabulary[columns] == shingles[candidates]
    matrix = np.zeros((len(bounds) - 1, len(vocabulary)), np.float32)
    matrix[
        np.searchsorted(bounds, candidates[is_match], "right") - 1, columns[is_match]
    ] = 1
    return matrix

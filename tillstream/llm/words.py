"""Split text into words on ASCII whitespace, and hash words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillstream.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_bounds,
    pack_binary,
    splitmix64_hash,
    unpack_binary,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SHORT_SPAN_BYTES = 32


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A text column split into words. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.text_bounds = unpack_binary(texts)
        self._solid = ~is_whitespace(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning distinct words as bytes and each word's index."""
        words = pack_binary(
            self.data[self._solid], sizes_to_bounds(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorised, eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def read_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[offset] << (8 * np.maximum(offset + 8 - end, 0)).view(
            np.uint64
        )

    hashes = splitmix64_hash(
        read_chunk(starts, ends) + (ends - starts).view(np.uint64) * GOLDEN_RATIO
    )
    pending = np.flatnonzero(ends - starts > 8)
    for bytes_read in range(8, _SHORT_SPAN_BYTES, 8):
        offset, end = starts[pending] + bytes_read, ends[pending]
        hashes[pending] = splitmix64_hash(hashes[pending] + read_chunk(offset, end))
        pending = pending[end - offset > 8]
    hashes[pending] = [
        xxh3_64_intdigest(data[starts[span] : ends[span]]) for span in pending
    ]
    return hashes


def position_multipliers(length: int) -> np.ndarray:
    """Return odd per-position multipliers that make a sum of hashes order-sensitive."""
    return splitmix64_hash(np.arange(1, length + 1)) | 1


def hash_ngrams(hashes: np.ndarray, remaining: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word n-gram starting at each word, truncated at the end of its text."""
    sums = np.zeros_like(hashes)
    terms = np.empty_like(hashes)
    truncated = np.flatnonzero(remaining < length)
    for offset, multiplier in enumerate(position_multipliers(length)):
        shifted = hashes[offset:]
        np.multiply(shifted, multiplier, out=terms[: len(shifted)])
        terms[truncated[remaining[truncated] <= offset]] = 0
        sums += terms
    return splitmix64_hash(sums)

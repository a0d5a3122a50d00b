"""Columnar byte-level BPE: split texts into fragments and encode each distinct fragment once.

Texts are split only where the `pieces` pattern always ends a piece, regardless of context. A
text's token ids are therefore the concatenation of its fragments' token ids.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import pack_binary, concat_ranges, unpack_binary
from tillstream.llm.tasks import slice_batches
from tillstream.llm.words import is_whitespace, hash_spans

# A text's token ids are packed into one binary value as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each encode call copies the cache, so pass about this much text per call to amortize the cost.
TEXT_BYTES_PER_BATCH = 16 * 2**20
# Sized so that a batch's hash table, and the encoding of new fragments, fit in the CPU cache.
_SPLIT_BYTES_PER_BATCH = 2**20
_NEW_BYTES_PER_BATCH = 2**18

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SOLID, _ALPHANUMERIC, _PUNCTUATION = 1, 2, 3
_BYTE_CLASSES = np.full(256, _SOLID, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode() + _UNICODE_SPACE_LEAD_BYTES)] = 0
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


class FragmentEncoder:
    """Encodes texts using a function that maps a batch of fragments to their packed token ids.

    ``controls`` maps control tokens to the single id each encodes to, wherever it occurs. Fragments
    and their ids are cached, and the cache is reset once it exceeds ``memory_bytes``.
    """

    def __init__(
        self,
        encode_fragments: Callable[[Sequence[bytes]], pa.Array],
        controls: Mapping[str, int] | None = None,
        memory_bytes: int = 16 * 2**20,
    ) -> None:
        self._encode_fragments = encode_fragments
        self._memory_bytes = memory_bytes
        self._controls = {
            text.encode(): token_id for text, token_id in (controls or {}).items()
        }
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. A null text produces no tokens."""
        batches = list(
            map(
                self._fragments,
                [texts[:0], *slice_batches([texts], _SPLIT_BYTES_PER_BATCH)],
            )
        )
        distinct_ids = self._ids_of(
            pa.concat_arrays([batch.dictionary for batch, _ in batches])
        )
        encoded, offset = [], 0
        for fragments, text_bounds in batches:
            ids, bounds = unpack_binary(distinct_ids[offset:].take(fragments.indices))
            encoded.append(pack_binary(ids, bounds[text_bounds]))
            offset += len(fragments.dictionary)
        return pa.concat_arrays(encoded)

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded fragments and each text's offsets into them."""
        data, text_bounds = unpack_binary(texts)
        fragment_bounds = _find_fragment_bounds(
            data, text_bounds, self._control_spans(data, text_bounds)
        )
        return pack_binary(data, fragment_bounds).dictionary_encode(), np.searchsorted(
            fragment_bounds, text_bounds
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Look up each fragment's token ids, encoding and caching any misses.

        A fragment hashes to a slot holding a cache index, which is checked for an exact match.
        """
        if self._known.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        data, bounds = unpack_binary(fragments)
        slots = hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64) % len(
            self._places
        )
        cache_indices = self._places[slots]
        for cache_index, control in enumerate(self._controls, 1):
            cache_indices[np.flatnonzero(pc.equal(fragments, control))] = cache_index
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(cache_indices), fragments)
        )
        new_fragments = fragments.take(misses).dictionary_encode()
        cache_indices[misses] = self._places[slots[misses]] = (
            len(self._known) + new_fragments.indices.to_numpy()
        )
        batches = slice_batches([new_fragments.dictionary], _NEW_BYTES_PER_BATCH)
        new_ids = [
            self._encode_fragments(batch.to_numpy(zero_copy_only=False))
            for batch in batches
        ]
        self._known = pa.concat_arrays([self._known, new_fragments.dictionary])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Reset the cache to an empty sentinel for free slots, followed by the control tokens."""
        self._places = np.zeros(self._memory_bytes // 8, np.int32)
        self._known = pa.array([b"", *self._controls])
        ids = np.array([*self._controls.values()], TOKEN_ID_DTYPE)
        self._ids = pack_binary(ids, np.r_[0, : len(ids) + 1])

    def _control_spans(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        spans = []
        if self._controls:
            longest_first = sorted(self._controls, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(text_bounds, text_bounds[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)


def _find_fragment_bounds(
    data: np.ndarray, text_bounds: np.ndarray, control_spans: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the fragment boundaries in a buffer of concatenated texts."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = is_boundary[control_spans] = True
    # The last whitespace byte before a word starts a piece. A space stays attached to the word;
    # any other whitespace byte is a piece of its own.
    before_word = (
        is_whitespace(data[:-1]) & (byte_classes[1:] >= _SOLID) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= before_word
    is_boundary[1:-1] |= before_word & (data[:-1] != ord(" "))
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[
        concat_ranges(
            control_spans[:, 0] + 1, control_spans[:, 1] - control_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)

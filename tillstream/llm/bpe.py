"""Byte-level BPE encoding and decoding by a file of ranks, without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import sizes_to_bounds, pack_list, pack_binary, unpack_binary
from tillstream.llm.documents import unwrap_rows
from tillstream.llm.fragments import (
    TEXT_BYTES_PER_BATCH,
    TOKEN_ID_DTYPE,
    FragmentEncoder,
)
from tillstream.llm.pair_merging import PairMerger
from tillstream.llm.pieces import compiled_split_pattern
from tillstream.llm.tasks import (
    apply_in_slices,
    slice_batches,
    broadcast_with_worker_cache,
    to_struct_array,
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary in tiktoken's format: a token in base64 and its rank on each line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add the ``token_ids`` of each ``text``, as tiktoken's ``encode_ordinary`` gives them.

    The ids are one binary value of little-endian unsigned 32-bit integers; `id_array` unpacks it.
    ``n_tokens`` is their number. Both replace columns of the same name, and all other columns and
    all rows are kept, repeated or not. Null and empty texts have no tokens. The time is about
    linear in the length of a text, even if it is one word.
    """
    encoder = broadcast_with_worker_cache(docs.sparkSession, dict(ranks), rank_encoder)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return encoder().encode(texts)

    ids = apply_in_slices(encode_texts, "text", "binary", TEXT_BYTES_PER_BATCH)
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", token_count("token_ids")
    )


def decode(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded``: the bytes that ``token_ids`` stand for.

    They are binary, because a part of a text's ids may end inside a character. Null ids give no
    bytes, and an id that is not in the vocabulary gives the replacement character.
    """
    vocabulary = broadcast_with_worker_cache(
        rows.sparkSession, dict(ranks), tokens_by_id
    )

    def decode_ids(column: pa.Array) -> pa.Array:
        return _decode_column(column, vocabulary())

    return rows.withColumn(
        "decoded", apply_in_slices(decode_ids, "token_ids", "binary")
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """As `decode` after `encode`, but with one Python worker per task instead of two."""
    codec = broadcast_with_worker_cache(
        docs.sparkSession,
        dict(ranks),
        lambda table: (rank_encoder(table), tokens_by_id(table)),
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, vocabulary = codec()
        ids = encoder.encode(texts)
        decoded = pa.concat_arrays(
            [_decode_column(some, vocabulary) for some in slice_batches([ids])]
        )
        return to_struct_array(token_ids=ids, decoded=decoded)

    returns = "token_ids binary, decoded binary"
    both = apply_in_slices(encode_and_decode, "text", returns)
    ids = F.col("both.token_ids")
    decoded = F.col("both.decoded")
    rows = docs.select(F.struct("*").alias("row"), both.alias("both"))
    return unwrap_rows(rows, token_ids=ids, n_tokens=token_count(ids), decoded=decoded)


def token_count(token_ids: Column | str) -> Column:
    """The number of packed ids."""
    return (F.length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def id_array(token_ids: Column | str) -> Column:
    """Packed ids as an array of integers."""

    def unpack_ids(column: pa.Array) -> pa.Array:
        return pack_list(*unpack_binary(column, "<i4"))

    return apply_in_slices(unpack_ids, token_ids, "array<int>")


def tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """The bytes of every id, with the replacement character in gaps and in one last place."""
    tokens = [_UNKNOWN_TOKEN] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def rank_encoder(
    ranks: Mapping[bytes, int], controls: Mapping[str, int] | None = None
) -> FragmentEncoder:
    """An encoder for use inside a task."""
    merger = PairMerger(ranks)
    find_pieces = compiled_split_pattern().findall

    def encode_fragments(fragments: Sequence[bytes]) -> pa.Array:
        split = [
            find_pieces(fragment.decode(errors="surrogateescape"))
            for fragment in fragments
        ]
        pieces = [
            piece.encode(errors="surrogateescape") for some in split for piece in some
        ]
        ids, bounds = merger.encode(pieces)
        fragment_bounds = bounds[
            sizes_to_bounds(np.fromiter(map(len, split), np.int64))
        ]
        return pack_binary(ids.astype(TOKEN_ID_DTYPE), fragment_bounds)

    return FragmentEncoder(encode_fragments, controls)


def _decode_column(column: pa.Array, vocabulary: pa.Array) -> pa.Array:
    ids, id_bounds = unpack_binary(column, TOKEN_ID_DTYPE)
    data, token_bounds = unpack_binary(
        vocabulary.take(np.minimum(ids, len(vocabulary) - 1))
    )
    return pack_binary(data, token_bounds[id_bounds])

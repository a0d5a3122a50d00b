"""Look up the corpus-wide frequency of each document's fingerprints.

One row per fingerprint would be many times larger than the text. Instead, documents are
hash-partitioned into chunks and fingerprints into buckets. Each chunk sends each bucket one packed
row of its distinct fingerprints and their counts, and receives one byte per fingerprint. Even a
fingerprint found in every document is thus sent at most once per chunk, and nothing is broadcast.

Within a bucket, fingerprints are keyed by a 32-bit hash. About one in 5,000 collides with another,
so counts may be overestimated but never underestimated, and are consistent across documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    pack_binary,
    run_bounds,
    splitmix64_hash,
    unpack_binary,
)
from tillstream.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key
from tillstream.operators.groups import get_shuffle_partitions, split_on_hot_keys

CHUNK_BYTES = 4 * 2**20


class Fingerprinted(Protocol):
    """An operator's analysis of a text column, exposing the extracted fingerprints."""

    fingerprints: np.ndarray


Analysis = TypeVar("Analysis", bound=Fingerprinted)


def map_with_frequencies(
    docs_df: DataFrame,
    analyse: Callable[[pa.ChunkedArray], Analysis],
    map_chunk: Callable[[pa.Table, Analysis, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_chunk`` to each chunk of deduplicated documents and return its output rows.

    It receives the document keys, the analysis of their texts, and each fingerprint's frequency as
    ``ceil(log2(count))``. A frequency of 0 means the fingerprint is unique in the corpus.
    """
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(parallelism, math.ceil(total_bytes / CHUNK_BYTES))

    def repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
        return rows.repartitionById(
            min(num_chunks, get_shuffle_partitions(docs_df)), key
        ).groupBy(key)

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys = _to_bucketed_keys(
            analyse(_deduplicate_chunk(chunk)["text"]).fingerprints, num_chunks
        )
        return _build_frequency_requests(chunk["chunk"][0], keys)

    def apply_responses(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _deduplicate_chunk(chunk)
        analysis = analyse(chunk["text"])
        _, inverse_idx = np.unique(
            _to_bucketed_keys(analysis.fingerprints, num_chunks), return_inverse=True
        )
        frequencies, _ = unpack_binary(responses.sort_by("bucket")["frequencies"])
        return map_chunk(
            chunk.select(DOC_KEY_COLUMNS), analysis, frequencies[inverse_idx]
        )

    # Duplicate rows hash to the same chunk, so deduplicate hot keys before the shuffle to avoid skew.
    keyed_df = split_on_hot_keys(
        select_with_doc_key(docs_df, "text"), ["id"], lambda df: df, _deduplicate_rows
    )
    keyed_df = keyed_df.withColumn(
        "chunk", F.pmod(F.hash(*DOC_KEY_COLUMNS), F.lit(num_chunks))
    )
    requests_df = repartition_and_group(keyed_df, "chunk").applyInArrow(
        build_requests, "chunk int, bucket int, cells binary, counts binary"
    )
    responses_df = repartition_and_group(requests_df, "bucket").applyInArrow(
        _resolve_frequency_requests, "chunk int, bucket int, frequencies binary"
    )
    return (
        repartition_and_group(keyed_df, "chunk")
        .cogroup(repartition_and_group(responses_df, "chunk"))
        .applyInArrow(apply_responses, schema)
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _deduplicate_chunk(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    return chunk.take(
        run_bounds(*(chunk[name].to_numpy() for name in DOC_KEY_COLUMNS))[:-1]
    )


def _to_bucketed_keys(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per fingerprint, with its bucket in the high 32 bits and a hash in the low 32."""
    # Rehash first: fingerprints selected for being small would otherwise skew the first buckets.
    hashes = splitmix64_hash(fingerprints)
    return ((hashes >> 32) * num_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _build_frequency_requests(chunk_id: pa.Scalar, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys >> 32).astype(np.int32)
    bounds = run_bounds(buckets)
    return pa.table(
        {
            "chunk": pa.repeat(chunk_id, len(bounds) - 1),
            "bucket": buckets[bounds[:-1]],
            "cells": pack_binary(keys.astype(np.uint32), bounds),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
        }
    )


def _resolve_frequency_requests(questions: pa.Table) -> pa.Table:
    keys, bounds = unpack_binary(questions["cells"], np.uint32)
    counts, _ = unpack_binary(questions["counts"], np.uint32)
    _, inverse_idx = np.unique(keys, return_inverse=True)
    frequencies = np.ceil(np.log2(np.bincount(inverse_idx, counts))).astype(np.uint8)
    responses = pack_binary(frequencies[inverse_idx], bounds)
    return questions.select(["chunk", "bucket"]).append_column("frequencies", responses)

"""Exact top-k search by integer inner product, using term-at-a-time scoring.

A sparse vector has a ``vec_id`` and two integer arrays of equal length: its distinct ``terms`` and
their ``weights``. Each task builds an inverted index over one shard of the vectors. For every term
in a batch of queries, it scatter-adds that term's weighted postings into a dense score matrix. It
then selects each query's top k with a partial sort, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import parent_row_indices, run_bounds, unpack_list
from tillstream.llm.staging import staged
from tillstream.llm.vectors import (
    top_k_per_query,
    search_in_tiles,
    filter_valid_vectors,
)

# Approximate limits on the number of vectors and postings per shard.
SHARD_VECTORS = 4096
SHARD_POSTINGS = 2**20
# Queries scored per batch, sized so that the score matrix fits in the CPU cache.
_QUERIES_PER_BATCH = 64
_LONG = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize dense ``embedding`` vectors to sparse ones, mapping component x to floor(scale * x).

    Rows with a null id or vector, or a null or non-finite component, are dropped, and ids are
    deduplicated. Vectors may differ in length; an empty or zero vector has no terms.
    """

    def to_entry(component: Column, term: Column) -> Column:
        return F.struct(term.alias("term"), F.floor(component * scale).alias("weight"))

    nonzero = F.filter(
        F.transform("embedding", to_entry), lambda entry: entry["weight"] != 0
    )
    sparse = filter_valid_vectors(vectors).select("vec_id", nonzero.alias("entries"))
    return sparse.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` sparse vectors by inner product, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id. Every vector is a candidate, scoring 0 if it shares no term with the query, and all
    candidates are returned if there are fewer than ``k``. Scores are clamped to the int64 range.
    Ids must be unique within each input, which `quantize` guarantees. Rows containing nulls or
    arrays of unequal length are dropped, and other columns are ignored. If either input is empty,
    the result is empty.
    """
    vectors = staged(_filter_valid_vectors(vectors))
    queries = staged(_filter_valid_vectors(queries))
    load = F.greatest(
        F.count("*") / SHARD_VECTORS, F.sum(F.size("terms")) / SHARD_POSTINGS
    )
    n_shards = max(1, math.ceil(vectors.agg(load).first()[0]))
    candidates = search_in_tiles(
        vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))),
        queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        ),
        queries.count(),
        lambda shard, query_block: _search_shard(shard, query_block, k),
        "long",
    )
    return top_k_per_query(candidates, k, F.desc("score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    values = F.concat("terms", "weights", F.array("vec_id"))
    has_no_nulls = F.forall(values, lambda value: value.isNotNull())
    valid = vectors.filter(has_no_nulls & (F.size("terms") == F.size("weights")))
    return valid.select(F.col("vec_id").cast("long"), "terms", "weights")


class _InvertedIndex:
    """Postings grouped by term; ``bounds`` holds each term's offsets in ``rows`` and ``weights``."""

    def __init__(self, vectors: pa.Table) -> None:
        (terms, bounds), (weights, _) = unpack_list(vectors["terms"]), unpack_list(
            vectors["weights"]
        )
        order = np.argsort(terms, kind="stable")
        self.ids = vectors["vec_id"].to_numpy()
        self.rows = parent_row_indices(bounds)[order]
        self.weights = weights[order]
        self.bounds = run_bounds(terms[order])
        self.terms = terms[order][self.bounds[:-1]]
        squared_norms = np.bincount(self.rows, self.weights.astype(float) ** 2)
        self.greatest_norm = math.sqrt(squared_norms.max(initial=0))

    def of(self, place: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings (row indices and weights) for the term at index ``place``."""
        postings = slice(self.bounds[place], self.bounds[place + 1])
        return self.rows[postings], self.weights[postings].astype(dtype)


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    batch_results = [np.empty((3, 0), np.int64)]
    index = _InvertedIndex(shard.sort_by("vec_id"))
    for start in range(0, len(queries) if len(shard) else 0, _QUERIES_PER_BATCH):
        query_index = _InvertedIndex(queries.slice(start, _QUERIES_PER_BATCH))
        scores = _accumulate_scores(index, query_index)
        # Select k + 1 candidates, since one of them may be a self-match.
        query_rows, vector_rows = np.nonzero(
            _top_k_mask(scores, min(k + 1, len(shard)))
        )
        batch_results.append(
            np.array(
                [
                    query_index.ids[query_rows],
                    index.ids[vector_rows],
                    scores[query_rows, vector_rows],
                ]
            )
        )
    candidates = np.hstack(batch_results)
    return pa.table(
        list(candidates[:, candidates[0] != candidates[1]]),
        ["query_id", "vec_id", "score"],
    )


def _accumulate_scores(
    index: _InvertedIndex, query_index: _InvertedIndex
) -> np.ndarray:
    """Compute scores, one row per query, using the narrowest integer type that cannot overflow."""
    score_bound = index.greatest_norm * query_index.greatest_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(index.ids), len(query_index.ids)), dtype)
    _, *term_positions = np.intersect1d(
        index.terms, query_index.terms, assume_unique=True, return_indices=True
    )
    for term_position, query_term_position in zip(*term_positions):
        vector_rows, weights = index.of(term_position, dtype)
        query_rows, query_weights = query_index.of(query_term_position, dtype)
        if 8 * len(query_rows) < len(query_index.ids):
            scores[np.ix_(vector_rows, query_rows)] += np.outer(weights, query_weights)
        else:
            # When many queries share a term, a dense row update is faster than a scatter-add.
            dense_weights = np.zeros(len(query_index.ids), dtype)
            dense_weights[query_rows] = query_weights
            scores[vector_rows] += np.outer(weights, dense_weights)
    if dtype is object:
        scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores in each row, breaking ties by lowest column index."""
    kth = np.partition(scores, -k, axis=1)[:, -k, None]
    above, tied = scores > kth, scores == kth
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )

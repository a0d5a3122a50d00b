"""Approximate nearest neighbour search by Euclidean distance, with adaptive dimension sampling.

Vectors are randomly rotated and stored as column blocks in the inverted list of their nearest
centroid. A query probes its nearest lists. After a random rotation, the first d of D dimensions
account for about d/D of any squared distance. After each column block, a hypothesis test therefore
prunes candidates whose partial distance is too large to enter the current top k (Gao and Long,
"High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations", 2023). The remaining candidates are rescored on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    sizes_to_bounds,
    pack_list,
    parent_row_indices,
    concat_ranges,
    run_bounds,
    unpack_list,
)
from tillstream.llm.centroids import Centroids, fit_centroids
from tillstream.llm.staging import staged
from tillstream.llm.tasks import (
    apply_in_slices,
    slice_batches,
    broadcast_with_worker_cache,
)
from tillstream.llm.vectors import (
    top_k_per_query,
    search_in_tiles,
    filter_valid_vectors,
)

BLOCK_COLUMNS = 16
# Each index row is a page of at most this many vectors from one inverted list.
PAGE_VECTORS = 256
# Inverted lists are concatenated and split into shards of about this many components, so one task
# handles either many small lists or part of a very large one.
SHARD_COMPONENTS = 2**19
_COMPONENTS_PER_BATCH = 2**21
_ROUTED_BYTES = 2**17
# The rounding error of distances in the rotated space is far below this fraction of a norm.
_ROUNDING_TOLERANCE = 1e-9
_PAGE_SCHEMA = (
    "shard long, list long, ids binary, column_blocks binary, originals binary"
)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: vectors in ``pages``, plus each list's centroid and size."""

    centroids: Centroids
    list_sizes: np.ndarray
    shard_vectors: int
    pages: DataFrame

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        probes: int | None = None,
        tolerance: float = 2.1,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as
        ``score``. Ties are broken by the smaller id. Each query probes ``probes`` lists (default:
        the index's calibrated count), or more if those hold too few vectors, so it gets ``k``
        rows, or all available ones. The probability of wrongly pruning a neighbour decays
        exponentially in ``tolerance`` squared. Queries follow the input rules of `build_index`.
        """
        queries_df = staged(_filter_nonzero_vectors(queries_df))
        get_centroids = _broadcast_centroids(queries_df, self.centroids)
        sizes = self.list_sizes
        shard_vectors = self.shard_vectors
        probes = probes or self.centroids.probes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ROUTED_BYTES):
                nearest_lists = get_centroids().by_distance(
                    get_centroids().padded(batch["embedding"])
                )
                preceding_counts = (
                    sizes[nearest_lists].cumsum(axis=1) - sizes[nearest_lists]
                )
                probe_mask = (np.arange(len(sizes)) < probes) | (preceding_counts <= k)
                rows, ranks = np.nonzero(probe_mask & (sizes[nearest_lists] > 0))
                yield _route_queries_to_shards(
                    batch, rows, nearest_lists[rows, ranks], sizes, shard_vectors
                )

        candidates_df = search_in_tiles(
            self.pages,
            queries_df.mapInArrow(
                route_queries,
                "vec_id long, embedding array<double>, shard long, lists array<long>",
            ),
            queries_df.count(),
            lambda pages, query_batch: _TopKScan(
                query_batch, get_centroids(), k, tolerance
            ).through(pages),
            "double",
        )
        return top_k_per_query(candidates_df, k, F.asc("score"))

    def recall(self, queries_df: DataFrame, k: int) -> float:
        """Compute the recall@k of `search` against an exhaustive scan of all lists."""
        exact_df = self.search(
            queries_df, k, probes=len(self.list_sizes), tolerance=math.inf
        )
        approx_df = self.search(queries_df, k).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        recall_at_k = joined_df.agg(
            F.try_divide(F.count("found"), F.count("*"))
        ).first()[0]
        return 1.0 if recall_at_k is None else recall_at_k


def build_index(
    vectors_df: DataFrame,
    target_recall: float = 0.98,
    sample_components: int = 2**21,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the ``embedding`` of every ``vec_id``.

    The centroids, and the number of lists to probe for ``target_recall``, are fitted on a sample of
    at most ``sample_components`` values, which is 32,768 vectors of 64 dimensions by default.

    A row is dropped if its id or vector is null, if the vector is zero or empty, or if it has a
    null or non-finite component. Rows are deduplicated by id, and shorter vectors are zero-padded.
    Other columns are ignored, and empty input produces an index that returns no results.
    """
    valid_df = staged(_filter_nonzero_vectors(vectors_df))
    num_vectors, max_dim = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dim = math.ceil((max_dim or 1) / BLOCK_COLUMNS) * BLOCK_COLUMNS
    sample_size = max(1, sample_components // dim)
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(num_vectors, 1)))
    sample = (
        valid_df.filter(sample_key < sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    centroids = fit_centroids(
        sample["embedding"], dim, math.isqrt(num_vectors), target_recall, seed
    )
    get_centroids = _broadcast_centroids(valid_df, centroids)

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        return pa.array(get_centroids().nearest(get_centroids().padded(embeddings)))

    def build_pages(vectors: pa.Table) -> pa.Table:
        starts = range(0, len(vectors), PAGE_VECTORS)
        pages = [
            _build_page(vectors.slice(start, PAGE_VECTORS), get_centroids())
            for start in starts
        ]
        return pa.Table.from_pylist(pages)

    assigned_df = staged(
        valid_df.withColumn("list", apply_in_slices(assign_lists, "embedding", "long"))
    )
    sizes = np.zeros(len(centroids.centres), np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        sizes[list_id] = size
    list_start, list_size = (
        F.lit(lookup)[F.col("list")] for lookup in (sizes_to_bounds(sizes), sizes)
    )
    position = list_start + F.pmod(F.xxhash64("vec_id"), list_size)
    shard_vectors = max(1, SHARD_COMPONENTS // dim)
    sharded_df = assigned_df.withColumn("shard", F.floor(position / shard_vectors))
    pages_df = sharded_df.groupBy("shard", "list").applyInArrow(
        build_pages, _PAGE_SCHEMA
    )
    return VectorIndex(centroids, sizes, shard_vectors, staged(pages_df))


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        df.filter(F.exists("embedding", lambda component: component != 0))
    )


def _broadcast_centroids(
    df: DataFrame, centroids: Centroids
) -> Callable[[], Centroids]:
    return broadcast_with_worker_cache(
        df.sparkSession, vars(centroids), lambda fields: Centroids(**fields)
    )


def _to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Rearrange vectors as (block, vector, column) so a scan reads only the data it needs."""
    return np.array(np.hsplit(rotated, rotated.shape[1] // BLOCK_COLUMNS))


def _build_page(vectors: pa.Table, centroids: Centroids) -> dict[str, object]:
    originals = centroids.padded(vectors["embedding"])
    return {
        "shard": vectors["shard"][0].as_py(),
        "list": vectors["list"][0].as_py(),
        "ids": vectors["vec_id"].to_numpy().tobytes(),
        "column_blocks": _to_column_blocks(centroids.rotated(originals)).tobytes(),
        "originals": originals.tobytes(),
    }


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    rows: np.ndarray,
    list_ids: np.ndarray,
    list_sizes: np.ndarray,
    shard_size: int,
) -> pa.RecordBatch:
    """Return one row per query and target shard, with the lists to probe in that shard."""
    list_bounds = sizes_to_bounds(list_sizes)
    first_shard = list_bounds[list_ids] // shard_size
    last_shard = (list_bounds[list_ids + 1] - 1) // shard_size
    num_shards = last_shard - first_shard + 1
    rows = np.repeat(rows, num_shards)
    list_ids = np.repeat(list_ids, num_shards)
    shards = concat_ranges(first_shard, num_shards)
    order = np.lexsort((shards, rows))
    bounds = run_bounds(rows[order], shards[order])
    group_starts = order[bounds[:-1]]
    routed = queries.take(rows[group_starts]).append_column(
        "shard", pa.array(shards[group_starts])
    )
    return routed.append_column("lists", pack_list(list_ids[order], bounds))


class _TopKScan:
    """Tracks the running top-k neighbours for a batch of queries."""

    def __init__(
        self, queries: pa.Table, centroids: Centroids, k: int, tolerance: float
    ) -> None:
        self._ids = queries["vec_id"].to_numpy()
        self._originals = centroids.padded(queries["embedding"])
        self._overhang = centroids.overhang(queries["embedding"])
        rotated = centroids.rotated(self._originals)
        self._blocks = _to_column_blocks(rotated)
        self._norms = np.linalg.norm(rotated, axis=1)
        self._lists, bounds = unpack_list(queries["lists"])
        self._probers = parent_row_indices(bounds)
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self._best = np.full((len(queries), k), np.inf)
        dims_scanned = BLOCK_COLUMNS * np.arange(1, len(self._blocks) + 1)
        # Pruning threshold after each block, as a fraction of the k-th best distance.
        self._allowed = np.sqrt(dims_scanned / dims_scanned[-1]) * (
            1 + tolerance / np.sqrt(dims_scanned)
        )

    def through(self, pages: pa.Table) -> pa.Table:
        """Scan each page for the queries that probe its list, and return each query's top k."""
        dim = self._originals.shape[1]
        batch_size = max(1, _COMPONENTS_PER_BATCH // (PAGE_VECTORS * dim))
        for page in pages.to_pylist():
            ids = np.frombuffer(page["ids"], np.int64)
            blocks = np.frombuffer(page["column_blocks"]).reshape(
                -1, len(ids), BLOCK_COLUMNS
            )
            originals = np.frombuffer(page["originals"]).reshape(-1, dim)
            page_queries = self._probers[self._lists == page["list"]]
            for start in range(0, len(page_queries), batch_size):
                query_idx, vector_idx = self._survivors(
                    page_queries[start : start + batch_size], ids, blocks
                )
                sq_distances = np.square(
                    self._originals[query_idx] - originals[vector_idx]
                ).sum(axis=1)
                self._keep_best(
                    query_idx,
                    ids[vector_idx],
                    np.sqrt(sq_distances + self._overhang[query_idx]),
                )
        query_idx, ranks = np.nonzero(np.isfinite(self._best))
        columns = (
            self._ids[query_idx],
            self._best_ids[query_idx, ranks],
            self._best[query_idx, ranks],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    def _survivors(
        self, query_idx: np.ndarray, ids: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, page vector) index pairs that are not pruned after any block."""
        rows, vector_idx = np.nonzero(self._ids[query_idx, None] != ids)
        radii = (
            self._best[query_idx, -1] * (1 + _ROUNDING_TOLERANCE)
            + self._norms[query_idx] * _ROUNDING_TOLERANCE
        )
        partial_sq_dist = np.zeros(len(rows))
        for query_block, page_block, threshold in zip(
            self._blocks[:, query_idx], blocks, self._allowed
        ):
            differences = query_block.take(rows, axis=0) - page_block.take(
                vector_idx, axis=0
            )
            partial_sq_dist += np.einsum("ij,ij->i", differences, differences)
            keep_idx = np.flatnonzero(
                partial_sq_dist <= np.square(min(threshold, 1) * radii)[rows]
            )
            rows = rows[keep_idx]
            vector_idx = vector_idx[keep_idx]
            partial_sq_dist = partial_sq_dist[keep_idx]
        return query_idx[rows], vector_idx

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_idx)
        k = self._best.shape[1]
        query_idx = np.r_[np.repeat(unique_queries, k), query_idx]
        ids = np.r_[self._best_ids[unique_queries].ravel(), ids]
        distances = np.r_[self._best[unique_queries].ravel(), distances]
        order = np.lexsort((ids, distances, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], unique_queries)[:, None] + np.arange(k)
        ]
        self._best_ids[unique_queries], self._best[unique_queries] = (
            ids[top_k_idx],
            distances[top_k_idx],
        )

"""The vector index's coarse quantizer: centroids fitted on a bounded sample, and a random rotation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import parent_row_indices, unpack_list

_SAMPLES_PER_LIST = 16
_LLOYD_STEPS = 12
_VALIDATION_QUERIES = 256
_VALIDATION_NEIGHBOURS = 10
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Centroids:
    """The inverted lists' ``centres``, relative to ``origin``, and the ``probes`` per query."""

    origin: np.ndarray
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def padded(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a vector column to a matrix, zero-padded or truncated to the index dimension."""
        return _to_padded_matrix(vectors, len(self.origin))

    def overhang(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the amount each vector's truncated components add to its squared distances."""
        values, rows, columns = _to_coo(vectors)
        return np.bincount(
            rows, np.square(values) * (columns >= len(self.origin)), len(vectors)
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and randomly rotate the vectors, preserving pairwise distances."""
        return (vectors - self.origin) @ self.rotation

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list id of each vector's nearest centroid."""
        return _find_nearest_centroids(vectors - self.origin, self.centres)

    def by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return _partial_squared_distances(vectors - self.origin, self.centres).argsort(
            axis=1, kind="stable"
        )


def fit_centroids(
    sample: pa.ChunkedArray, dim: int, num_lists: int, target_recall: float, seed: int
) -> Centroids:
    """Fit up to ``num_lists`` k-means centroids and tune the probe count for ``target_recall``.

    Validation queries are held out of the clustering. Their neighbours are farther away in the
    sample than in the full dataset, so the estimate errs towards probing more lists.
    """
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dim, dim)))
    points = _to_padded_matrix(sample, dim)
    num_lists = min(num_lists, len(points) // _SAMPLES_PER_LIST)
    if num_lists < 2:
        return Centroids(np.zeros(dim), rotation, np.zeros((1, dim)), 1)
    origin = np.median(points, axis=0)
    points = rng.permutation(points - origin)
    validation, training = np.split(
        points, [min(_VALIDATION_QUERIES, len(points) // 4)]
    )
    centres = _k_means(training, num_lists, rng)

    assignments = _find_nearest_centroids(training, centres)
    required_probes = []
    for query in np.unique(validation, axis=0)[:, None]:
        neighbours = _partial_squared_distances(query, training)[0].argpartition(
            _VALIDATION_NEIGHBOURS
        )
        list_ranks = (
            _partial_squared_distances(query, centres)[0]
            .argsort(kind="stable")
            .argsort()
        )
        required_probes.extend(
            list_ranks[assignments[neighbours[:_VALIDATION_NEIGHBOURS]]] + 1
        )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return Centroids(origin, rotation, centres, probes)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.permutation(np.unique(points[: 4 * num_clusters], axis=0))[
        :num_clusters
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centroids(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        sums = np.array(
            [np.bincount(assignments, column, len(centres)) for column in points.T]
        ).T
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _partial_squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the squared distances to ``targets``, minus each vector's own squared norm."""
    return np.einsum("ij,ij->i", targets, targets) - 2 * vectors @ targets.T


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        vectors, len(vectors) * len(centres) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [_partial_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _to_coo(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, bounds = unpack_list(vectors)
    rows = parent_row_indices(bounds)
    return values, rows, np.arange(len(values)) - bounds[rows]


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, rows, columns = _to_coo(vectors)
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix

"""Equal-length vectors as ``array<double>`` columns, and as NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Distance matrices are computed in chunks of about this many entries (2 MB).
_MAX_MATRIX_ENTRIES = 1 << 18


def elementwise_agg(agg_template: str, dim: int) -> Column:
    """Build an array of one SQL aggregate per element, as in ``elementwise_agg("avg(v[{i}])", 3)``.

    Built-in aggregates use partial aggregation before the shuffle, regardless of group size.
    """
    return expr(f"array({', '.join(agg_template.format(i=i) for i in range(dim))})")


def map_vectors(
    column: Column | str, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to each Arrow batch of a vector column."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_list_array(transform(to_matrix(vectors)))

    return transform_batch(column)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


class DistanceTargets:
    """Target vectors with precomputed terms for batched distance queries."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self._origin = np.median(points, axis=0)
        centered = points - self._origin
        factors = [-2 * centered.T, np.ones(len(centered)), (centered**2).sum(axis=1)]
        self._factors = np.ascontiguousarray(np.vstack(factors))

    def squared_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance matrix, with a row per query and a column per target.

        One matrix product computes most entries. It loses precision for pairs that are far closer
        to each other than to the median of the targets, so those are recomputed directly.
        """
        sq_dists, tolerances = self._product(queries)
        rows, columns = _indices_within_limits(sq_dists, tolerances)
        sq_dists[rows, columns] = ((queries[rows] - self.points[columns]) ** 2).sum(
            axis=1
        )
        return sq_dists

    def pairs_within(
        self, queries: np.ndarray, radii: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and squared distances of pairs within each query's radius."""
        sq_radii = np.broadcast_to(radii**2, len(queries))
        sq_dists, tolerances = self._product(queries)
        rows, columns = _indices_within_limits(
            sq_dists, np.maximum(tolerances, sq_radii[:, None])
        )
        pair_sq_dists = sq_dists[rows, columns]
        inexact = pair_sq_dists <= tolerances[rows, 0]
        pair_sq_dists[inexact] = (
            (queries[rows[inexact]] - self.points[columns[inexact]]) ** 2
        ).sum(axis=1)
        in_radius = pair_sq_dists <= sq_radii[rows]
        return rows[in_radius], columns[in_radius], pair_sq_dists[in_radius]

    def _product(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances and a column of tolerances up to which they are unreliable."""
        centered = queries - self._origin
        sq_norms = (centered**2).sum(axis=1, keepdims=True)
        return (
            np.hstack([centered, sq_norms, np.ones_like(sq_norms)]) @ self._factors,
            1e-8 * sq_norms,
        )


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of true entries; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def split_batch(batch: pa.RecordBatch, num_targets: int) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` so that each slice's distances to ``num_targets`` vectors fit in memory."""
    step = max(16, _MAX_MATRIX_ENTRIES // max(num_targets, 1))
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def _indices_within_limits(
    matrix: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of entries within per-row ``limits``, pruning most rows by their minimum."""
    candidate_rows = np.flatnonzero(
        ~(matrix.min(axis=1, initial=np.inf) > limits[:, 0])
    )
    if 2 * len(candidate_rows) > len(matrix):
        return nonzero_indices(matrix <= limits)
    rows, columns = nonzero_indices(matrix[candidate_rows] <= limits[candidate_rows])
    return candidate_rows[rows], columns

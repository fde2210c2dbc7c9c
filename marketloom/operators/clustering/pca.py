"""Principal component analysis in a single pass over the vectors.

MLlib's PCA neither centres its input nor fixes the sign of its axes. Both matter here, since the
coordinates are added to other features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from marketloom.functions.vectors import map_vectors
from marketloom.operators.clustering.vector_table import Moments

# A variance below this fraction of the vectors' mean squared norm is treated as rounding noise.
_NOISE_FLOOR = 1e-14


@dataclass(frozen=True)
class Projection:
    """Maps a vector to ``(vector - mean) @ axes``."""

    mean: np.ndarray
    axes: np.ndarray

    def __call__(self, vectors: Column | str) -> Column:
        mean, axes = self.mean, self.axes
        return map_vectors(vectors, lambda matrix: (matrix - mean) @ axes)


def principal_axes(moments: Moments, num_components: int) -> Projection:
    """Return the projection onto the top ``num_components`` axes by variance.

    Each axis is oriented so that its largest-magnitude entry is positive. Axes with no variance,
    or beyond the input dimension, give the coordinate 0.
    """
    mean, covariance = moments
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = variances[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    magnitudes = np.abs(eigenvectors)
    max_abs_idx = np.argmax(magnitudes >= magnitudes.max(axis=0) - 1e-12, axis=0)
    signs = np.sign(eigenvectors[max_abs_idx, np.arange(len(variances))])
    has_variance = variances > _NOISE_FLOOR * (np.trace(covariance) + mean @ mean)
    return Projection(
        mean,
        np.pad(
            eigenvectors * signs * has_variance,
            [(0, 0), (0, num_components - len(variances))],
        ),
    )


def fit_projection(moments: Moments, width: int) -> Projection:
    """Fit a projection that maps embeddings to ``width`` dimensions.

    If the standard deviation across all entries is above 1, each dimension is standardized first.
    Wider vectors are then reduced by PCA, and narrower ones are zero-padded.
    """
    mean, covariance = moments
    variances = np.diag(covariance).clip(min=0)
    standardize = variances.mean() + mean.var() > 1
    has_variance = variances > _NOISE_FLOOR * mean**2
    scale = np.where(standardize & has_variance, np.sqrt(variances), 1.0)
    if len(mean) <= width:
        return Projection(mean * standardize, np.eye(len(mean), width) / scale[:, None])
    scaled = Moments(mean / scale, covariance / np.outer(scale, scale))
    return Projection(mean, principal_axes(scaled, width).axes / scale[:, None])

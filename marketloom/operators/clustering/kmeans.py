"""K-means that shares each pass over the profiles across all initializations and values of k.

MLlib fits one initialization of one k at a time and does not accept initial centres. Choosing k
from nine candidates with ten initializations each would take ninety fits; here it takes one
sequence of passes. Tasks return only a sum, a count and a sum of squares per centre.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from marketloom.functions.vectors import to_matrix
from marketloom.operators.clustering.centers import (
    MAX_BROADCAST_CENTERS,
    cluster_centers,
    collect_centers,
    nearest_segments,
)
from marketloom.operators.clustering.seeding import seed_centers
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.sources.schemas import empty_table
from marketloom.workspace import materialize

ASSIGNMENT_SCHEMA = "user_id string, segment_id bigint, distance double"


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    ``tolerance`` is the convergence threshold for the centres' total squared shift, relative to
    the mean variance.
    """

    seed: int = 42
    starts: int = 10
    max_rounds: int = 300
    tolerance: float = 1e-4


@dataclass(frozen=True)
class KMeansFit:
    """The result of assigning each profile to the nearest of ``centers``.

    ``inertia`` is computed against the cluster ``means``. An empty cluster's mean is its centre.
    """

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    @classmethod
    def from_sums(cls, centers: np.ndarray, sums: np.ndarray) -> KMeansFit:
        """Build a fit from ``_cluster_sums`` over all profiles."""
        totals = sums[:, :-2]
        sizes = sums[:, -2]
        sum_squares = sums[:, -1]
        means = np.where(
            sizes[:, None] > 0, totals / sizes.clip(min=1)[:, None], centers
        )
        inertia = sum_squares.sum() - (means * totals).sum()
        is_rounding_noise = inertia <= 1e-12 * sum_squares.sum()
        return cls(centers, means, sizes, 0.0 if is_rounding_noise else float(inertia))

    @property
    def movement(self) -> float:
        return float(((self.means - self.centers) ** 2).sum())


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre; ties go to the lowest index."""
    return ((centers * centers).sum(axis=1) - points @ (2 * centers.T)).argmin(axis=1)


def fit_kmeans(
    profiles: VectorTable,
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, KMeansFit]:
    """The best fit for each k. A k above the number of distinct profiles is left out.

    Every start is seeded from all profiles and run to convergence on all of them.
    """
    k_values = list(k_values)
    if not k_values or not profiles.size:
        return {}
    with profiles.cached():
        seeds = seed_centers(profiles, max(k_values), settings.starts, settings.seed)
        initial_centers = [
            centers[:k] for k in k_values for centers in seeds if k <= len(centers)
        ]
        fits = (
            _run_lloyd(profiles, initial_centers, settings, keep_filled=True)
            if initial_centers
            else []
        )
    by_k = groupby(fits, lambda fit: len(fit.centers))
    return {
        k: min(group, key=lambda fit: (not fit.sizes.all(), fit.inertia))
        for k, group in by_k
    }


def assign_segments(profiles: VectorTable, fit: KMeansFit) -> DataFrame:
    """Return each user's segment and the distance to its mean.

    Segments are numbered by descending size, then by lowest user id.
    """
    cluster_ids = np.arange(len(fit.centers))
    order = np.argsort(-fit.sizes)
    if len(set(fit.sizes)) < len(cluster_ids):
        raw_assignments = _assign_to_centers(
            profiles, fit.centers, fit.means, cluster_ids
        )
        min_user_ids = dict(
            raw_assignments.groupBy("segment_id").agg(F.min("user_id")).collect()
        )
        order = sorted(
            cluster_ids,
            key=lambda cluster: (-fit.sizes[cluster], min_user_ids[cluster]),
        )
    return _assign_to_centers(profiles, fit.centers, fit.means, np.argsort(order))


def kmeans_segments(
    profiles: VectorTable, k: int = 5, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Cluster the users into ``k`` segments."""
    fits = fit_kmeans(profiles, [k], settings)
    if k not in fits:
        raise ValueError(f"{k} segments need at least {k} distinct profiles")
    return assign_segments(profiles, fits[k])


def warm_start(
    profiles: VectorTable,
    centers: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    max_shipped: int = MAX_BROADCAST_CENTERS,
) -> DataFrame:
    """Run k-means from the ``centers`` of existing segments, preserving their ids.

    Up to ``max_shipped`` centres are broadcast. Above that, a join-based implementation keeps
    them distributed and gives the same result.
    """
    collected = collect_centers(centers, max_shipped)
    if collected is None:
        return _warm_start_by_joins(profiles, centers, settings, max_shipped)
    segment_ids, initial_centers = collected
    if not len(segment_ids):
        return empty_table(profiles.spark, ASSIGNMENT_SCHEMA)
    with profiles.cached():
        (fit,) = _run_lloyd(profiles, [initial_centers], settings, keep_filled=False)
    return _assign_to_centers(profiles, fit.means, fit.means, segment_ids)


def _warm_start_by_joins(
    profiles: VectorTable,
    centers: DataFrame,
    settings: KMeansSettings,
    max_shipped: int,
) -> DataFrame:
    users = profiles.rows.select("user_id", "profile")
    centers = materialize(centers)
    squared_shift = expr(
        "aggregate(zip_with(center, old, (a, b) -> a - b), 0d, (s, x) -> s + x * x)"
    )
    for _ in range(settings.max_rounds):
        nearest = nearest_segments(users, centers, max_shipped)
        means = cluster_centers(users, nearest, profiles.width)
        updated = centers.selectExpr("segment_id", "center as old").join(
            means, "segment_id", "left"
        )
        centers = materialize(updated.withColumn("center", coalesce("center", "old")))
        if centers.agg(F.sum(squared_shift)).first()[0] <= _convergence_threshold(
            profiles, settings
        ):
            break
    return nearest_segments(users, centers, max_shipped).drop("margin")


def _convergence_threshold(profiles: VectorTable, settings: KMeansSettings) -> float:
    return (
        settings.tolerance * np.diag(profiles.moments.covariance).clip(min=1e-20).mean()
    )


def _append_count_and_squared_norm(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.ones(len(points)), (points * points).sum(axis=1)]
    )


def _cluster_sums(augmented_points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the vector sum, count and sum of squared norms of each centre's nearest points."""
    nearest = nearest_center(augmented_points[:, :-2], centers)
    return (nearest == np.arange(len(centers))[:, None]).astype(
        np.float64
    ) @ augmented_points


def _evaluate(profiles: VectorTable, models: Sequence[np.ndarray]) -> list[KMeansFit]:
    """Run one iteration of Lloyd's algorithm for each set of centres in a single pass."""

    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        augmented_points = _append_count_and_squared_norm(points)
        return np.vstack(
            [_cluster_sums(augmented_points, centers) for centers in models]
        )

    end_offsets = np.cumsum([len(centers) for centers in models])
    stacked = profiles.total(compute_partial_sums).reshape(end_offsets[-1], -1)
    return [
        KMeansFit.from_sums(*pair)
        for pair in zip(models, np.split(stacked, end_offsets[:-1]))
    ]


def _run_lloyd(
    profiles: VectorTable,
    initial_centers: Sequence[np.ndarray],
    settings: KMeansSettings,
    keep_filled: bool,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm from each set of initial centres.

    With ``keep_filled``, a run stops before it would produce an empty cluster.
    """
    threshold = _convergence_threshold(profiles, settings)
    fits = _evaluate(profiles, initial_centers)
    stopped = set()
    for _ in range(settings.max_rounds - 1):
        active = [
            i
            for i, fit in enumerate(fits)
            if fit.movement > threshold and i not in stopped
        ]
        if not active:
            break
        for i, fit in zip(active, _evaluate(profiles, [fits[i].means for i in active])):
            if keep_filled and not fit.sizes.all():
                stopped.add(i)
            else:
                fits[i] = fit
    return fits


def _assign_to_centers(
    profiles: VectorTable,
    centers: np.ndarray,
    means: np.ndarray,
    segment_ids: np.ndarray,
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch[1])
            nearest = nearest_center(points, centers)
            distances = np.linalg.norm(points - means[nearest], axis=1)
            yield pa.record_batch(
                {
                    "user_id": batch[0],
                    "segment_id": segment_ids[nearest],
                    "distance": distances,
                }
            )

    return profiles.rows.select("user_id", profiles.column).mapInArrow(
        assign_batches, ASSIGNMENT_SCHEMA
    )

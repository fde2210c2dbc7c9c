"""Model selection for the number of segments (k)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.vectors import DistanceTargets
from marketloom.operators.clustering.estimates import (
    SILHOUETTE_TOLERANCE,
    SampleStats,
    estimate_means,
)
from marketloom.operators.clustering.kmeans import (
    KMeansFit,
    KMeansSettings,
    fit_kmeans,
    nearest_center,
)
from marketloom.operators.clustering.vector_table import VectorTable

# Weights of the two quality metrics in a candidate's score.
SILHOUETTE_WEIGHT = 0.6
CALINSKI_HARABASZ_WEIGHT = 0.4

CANDIDATE_SCHEMA = """
    k int, centers array<array<double>>, inertia double, silhouette double,
    calinski_harabasz double, score double, chosen boolean"""


@dataclass(frozen=True)
class Candidate:
    """A number of segments. It has no fit if there are fewer distinct profiles than that."""

    k: int
    fit: KMeansFit | None = None
    silhouette: float | None = None
    calinski_harabasz: float | None = None
    score: float = 0.0


def score_candidates(
    profiles: VectorTable,
    min_k: int = 2,
    max_k: int = 10,
    settings: KMeansSettings = KMeansSettings(),
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> list[Candidate]:
    """Fit and score each k in the range that is below the number of users.

    Silhouette scores are estimated to within ``tolerance`` of their exact values.
    """

    def compute_sample_stats(sample_size: int) -> SampleStats:
        scores = _compute_silhouettes(
            profiles, list(fits.values()), profiles.sample(sample_size, settings.seed)
        )
        return SampleStats(
            scores.shape[1], scores.mean(axis=1).tolist(), scores.std(axis=1).max()
        )

    k_values = range(min_k, min(max_k, profiles.size - 1) + 1)
    fits = fit_kmeans(profiles, k_values, settings)
    silhouettes = (
        estimate_means(tolerance, profiles.size, compute_sample_stats) if fits else []
    )
    ch_scores = [_calinski_harabasz(fit) for fit in fits.values()]
    candidates_by_k = {}
    for (k, fit), silhouette, ch_score in zip(fits.items(), silhouettes, ch_scores):
        normalized_ch = ch_score / max(ch_scores) if ch_score else 0.0
        score = (
            SILHOUETTE_WEIGHT * max(silhouette, 0.0)
            + CALINSKI_HARABASZ_WEIGHT * normalized_ch
        )
        candidates_by_k[k] = Candidate(k, fit, silhouette, ch_score, score)
    return [candidates_by_k.get(k, Candidate(k)) for k in k_values]


def best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the highest-scoring candidate, breaking ties by lowest k."""
    return min(candidates, key=lambda candidate: (-candidate.score, candidate.k))


def candidate_table(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    columns = {
        "k": [c.k for c in candidates],
        "centers": [c.fit.centers.tolist() if c.fit else None for c in candidates],
        "inertia": [c.fit.inertia if c.fit else None for c in candidates],
        "silhouette": [c.silhouette for c in candidates],
        "calinski_harabasz": [c.calinski_harabasz for c in candidates],
        "score": [c.score for c in candidates],
        "chosen": [c is best_candidate(candidates) for c in candidates],
    }
    return spark.createDataFrame(pa.table(columns), CANDIDATE_SCHEMA)


def _calinski_harabasz(fit: KMeansFit) -> float:
    num_users, k = fit.sizes.sum(), len(fit.sizes)
    between_dispersion = fit.sizes @ (
        (fit.means - fit.sizes @ fit.means / num_users) ** 2
    ).sum(axis=1)
    return (
        float(between_dispersion / (k - 1) / (fit.inertia / (num_users - k)))
        if fit.inertia
        else 1.0
    )


def _compute_silhouettes(
    profiles: VectorTable, fits: Sequence[KMeansFit], samples: np.ndarray
) -> np.ndarray:
    """Compute exact silhouette coefficients of ``samples`` against all users, for each fit.

    Pairwise distances do not depend on the fit, so a single pass computes them once and sums them
    by cluster for every fit.
    """
    centers_by_fit = [fit.centers for fit in fits]

    def sum_distances_by_cluster(points: np.ndarray) -> np.ndarray:
        labels = np.column_stack(
            [nearest_center(points, centers) for centers in centers_by_fit]
        )
        # Pre-aggregate points that share a cluster in every fit.
        group_labels, group_ids = np.unique(labels, axis=0, return_inverse=True)
        order = np.argsort(group_ids)
        targets = DistanceTargets(points[order])
        offsets = np.unique(group_ids[order], return_index=True)[1]
        sums = np.empty((len(samples), len(group_labels)))
        for start in range(0, len(samples), 32):
            sq_dists = targets.squared_distances(samples[start : start + 32])
            sums[start : start + 32] = np.add.reduceat(
                np.sqrt(sq_dists, out=sq_dists), offsets, axis=1
            )
        memberships = [
            np.eye(len(centers))[label]
            for centers, label in zip(centers_by_fit, group_labels.T)
        ]
        return np.hstack(memberships).T @ sums.T

    stacked_sums = profiles.total(sum_distances_by_cluster).reshape(-1, len(samples))
    sums_by_fit = np.split(
        stacked_sums, np.cumsum([len(centers) for centers in centers_by_fit])[:-1]
    )
    return np.array(
        [_probe_scores(samples, fit, sums) for fit, sums in zip(fits, sums_by_fit)]
    )


def _probe_scores(
    samples: np.ndarray, fit: KMeansFit, distance_sums: np.ndarray
) -> np.ndarray:
    labels = nearest_center(samples, fit.centers)
    is_own_cluster = labels == np.arange(len(fit.centers))[:, None]
    num_other_members = fit.sizes[labels] - 1
    intra_dists = (distance_sums * is_own_cluster).sum(axis=0) / num_other_members.clip(
        min=1
    )
    inter_dists = np.where(
        is_own_cluster, np.inf, distance_sums / fit.sizes[:, None]
    ).min(axis=0)
    return np.where(
        num_other_members > 0,
        (inter_dists - intra_dists) / np.maximum(intra_dists, inter_dists),
        0.0,
    )

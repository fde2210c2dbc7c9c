"""Greedy k-means++ initialization (Arthur and Vassilvitskii, 2007) over all profiles.

Sampling is weighted by squared distance: each profile's sampling key is an exponential variate
divided by its squared distance, and the smallest key is selected. Each task returns only its local
minima, so even a tiny outlying cluster is found. All restarts share each pass over the data, and
each pass adds one center.
"""

from __future__ import annotations

import numpy as np

from marketloom.functions.hashing import exponential_draws
from marketloom.functions.vectors import DistanceTargets
from marketloom.operators.clustering.vector_table import VectorTable

# Number of candidates sampled per center. The one that reduces inertia the most is selected.
_TRIALS = 4


def seed_centers(
    profiles: VectorTable, k: int, num_restarts: int, seed: int
) -> np.ndarray:
    """``k`` centres for each start, or as many as there are distinct profiles.

    The first centres of a start are themselves a start for a smaller k.
    """
    rng = np.random.default_rng(seed)
    restart_ids = np.arange(num_restarts)
    centers = np.empty((num_restarts, 0, profiles.width))
    _, next_samples = _evaluate_and_sample_trials(profiles, centers, centers, rng)
    samples = next_samples[:, 0, :1]
    while centers.shape[1] < k and np.isfinite(samples[..., 0]).all():
        trials = samples[..., 1:]
        inertias, next_samples = _evaluate_and_sample_trials(
            profiles, centers, trials, rng
        )
        # Round to float32 so that summation order does not break ties between trials.
        best = inertias.astype(np.float32).argmin(axis=1)
        centers = np.hstack([centers, trials[restart_ids, best, None]])
        samples = next_samples[restart_ids, best]
    return centers


def _evaluate_and_sample_trials(
    profiles: VectorTable,
    selected_centers: np.ndarray,
    trials: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inertia and next trials that would result from selecting each trial, per restart.

    Each next trial holds its sampling key followed by its profile. Sampling is uniform when there
    are no centers yet.
    """
    salts = rng.integers(2**63, size=(len(selected_centers), _TRIALS, 1))
    shape = len(selected_centers), max(trials.shape[1], 1), _TRIALS, 2 + profiles.width

    def evaluate_batch(points: np.ndarray, user_hashes: np.ndarray) -> np.ndarray:
        targets = DistanceTargets(points)
        results = np.empty(shape)
        for result, centers, candidates, salt in zip(
            results, selected_centers, trials, salts
        ):
            sq_dists = (
                targets.squared_distances(candidates)
                if len(candidates)
                else np.ones((1, len(points)))
            )
            sq_dists = np.minimum(
                sq_dists, targets.squared_distances(centers).min(axis=0, initial=np.inf)
            )
            with np.errstate(divide="ignore"):
                sampling_keys = (
                    exponential_draws(user_hashes ^ salt) / sq_dists[:, None]
                )
            result[..., 0], result[..., 1] = sq_dists.sum(
                axis=1, keepdims=True
            ), sampling_keys.min(axis=2)
            result[..., 2:] = points[sampling_keys.argmin(axis=2)]
        return results

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left.reshape(shape)
        right = right.reshape(shape)
        merged = np.where(left[..., 1:2] <= right[..., 1:2], left, right)
        merged[..., 0] = left[..., 0] + right[..., 0]
        return merged.ravel()

    results = profiles.fold(evaluate_batch, combine).reshape(shape)
    return results[:, :, 0, 0], results[..., 1:]

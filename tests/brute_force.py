"""Brute-force reference implementations for clustering tests, using full distance matrices."""

from __future__ import annotations

import numpy as np


def make_blobs(
    n_samples: int, seed: int, groups: int = 4, width: int = 12, spread: float = 0.08
):
    """Generate Gaussian blobs around random centers and return the points and their labels."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(groups, size=n_samples)
    return (
        rng.random((groups, width))[labels] + rng.normal(0, spread, (n_samples, width)),
        labels,
    )


def make_edge_case_points(n_samples: int, seed: int, width: int = 12) -> np.ndarray:
    """Generate blobs with a third of the points identical, some duplicate pairs and one outlier."""
    points, _ = make_blobs(n_samples, seed, width=width)
    points[::3] = points[0]
    points[1:20:3] = points[2:21:3]
    points[-1] = 40.0
    return points


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    matrix = distances(points, points)
    np.fill_diagonal(matrix, np.inf)
    return matrix


def neighbor_preservation_score(
    points: np.ndarray, embedding: np.ndarray, n_neighbors: int = 15
) -> float:
    """Return the mean fraction of each point's nearest neighbors preserved in ``embedding``."""
    neighbors = (
        np.argsort(pairwise_distances(space))[:, :n_neighbors]
        for space in (points, embedding)
    )
    return np.mean(
        [
            len(set(original) & set(embedded)) / n_neighbors
            for original, embedded in zip(*neighbors)
        ]
    )


def project_with_pca(points: np.ndarray, n_components: int) -> np.ndarray:
    centered = points - points.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False)[2][:n_components]
    return (
        centered
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    within = inertia(points, labels)
    k = len(np.unique(labels))
    between = inertia(points, np.zeros(len(points))) - within
    return (between / (k - 1)) / (within / (len(points) - k))


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for row, label in zip(distances(points, points), labels):
        n_other_members = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            row[labels == other].mean() for other in np.unique(labels) if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    for _ in range(300):
        labels = distances(centers, points).argmin(axis=0)
        previous_centers = centers.copy()
        centers = previous_centers.copy()
        centers[np.unique(labels)] = means(points, labels)
        if ((centers - previous_centers) ** 2).sum() <= tolerance * points.var(
            axis=0
        ).mean():
            break
    return centers


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` converged runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            sq_distances = distances(centers, points).min(axis=0) ** 2
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        inertias.append(
            inertia(
                points,
                distances(run_lloyd_kmeans(points, centers), points).argmin(axis=0),
            )
        )
    return min(inertias)


def dbscan(points: np.ndarray, min_samples: int, eps: float | None = None):
    """Return the cluster labels, point types (core, border or noise) and the ``eps`` used."""
    if eps is None:
        eps = np.percentile(pairwise_distances(points).min(axis=1), 90)
    adjacency = distances(points, points) <= eps + 1e-9
    is_core = adjacency.sum(axis=1) >= min_samples
    clusters = []
    unvisited = set(np.flatnonzero(is_core))
    while unvisited:
        cluster, frontier = set(), {min(unvisited)}
        while frontier:
            cluster |= frontier
            frontier = (
                set(np.flatnonzero(adjacency[list(frontier)].any(axis=0) & is_core))
                - cluster
            )
        clusters.append(sorted(cluster))
        unvisited -= cluster
    labels = np.full(len(points), -1)
    for label, cluster in enumerate(
        sorted(clusters, key=lambda cluster: (-len(cluster), cluster[0]))
    ):
        labels[adjacency[cluster].any(axis=0) & (labels < 0)] = label
    return (
        labels,
        np.where(is_core, "core", np.where(labels < 0, "noise", "border")),
        eps,
    )

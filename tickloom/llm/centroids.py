"""k-means clustering on a bounded sample."""

import numpy as np


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def fit_centroids(
    points: np.ndarray, n_clusters: int, n_iterations: int = 10
) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, independent of the order of ``points``.

    Empty input produces a single centroid at the origin.
    """
    points = np.unique(points, axis=0).astype(np.float64)
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).choice(
        points, min(n_clusters, len(points)), replace=False
    )
    for _ in range(n_iterations):
        assignments = nearest(points, centroids)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids

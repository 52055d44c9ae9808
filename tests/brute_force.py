"""Brute-force reference implementations of k-means and silhouette scores for testing the jobs."""

import math

import numpy as np
import pyarrow.parquet as pq


def read_valid_vectors(
    data_dir: str, table: str = "products_features", dim: int = 3
) -> dict[int, list]:
    """Return the table's vectors that consist of exactly `dim` finite values, keyed by id."""
    ids, vectors, *_ = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()
    return {
        id_: vector
        for id_, vector in zip(ids, vectors)
        if vector
        and len(vector) == dim
        and None not in vector
        and all(map(math.isfinite, vector))
    }


def to_matrix(vectors, dim: int = 3) -> np.ndarray:
    return np.array(list(vectors), dtype=float).reshape(-1, dim)


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each of `others`."""
    return np.square(points[:, None] - others[None]).sum(axis=2)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 20
) -> tuple[np.ndarray, list]:
    """Return the final centroids and each iteration's cost, reassignment and empty cluster counts."""
    history = []
    prev_labels = np.full(len(points), -1)
    for _ in range(max_iter):
        distances = pairwise_squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        num_empty = len(centroids) - len(set(labels))
        history.append(
            (
                float(distances.min(axis=1).sum()),
                int((labels != prev_labels).sum()),
                num_empty,
            )
        )
        new_centroids = centroids.copy()
        for label in set(labels):
            new_centroids[label] = points[labels == label].mean(axis=0)
        converged = np.linalg.norm(new_centroids - centroids, axis=1).max() <= 1e-4
        centroids, prev_labels = new_centroids, labels
        if converged:
            break
    return centroids, history


def best_kmeans_cost(points: np.ndarray, k: int, starts: int = 40) -> float:
    """Return the lowest cost of `starts` k-means++ runs, which is near-optimal on small inputs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (
                weights := pairwise_squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            pairwise_squared_distances(points, run_lloyd(points, centroids, 100)[0])
            .min(axis=1)
            .sum()
        )
    return min(costs)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> list[tuple[int, float]]:
    """Return each point's nearest other cluster and silhouette, from pairwise squared distances."""
    results = []
    for label, distances in zip(labels, pairwise_squared_distances(points, points)):
        other_labels = sorted(set(labels) - {label})
        b, neighbour = min(
            (distances[labels == other].mean(), int(other)) for other in other_labels
        )
        num_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_peers, 1)
        results.append(
            (neighbour, float((b - a) / max(a, b)) if num_peers and max(a, b) else 0.0)
        )
    return results


def assert_good_clustering(
    points: np.ndarray,
    labels,
    k: int = 5,
    settled_share: float = 0.95,
    excess: float = 1.3,
) -> None:
    """Assert that the clustering is consistent and near-optimal.

    Identical points must share a label, at least `settled_share` of the points must be assigned to
    their nearest centroid, and the cost must be at most `excess` times the best reference cost.
    """
    if not len(points):
        return
    labels = np.array(labels)
    cluster_ids = np.unique(labels)
    assert set(cluster_ids) <= set(range(k))
    assert len(set(zip(map(tuple, points), labels))) == len(set(map(tuple, points)))
    distances = pairwise_squared_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in cluster_ids]),
    )
    assert (cluster_ids[distances.argmin(axis=1)] == labels).mean() >= settled_share
    cost = distances[np.arange(len(points)), np.searchsorted(cluster_ids, labels)].sum()
    assert cost <= excess * best_kmeans_cost(points, k) + 1e-9

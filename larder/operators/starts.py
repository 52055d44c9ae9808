"""Centroid initialization from a weighted summary of the data, a few dozen points per cluster."""

import numpy as np

from larder.functions import blocks

_SWAPS_PER_CLUSTER = 5
_REFINE_ITERATIONS = 15


def init_centroids(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centroids from distinct `vectors` using weighted k-means++ and random swaps.

    Each swap resamples two centroids and is accepted unless it increases the cost. This escapes
    the poor local optima caused by a few extreme outliers.
    """
    vectors = vectors[weights > 0]
    weights = weights[weights > 0]
    if len(vectors) <= k:
        return vectors
    block = np.ascontiguousarray(vectors.T)
    best, best_cost = vectors[:0], np.inf
    for _ in range(_SWAPS_PER_CLUSTER * k):
        sampled = _sample_remaining_centroids(
            rng.permutation(best)[2:], block, weights, k, rng
        )
        centroids = _refine_centroids(sampled, block, weights)
        cost = weights @ blocks.nearest(block, centroids)[1]
        if cost <= best_cost:
            best, best_cost = centroids, cost
    return best


def _sample_remaining_centroids(
    centroids: np.ndarray,
    block: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample centroids until there are k, by weight times squared distance to the nearest one."""
    while len(centroids) < k:
        scores = (
            weights * blocks.nearest(block, centroids)[1] if len(centroids) else weights
        )
        sampled_idx = np.argmax(scores / rng.exponential(size=len(weights)))
        centroids = np.vstack([centroids, block[:, sampled_idx]])
    return centroids


def _refine_centroids(
    centroids: np.ndarray, block: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations until convergence or the iteration limit."""
    for _ in range(_REFINE_ITERATIONS):
        membership = (
            blocks.nearest(block, centroids)[0] == np.arange(len(centroids))[:, None]
        ) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        updated = np.divide(
            membership @ block.T, sizes, out=centroids.copy(), where=sizes > 0
        )
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids

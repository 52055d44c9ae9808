"""K-means that fits multiple models at once.

`pyspark.ml.clustering.KMeans` cannot warm-start from saved centroids, reports no per-iteration
metrics, gives different clusters when the partitioning changes, and rereads the data for every k
and every restart. Here one pass over the points updates all models, and executors return only
per-centroid sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from larder.functions import blocks
from larder.operators.models import Centroids
from larder.operators.points import Points, cached_points
from larder.operators.starts import init_centroids

CLUSTER_COUNT = 5
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
SEED = 1

_MIN_DRAWS = 3
_CANDIDATES_PER_CLUSTER = 8


@dataclass(frozen=True)
class ClusterStats:
    """Per-centroid statistics from one pass: size, cost, newly assigned count and vector sum."""

    centroids: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    newcomers: np.ndarray
    sums: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its current centroid if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.divide(self.sums, sizes, out=self.centroids.copy(), where=sizes > 0)

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.costs.sum())


@dataclass
class FitResult:
    """A model's centroids and the cluster statistics from each iteration."""

    centroids: np.ndarray
    iterations: list[ClusterStats] = field(default_factory=list)

    @property
    def previous(self) -> np.ndarray | None:
        """The centroids before the last iteration, or None if no iteration has run."""
        return self.iterations[-1].centroids if self.iterations else None

    @property
    def last_move(self) -> float:
        """The largest centroid shift in the last iteration."""
        return float(
            np.linalg.norm(self.centroids - self.previous, axis=1).max(initial=0)
        )


def collect_cluster_stats(
    points: Points,
    models: Sequence[np.ndarray],
    previous_models: Sequence[np.ndarray | None] | None = None,
) -> list[ClusterStats]:
    """Assign points to their nearest centroids and return each model's statistics, in one pass."""
    if not points.count or not models:
        totals = np.zeros((sum(map(len, models)), 3 + points.dimensions))
    else:
        pairs = list(zip(models, previous_models or [None] * len(models)))
        totals = points.add_up(
            lambda block: np.vstack(
                [blocks.compute_cluster_stats(block, *pair) for pair in pairs]
            ),
            (sum(map(len, models)), 3 + points.dimensions),
        )
    parts = np.split(totals, np.cumsum([len(model) for model in models])[:-1])
    return [
        ClusterStats(
            model,
            part[:, 0].astype(int),
            part[:, 1],
            part[:, 2].astype(int),
            part[:, 3:],
        )
        for model, part in zip(models, parts)
    ]


def refine_centroids(
    points: Points,
    initial_centroids: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    count_newcomers: bool = False,
) -> list[FitResult]:
    """Run Lloyd's algorithm from each set of initial centroids.

    Each iteration moves every centroid to its cluster's mean; empty clusters keep their centroid.
    A model stops when no centroid moves more than `tolerance`, or after `max_iterations`. Counting
    reassigned points needs a second search per point, so it is opt-in via `count_newcomers`.
    """
    fits = [
        FitResult(np.asarray(centroids, dtype=float)) for centroids in initial_centroids
    ]
    active = fits
    for _ in range(max_iterations):
        previous = [fit.previous if count_newcomers else None for fit in active]
        for fit, stats in zip(
            active,
            collect_cluster_stats(points, [fit.centroids for fit in active], previous),
        ):
            fit.iterations.append(stats)
            fit.centroids = stats.means
        active = [fit for fit in active if fit.last_move > tolerance]
    return fits


def initialise_centroids(
    points: Points, cluster_counts: Sequence[int], seed: int = SEED, restarts: int = 1
) -> list[np.ndarray]:
    """Return initial centroids for each restart and each k in `cluster_counts`, ordered by restart.

    Uses k-means|| (Bahmani et al., 2012): a few passes sample well-separated candidates, one pass
    weights them, and the weighted candidates are then clustered. Restarts share passes over the
    data, but each has its own seed and candidates.
    """
    rngs = np.random.default_rng(seed).spawn(restarts)
    candidate_stats = collect_cluster_stats(
        points, _sample_candidates(points, max(cluster_counts), rngs)
    )
    return [
        init_centroids(stats.means, stats.sizes, k, rng)
        for stats, rng in zip(candidate_stats, rngs)
        for k in cluster_counts
    ]


def fit_models(
    points: Points, cluster_counts: Sequence[int], seed: int = SEED, restarts: int = 1
) -> list[np.ndarray]:
    """Fit one model on all points for each result of `initialise_centroids`.

    Centroids are sorted in ascending order, so cluster ids don't depend on the initialisation. A
    model has fewer than k centroids only if there are fewer than k distinct vectors.
    """
    if not points.count:
        return [np.empty((0, points.dimensions))] * (restarts * len(cluster_counts))
    fits = refine_centroids(
        points, initialise_centroids(points, cluster_counts, seed, restarts)
    )
    return [fit.centroids[np.lexsort(fit.centroids.T[::-1])] for fit in fits]


def fit_centroids(
    df: DataFrame,
    dimensions: int,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    key: str = "id",
) -> Centroids:
    """Fit a single model on the finite vectors in `features`; see `fit_models`."""
    with cached_points(df, dimensions, key) as points:
        return Centroids.numbered(fit_models(points, [k], seed)[0])


def _sample_candidates(
    points: Points, k: int, rngs: Sequence[np.random.Generator]
) -> list[np.ndarray]:
    """Sample distinct candidate centroids for each RNG: several per cluster, or all available."""
    target_count = _CANDIDATES_PER_CLUSTER * k
    candidates = [np.empty((0, points.dimensions)) for _ in rngs]
    active, rounds = range(len(rngs)), 0
    while active:
        requests = [(candidates[i], int(rngs[i].integers(1 << 62))) for i in active]
        samples = {
            i: sample
            for i, sample in zip(active, points.draw(target_count, requests))
            if len(sample)
        }
        for i, sample in samples.items():
            candidates[i] = np.unique(np.vstack([candidates[i], sample]), axis=0)
        rounds += 1
        active = [
            i
            for i in samples
            if rounds < _MIN_DRAWS or len(candidates[i]) < target_count
        ]
    return candidates

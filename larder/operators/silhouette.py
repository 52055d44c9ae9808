"""Exact silhouette scores using squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to the points of a cluster equals its squared distance to the
cluster's mean plus the cluster's `spread`, the mean squared distance of its points to that mean.
Scoring a point therefore requires only the size, mean and spread of each cluster.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.functions import blocks
from larder.functions.distance import nearest_centre
from larder.operators.clusters import build_cluster_lookup, with_cluster_stats
from larder.operators.joins import MAX_LOOKUP_ROWS, Lookup
from larder.operators.kmeans import ClusterStats
from larder.operators.points import Points
from larder.sources.scratch import materialize


def point_silhouettes(
    points_df: DataFrame, dimensions: int, clusters_per_pass: int = MAX_LOOKUP_ROWS
) -> DataFrame:
    """Return each point's `id`, `prediction`, `neighbour` (nearest other cluster) and `silhouette`.

    Points in singleton clusters score 0. With only one cluster, the last two columns are null.
    `points_df` is read twice, plus once for each additional batch of `clusters_per_pass` clusters.
    """
    cluster_lookup = build_cluster_lookup(points_df, clusters_per_pass)
    scored_df = with_cluster_stats(points_df, cluster_lookup, dimensions).selectExpr(
        "id",
        "prediction",
        "features",
        "try_divide((squared_distance + spread) * point_count, point_count - 1) AS own_distance",
        "double(NULL) AS other_distance",
        "int(NULL) AS neighbour",
    )
    for pass_index, candidates in enumerate(
        batched(_iter_sorted_clusters(cluster_lookup), clusters_per_pass)
    ):
        scored_df = _update_nearest_neighbour(
            materialize(scored_df) if pass_index else scored_df, candidates
        )
    intra_dist = F.col("own_distance")
    inter_dist = F.col("other_distance")
    silhouette = (
        F.when(inter_dist.isNull(), None)
        .when(
            intra_dist != inter_dist,
            (inter_dist - intra_dist) / F.greatest(intra_dist, inter_dist),
        )
        .otherwise(0.0)
    )
    return scored_df.select(
        "id", "prediction", "neighbour", silhouette.alias("silhouette")
    )


def model_silhouettes(
    points: Points, model_stats: Sequence[ClusterStats]
) -> list[float | None]:
    """Compute each model's mean silhouette in one pass; None if under two clusters have points."""
    valid_indices = [
        i for i, stats in enumerate(model_stats) if np.count_nonzero(stats.sizes) > 1
    ]
    models = [_non_empty_cluster_stats(model_stats[i]) for i in valid_indices]
    if not models:
        return [None] * len(model_stats)
    score_sums = points.add_up(
        lambda block: np.array(
            [blocks.silhouette_sum(block, *model) for model in models]
        ),
        (len(models),),
    )
    mean_scores = dict(zip(valid_indices, (score_sums / points.count).tolist()))
    return [mean_scores.get(i) for i in range(len(model_stats))]


def _iter_sorted_clusters(cluster_lookup: Lookup) -> Iterator[Row]:
    if cluster_lookup.is_small:
        return iter(sorted(cluster_lookup.rows.collect()))
    return cluster_lookup.rows.orderBy("prediction").toLocalIterator()


def _update_nearest_neighbour(
    scored_df: DataFrame, candidates: Sequence[Row]
) -> DataFrame:
    """Update each point's `neighbour` and `other_distance` if a candidate cluster is nearer."""
    cluster_ids, _, means, spreads = zip(*candidates)
    nearest = nearest_centre(
        "features", cluster_ids, np.array(means), np.array(spreads), "prediction"
    )
    is_nearer = F.expr("other_distance IS NULL OR rival.distance < other_distance")
    return scored_df.withColumn("rival", nearest).withColumns(
        {
            "other_distance": F.least("other_distance", "rival.distance"),
            "neighbour": F.when(is_nearer, F.col("rival.number")).otherwise(
                F.col("neighbour")
            ),
        }
    )


def _non_empty_cluster_stats(stats: ClusterStats) -> tuple[np.ndarray, ...]:
    non_empty = stats.sizes > 0
    centroids = stats.centroids[non_empty]
    means = stats.means[non_empty]
    sizes = stats.sizes[non_empty]
    spreads = stats.costs[non_empty] / sizes - np.square(means - centroids).sum(axis=1)
    return centroids, means, np.maximum(spreads, 0), sizes

"""Summary statistics and comparison metrics for existing clusterings.

*Points* are rows of `id`, a finite vector `features` and the cluster id `prediction`. Nothing
here assumes a small number of clusters or balanced cluster sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.distance import squared_distance
from larder.operators.joins import MAX_LOOKUP_ROWS, Lookup
from larder.operators.numbering import with_consecutive_ids


def summarise_clusters(points: DataFrame) -> DataFrame:
    """Compute each cluster's size, vector sum, sum of squared norms, centroid and `cost` (SSE)."""
    x, size = F.col("x"), F.count("*")
    # Give constant values an exact mean and zero cost, which floating-point sums don't guarantee.
    is_constant = F.min(x) == F.max(x)
    axis_stats = (
        points.select("prediction", F.posexplode("features").alias("axis", "x"))
        .groupBy("prediction", "axis")
        .agg(
            size.alias("size"),
            F.sum(x).alias("total"),
            F.sum(x * x).alias("squares"),
            F.when(is_constant, F.min(x)).otherwise(F.sum(x) / size).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.var_pop(x) * size).alias("cost"),
        )
    )
    by_axis = F.sort_array(F.collect_list(F.struct("axis", "total", "mean")))
    return axis_stats.groupBy("prediction").agg(
        F.max("size").alias("point_count"),
        by_axis["total"].alias("feature_sum"),
        F.sum("squares").alias("squared_norm_sum"),
        by_axis["mean"].alias("centroid"),
        F.sum("cost").alias("cost"),
    )


def build_cluster_lookup(
    points: DataFrame, max_broadcast_rows: int = MAX_LOOKUP_ROWS
) -> Lookup:
    """Build a lookup of each cluster's `point_count`, `centroid` and `spread`.

    `spread` is the mean squared distance to the centroid.
    """
    summary = summarise_clusters(points).selectExpr(
        "prediction", "point_count", "centroid", "cost / point_count AS spread"
    )
    return Lookup(summary, "prediction", max_broadcast_rows)


def with_cluster_stats(
    points: DataFrame, cluster_lookup: Lookup, dimensions: int
) -> DataFrame:
    """Add each point's cluster statistics and its `squared_distance` to the centroid."""
    distance = squared_distance("features", "centroid", dimensions)
    return cluster_lookup.attach_to(points, spread_by="id").withColumn(
        "squared_distance", distance
    )


def renumber(predictions: DataFrame, points: DataFrame) -> DataFrame:
    """Renumber the clusters in `predictions` from 0, ordered by centroid.

    Empty clusters sort last. Ties are broken by the old cluster id.
    """
    centroids = summarise_clusters(points).select("prediction", "centroid")
    clusters = (
        predictions.select("prediction")
        .distinct()
        .join(centroids, "prediction", "left")
    )
    clusters = clusters.withColumn("is_empty", F.isnull("centroid"))
    ranked = with_consecutive_ids(
        clusters, "is_empty", "centroid", "prediction", name="rank"
    )
    rank_lookup = Lookup(ranked.select("prediction", "rank"), "prediction")
    return rank_lookup.attach_to(predictions, spread_by="id").selectExpr(
        "id", "prediction AS old_prediction", "int(rank) AS prediction"
    )


def count_cluster_transitions(
    old_predictions: DataFrame, new_predictions: DataFrame
) -> DataFrame:
    """Count the ids for each pair of old and new `prediction`; null means unassigned."""
    before = old_predictions.select("id", F.col("prediction").alias("old_prediction"))
    after = new_predictions.select("id", F.col("prediction").alias("new_prediction"))
    transitions = (
        before.join(after, "id", "full")
        .groupBy("old_prediction", "new_prediction")
        .agg(F.count("*").alias("product_count"))
    )
    old_cluster_size = F.sum("product_count").over(Window.partitionBy("old_prediction"))
    return transitions.withColumn("share", F.col("product_count") / old_cluster_size)


def compute_adjusted_rand_index(
    labels: DataFrame, first_col: str, second_col: str, by: str
) -> DataFrame:
    """Compute `point_count` and the adjusted Rand index of two cluster columns per `by` group.

    Pair counts come from the contingency table, so pairs are never materialized. The index is
    null for fewer than two points, and 1 for two clusterings that are trivially identical.
    """
    grouping_sets = [
        [by, first_col, second_col],
        [by, first_col],
        [by, second_col],
        [by],
    ]
    group_sizes = (
        labels.groupBy(by, first_col, second_col)
        .count()
        .groupingSets(grouping_sets, by, first_col, second_col)
        .agg(F.grouping_id().alias("margin"), F.sum("count").alias("size"))
    )
    pair_counts = group_sizes.groupBy(by).agg(
        F.max("size").alias("point_count"),
        *(
            _count_ordered_pairs(
                F.when(F.col("margin") == grouping_id, F.col("size"))
            ).alias(name)
            for grouping_id, name in enumerate(
                ["in_both", "in_first", "in_second", "in_all"]
            )
        ),
    )
    expected = "double(in_first) * double(in_second) / double(in_all)"
    ari_sql = f"""CASE
        WHEN point_count < 2 THEN NULL
        WHEN in_first = in_second AND in_first IN (0, in_all) THEN 1D
        ELSE (double(in_both) - {expected}) / (double(in_first + in_second) / 2 - {expected})
    END"""
    return pair_counts.select(by, "point_count", F.expr(ari_sql).alias("adjusted_rand"))


def _count_ordered_pairs(size: Column) -> Column:
    """Count ordered pairs within groups, as a decimal: sizes in the billions overflow 64 bits."""
    return F.sum(size.cast("decimal(18)") * (size - 1).cast("decimal(18)"))

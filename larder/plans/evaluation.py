"""Jobs that evaluate and compare clusterings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.distance import nearest_centre_per_model
from larder.operators import clusters, kmeans
from larder.operators.points import cached_points
from larder.operators.silhouette import model_silhouettes, point_silhouettes
from larder.plans.datasets import (
    CURRENT_MODEL,
    read_clustered_points,
    load_saved_model,
    load_saved_models,
    read_feature_vectors,
    read_embeddings,
)
from larder.schemas import DIMENSIONS, EMBEDDING_DIMENSIONS
from larder.sources.inputs import read_input, create_local_df
from larder.sources.scratch import materialize


def silhouette_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's silhouette score and nearest neighbouring cluster.

    A negative score indicates that the product is assigned to the wrong cluster.
    """
    return point_silhouettes(
        materialize(read_clustered_points(spark, data_dir)), DIMENSIONS
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean silhouette score of the stored clustering.

    The score ranges from -1 to 1, with higher values indicating better separation. It requires at
    least two clusters.
    """
    cluster_totals = (
        silhouette_per_product(spark, data_dir)
        .groupBy("prediction")
        .agg(F.count("*").alias("size"), F.sum("silhouette").alias("total"))
    )
    return cluster_totals.selectExpr(
        "coalesce(sum(size), 0) AS point_count",
        "int(count(*)) AS cluster_count",
        "sum(total) / sum(size) AS silhouette",
    )


def silhouette_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score and the number of negative scores per embedding label."""
    labelled = read_embeddings(spark, data_dir).filter("label IS NOT NULL")
    points = labelled.withColumnRenamed("label", "prediction")
    scores = point_silhouettes(points, EMBEDDING_DIMENSIONS)
    return scores.groupBy(F.col("prediction").alias("label")).agg(
        F.count("*").alias("point_count"),
        F.avg("silhouette").alias("silhouette"),
        F.count_if(F.col("silhouette") < 0).alias("negative_count"),
    )


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, sums, centroid (mean) and cost of each stored cluster."""
    return clusters.summarise_clusters(read_clustered_points(spark, data_dir))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's cost and silhouette on the stored vectors, in two passes total."""
    models = load_saved_models(spark, data_dir)
    with cached_points(read_feature_vectors(spark, data_dir), DIMENSIONS) as points:
        model_stats = kmeans.collect_cluster_stats(
            points, [model.positions for model in models.values()]
        )
        scores = model_silhouettes(points, model_stats)
    rows = [
        (name, len(stats.centroids), (stats.sizes > 0).sum(), stats.cost, score)
        for name, stats, score in zip(models, model_stats, scores)
    ]
    schema = (
        "model_name string, k int, used_clusters int, cost double, silhouette double"
    )
    return create_local_df(spark, rows, schema)


def renumber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored predictions with cluster ids ordered by centroid.

    K-means assigns cluster ids arbitrarily; relabelling makes runs comparable.
    """
    predictions = read_input(spark, data_dir, "products_predictions")
    return clusters.renumber(predictions, read_clustered_points(spark, data_dir))


def cluster_migration(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Count cluster transitions from the stored predictions to a saved model's predictions.

    Returns one row per (old, new) cluster pair, with its `share` of the old cluster.
    """
    predictions = read_input(spark, data_dir, "products_predictions")
    model = load_saved_model(spark, data_dir, model_name)
    return clusters.count_cluster_transitions(
        predictions, model.assign(read_feature_vectors(spark, data_dir))
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's adjusted Rand index against the stored clustering, in one pass.

    The index is 1 for clusterings that are identical up to relabelling, and near 0 for
    independent ones.
    """
    models = load_saved_models(spark, data_dir)
    assignments = nearest_centre_per_model(
        "features", [model.positions for model in models.values()]
    )
    labels = read_clustered_points(spark, data_dir).select(
        "prediction", F.posexplode(assignments).alias("model_no", "choice")
    )
    scores = clusters.compute_adjusted_rand_index(
        labels, "prediction", "choice", by="model_no"
    )
    model_names = create_local_df(
        spark, enumerate(models), "model_no int, model_name string"
    )
    return (
        model_names.join(scores, "model_no", "left")
        .fillna({"point_count": 0})
        .drop("model_no")
    )

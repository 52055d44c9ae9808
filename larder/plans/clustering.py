"""Jobs that train, refit and apply k-means models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import kmeans
from larder.operators.cleaning import with_finite
from larder.operators.edits import rescore
from larder.operators.kmeans import CLUSTER_COUNT, SEED
from larder.operators.models import Centroids, ClusterModel
from larder.operators.points import cached_points
from larder.operators.scaling import Scaler
from larder.operators.silhouette import model_silhouettes
from larder.plans import datasets
from larder.plans.datasets import (
    CURRENT_MODEL,
    load_saved_model,
    load_saved_models,
    read_feature_vectors,
)
from larder.schemas import DIMENSIONS, EMBEDDING_DIMENSIONS, FEATURES
from larder.sources.inputs import read_input, create_local_df
from larder.sources.scratch import output_folder
from larder.sources.tables import BucketedTable, save_table


def assign_nearest_centroid(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return each stored vector's nearest centroid in a saved model and the squared distance."""
    model = load_saved_model(spark, data_dir, model_name)
    return model.assign(read_feature_vectors(spark, data_dir)).drop("features")


def refit_from_saved_centroids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Warm-start k-means from a saved model to keep cluster ids stable, and save the result.

    Returns each final centroid with its point count and cost, and the number of iterations run.
    Centroids of empty clusters are left unchanged.
    """
    saved = load_saved_model(spark, data_dir, model_name)
    with cached_points(read_feature_vectors(spark, data_dir), DIMENSIONS) as points:
        (fit,) = kmeans.refine_centroids(points, [saved.positions])
        (stats,) = kmeans.collect_cluster_stats(points, [fit.centroids])
    refitted = Centroids(saved.numbers, fit.centroids).to_frame(spark, "refitted")
    save_table(refitted, f"{output_folder(spark, out_dir)}/centroids_refitted")
    rows = [
        (cluster_id, centroid, len(fit.iterations), size, cost)
        for cluster_id, centroid, size, cost in zip(
            saved.numbers, stats.centroids, stats.sizes, stats.costs
        )
    ]
    schema = "prediction int, centroid array<double>, rounds int, point_count bigint, cost double"
    return create_local_df(spark, rows, schema)


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost, reassignments and empty clusters per iteration, starting from each saved model.

    Shows whether the limit of 20 iterations suffices. Cost is measured before the centroid update.
    """
    models = load_saved_models(spark, data_dir)
    with cached_points(read_feature_vectors(spark, data_dir), DIMENSIONS) as points:
        initial_centroids = [model.positions for model in models.values()]
        fits = (
            kmeans.refine_centroids(points, initial_centroids, count_newcomers=True)
            if points.count
            else []
        )
    rows = [
        (name, iteration, stats.cost, stats.newcomers.sum(), (stats.sizes == 0).sum())
        for name, fit in zip(models, fits)
        for iteration, stats in enumerate(fit.iterations, 1)
    ]
    schema = "model_name string, round_no int, cost double, reassigned bigint, empty_clusters int"
    return create_local_df(spark, rows, schema)


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = range(2, 11),
    seed: int = SEED,
) -> DataFrame:
    """Fit a model for each k in `counts` and flag the one with the best silhouette score.

    All models share their passes over the data. Values of k above the number of distinct vectors
    are skipped, and ties go to the smallest k.
    """
    with cached_points(read_feature_vectors(spark, data_dir), DIMENSIONS) as points:
        fitted = zip(sorted(counts), kmeans.fit_models(points, sorted(counts), seed))
        model_stats = kmeans.collect_cluster_stats(
            points, [model for k, model in fitted if len(model) == k]
        )
        scores = model_silhouettes(points, model_stats)
    scored_indices = [i for i, score in enumerate(scores) if score is not None]
    best_idx = max(scored_indices, key=lambda i: scores[i], default=None)
    rows = [
        (
            len(stats.centroids),
            cluster_id,
            centroid,
            size,
            stats.cost,
            scores[i],
            i == best_idx,
        )
        for i, stats in enumerate(model_stats)
        for cluster_id, (centroid, size) in enumerate(zip(stats.centroids, stats.sizes))
    ]
    schema = (
        "k int, prediction int, centroid array<double>, point_count bigint, cost double, "
        "silhouette double, chosen boolean"
    )
    return create_local_df(spark, rows, schema)


def best_of_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restarts: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means from several random initializations; flag and save the lowest-cost fit.

    A single initialization can converge to a poor clustering, so each restart samples its own
    candidates. Restarts share only their passes over the data.
    """
    with cached_points(read_feature_vectors(spark, data_dir), DIMENSIONS) as points:
        model_stats = kmeans.collect_cluster_stats(
            points, kmeans.fit_models(points, [CLUSTER_COUNT], seed, restarts)
        )
    best = min(model_stats, key=lambda stats: stats.cost)
    centroids = Centroids.numbered(best.centroids).to_frame(spark, "best")
    save_table(centroids, f"{output_folder(spark, out_dir)}/centroids_best")
    rows = [
        (restart, cluster_id, centroid, size, stats.cost, stats is best)
        for restart, stats in enumerate(model_stats, 1)
        for cluster_id, (centroid, size) in enumerate(zip(stats.centroids, stats.sizes))
    ]
    schema = (
        "restart int, prediction int, centroid array<double>, point_count bigint, cost double, "
        "best boolean"
    )
    return create_local_df(spark, rows, schema)


def fit_on_sample_assign_all(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.1,
    at_least: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on a random sample, then assign every vector to a cluster.

    The sampling fraction is `share`, raised if needed for an expected sample size of `at_least`.
    Sampling hashes the id, so it is deterministic across partitionings and task retries.
    """
    vectors = read_feature_vectors(spark, data_dir)
    fraction = max(share, at_least / max(vectors.count(), 1))
    uniform_hash = F.pmod(F.xxhash64("id", F.lit(seed)), 2**52) / 2**52
    flagged = vectors.withColumn("in_sample", uniform_hash < fraction)
    centroids = kmeans.fit_centroids(flagged.filter("in_sample"), DIMENSIONS, seed=seed)
    return centroids.assign(flagged).select("id", "in_sample", "prediction")


def cluster_wide_vectors(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit five clusters on all 64-dimensional embeddings and return each embedding's cluster."""
    vectors = datasets.read_embeddings(spark, data_dir)
    centroids = kmeans.fit_centroids(vectors, EMBEDDING_DIMENSIONS, seed=seed)
    return centroids.assign(vectors).select(F.col("id").alias("vec_id"), "prediction")


def train_save_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit and save the scaler and centroids as one model, then reload it and score the edits.

    Returns each centroid, scaled and in nutrition units, with its training row and edit counts.
    """
    folder = output_folder(spark, out_dir)
    training = datasets.read_training_rows(spark, data_dir)
    scaler = Scaler.fit(training, FEATURES)
    with cached_points(scaler.transform(training), DIMENSIONS) as points:
        (stats,) = kmeans.collect_cluster_stats(
            points, kmeans.fit_models(points, [CLUSTER_COUNT], seed)
        )
    trained = ClusterModel(scaler, Centroids.numbered(stats.centroids))

    model = ClusterModel.from_frame(
        save_table(trained.to_frame(spark), f"{folder}/cluster_model")
    )
    scored = model.score(datasets.read_scorable_edits(spark, data_dir)).select(
        "edit_id", "prediction"
    )
    saved_predictions = save_table(scored, f"{folder}/edit_predictions")
    edit_counts = dict(saved_predictions.groupBy("prediction").count().collect())
    rows = [
        (
            cluster_id,
            centroid,
            model.scaler.unscaled(centroid),
            size,
            edit_counts.get(cluster_id, 0),
        )
        for cluster_id, (centroid, size) in enumerate(
            zip(model.centroids.positions, stats.sizes)
        )
    ]
    schema = (
        "prediction int, centroid array<double>, raw_centroid array<double>, "
        "training_count bigint, edit_count bigint"
    )
    return create_local_df(spark, rows, schema)


def rescore_changed_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the raw table with the current model, apply the edits, and return changed predictions.

    The scaler and centroids are not refitted. A null prediction means the features aren't finite.
    """
    model = datasets.load_current_model(spark, data_dir)
    products = read_input(spark, data_dir, "products_raw")
    clustered = BucketedTable(
        spark, f"{output_folder(spark, out_dir)}/products_clustered"
    )
    clustered.replace(
        model.score(with_finite(products, FEATURES)).select("id", "prediction")
    )
    return rescore(
        clustered, products, read_input(spark, data_dir, "product_edits"), model
    )

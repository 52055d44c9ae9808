"""Loaders for the input datasets and saved models shared by several jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from larder.operators.cleaning import complete_rows, filter_valid_vectors, with_finite
from larder.operators.models import Centroids, ClusterModel, load_centroids
from larder.operators.scaling import Scaler
from larder.operators.series import readings
from larder.schemas import DIMENSIONS, EMBEDDING_DIMENSIONS, FEATURES, JOB_LABELS
from larder.sources.exports import unpack_archive
from larder.sources.inputs import read_input
from larder.sources.scratch import create_temp_path

CURRENT_MODEL = "current"


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports as CSV files and return their temporary directory.

    The directory is kept until the application ends.
    """
    path = create_temp_path(spark)
    unpack_archive(read_input(spark, data_dir, "product_csv"), path)
    return path


def unpack_exports_with_original_headers(
    spark: SparkSession, data_dir: str, *archives: str
) -> str:
    """Unpack `archives` like `unpack_exports`, preserving the original file names and headers."""
    path = create_temp_path(spark)
    lines = reduce(
        DataFrame.union, (read_input(spark, data_dir, name) for name in archives)
    )
    unpack_archive(lines, path, keep_names=True)
    return path


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete raw product rows used to fit the scaler and centroids."""
    return complete_rows(read_input(spark, data_dir, "products_raw"), FEATURES)


def fit_training_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    """Fit a scaler on the training rows."""
    return Scaler.fit(read_training_rows(spark, data_dir), FEATURES)


def load_saved_models(spark: SparkSession, data_dir: str) -> dict[str, Centroids]:
    """Load the centroids of every saved model, keyed by model name."""
    return load_centroids(read_input(spark, data_dir, "model_centroids"))


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> Centroids:
    """Load the centroids of one saved model without reading the other models."""
    centroids = read_input(spark, data_dir, "model_centroids")
    return load_centroids(centroids.filter(centroids.model_name == name))[name]


def load_current_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Build a model from the current centroids and a scaler fitted on the training rows."""
    centroids = load_saved_model(spark, data_dir, CURRENT_MODEL)
    return ClusterModel(fit_training_scaler(spark, data_dir), centroids)


def read_scorable_edits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated edits with finite features, selecting the id, `columns` and features."""
    edits = with_finite(read_input(spark, data_dir, "product_edits"), FEATURES)
    return edits.select("edit_id", *columns, *FEATURES).distinct()


def read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the features table that have a valid vector."""
    return filter_valid_vectors(
        read_input(spark, data_dir, "products_features"), DIMENSIONS
    )


def read_clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid feature vectors with their stored cluster predictions.

    Jobs that read the result twice materialize it so that the join runs only once.
    """
    predictions = read_input(spark, data_dir, "products_predictions")
    return read_feature_vectors(spark, data_dir).join(predictions, "id")


def read_clustered_products(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join raw products with their stored predictions. Ids are unique, so there is no hot key."""
    predictions = read_input(spark, data_dir, "products_predictions")
    return read_input(spark, data_dir, "products_raw").join(predictions, "id", how)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid embeddings as `id`, `features` and `label`."""
    embeddings = read_input(spark, data_dir, "embeddings").toDF(
        "id", "features", "label"
    )
    valid = filter_valid_vectors(embeddings, EMBEDDING_DIMENSIONS)
    return valid.withColumn("features", valid.features.cast("array<double>"))


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scraped container metrics."""
    return read_input(spark, data_dir, "metric_samples")


def read_job_samples(
    spark: SparkSession, data_dir: str, selector: Mapping[str, str]
) -> DataFrame:
    """Read the finite samples of the series matching `selector`, keyed by pod and container id."""
    return readings(metric_samples(spark, data_dir), selector, JOB_LABELS)

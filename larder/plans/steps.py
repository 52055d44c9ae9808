"""The four pipeline steps that turn CSV exports into published clusters.

Steps exchange data only through tables, so each can run as a separate Spark application. Each step
fully overwrites its output table, making it safe to rerun. Failures always propagate to the caller.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from larder.config import Config
from larder.operators import kmeans
from larder.operators.cleaning import complete_rows, filter_valid_vectors, with_finite
from larder.operators.csv_checks import infer_column_types, require_header
from larder.operators.models import Centroids, ClusterModel
from larder.operators.numbering import with_generated_ids
from larder.operators.points import cached_points
from larder.operators.scaling import Moments, Scaler
from larder.operators.silhouette import model_silhouettes
from larder.schemas import PRODUCT_COLUMNS
from larder.sources.exports import (
    read_fields,
    read_headers,
    read_products,
    typed_fields,
)
from larder.sources.files import Folder
from larder.sources.tables import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class StepReport:
    """Summary of a step's output table, metrics and fitted parameters.

    The extract step sets `scaler`: the name, count, mean and standard deviation of each feature, in
    order. The model step copies the `scaler` used for its input features and adds `centroids` and
    `silhouette`. The load step sets `preview` to the first few published rows.
    """

    step: str
    table: str
    row_count: int
    silhouette: float | None = None
    scaler: list[list] | None = None
    centroids: list[list[float]] | None = None
    preview: list[dict] | None = None

    def cluster_model(self) -> ClusterModel:
        """Rebuild the fitted model from a model step's report.

        The model scores new products consistently with the published predictions.
        """
        if self.scaler is None or self.centroids is None:
            raise ValueError(
                "only a model step on the features of an extract step has a model"
            )
        scaler = Scaler(
            {feature: Moments(*moments) for feature, *moments in self.scaler}
        )
        return ClusterModel(scaler, Centroids.numbered(np.array(self.centroids)))


def seed(spark: SparkSession, config: Config) -> StepReport:
    """Generate an id for each exported record and overwrite the raw table.

    The write is retried because the database may still be starting when the first step runs. Any
    existing `id` column in the exports is replaced by the generated id. Unless `infer_types` is
    set, nothing is written if any export's header differs from the product columns.
    """
    if config.exports is None:
        raise ValueError("the seed step needs the setting 'exports'")
    products = with_generated_ids(_read_exports(spark, config).drop("id"))
    target = config.table(spark, config.raw_table)
    config.seed_retry.run(lambda: target.replace(products))
    return _build_report(spark, "seed", config, target)


def extract(spark: SparkSession, config: Config) -> StepReport:
    """Drop invalid products, standardise the features and overwrite the features table."""
    filter_rows = complete_rows if config.complete_rows_only else with_finite
    products = filter_rows(
        config.table(spark, config.raw_table).read(), config.features
    )
    target = config.table(spark, config.features_table)
    scaler = Scaler.fit(products, config.features)
    target.replace(scaler.transform(products).select("id", "features"))
    moments = [[feature, *astuple(stats)] for feature, stats in scaler.moments.items()]
    return _build_report(spark, "extract", config, target, scaler=moments)


def model(spark: SparkSession, config: Config) -> StepReport:
    """Cluster the feature vectors, evaluate the clustering and overwrite the predictions table."""
    features = config.table(spark, config.features_table).read()
    vectors = filter_valid_vectors(features, len(config.features))
    with cached_points(vectors, len(config.features)) as points:
        log.info(
            "model: read %d rows, %d of them usable", features.count(), points.count
        )
        models = kmeans.fit_models(points, [config.clusters], config.random_seed)
        (silhouette,) = model_silhouettes(
            points, kmeans.collect_cluster_stats(points, models)
        )
    log.info("model: mean silhouette %s", silhouette)
    target = config.table(spark, config.predictions_table)
    target.replace(
        Centroids.numbered(models[0]).assign(vectors).select("id", "prediction")
    )
    extract_report = latest_report(spark, config, "extract")
    scaler = (
        extract_report.scaler
        if extract_report and extract_report.table == config.features_table
        else None
    )
    details = {
        "silhouette": silhouette,
        "scaler": scaler,
        "centroids": models[0].tolist(),
    }
    return _build_report(spark, "model", config, target, **details)


def load(spark: SparkSession, config: Config) -> StepReport:
    """Publish the predictions unchanged as the clustered table."""
    predictions = config.table(spark, config.predictions_table).read()
    preview = [row.asDict() for row in predictions.take(PREVIEW_ROWS)]
    log.info("load: preview %s", preview)
    target = config.table(spark, config.clustered_table)
    target.replace(predictions)
    return _build_report(spark, "load", config, target, preview=preview)


STEPS = {"seed": seed, "extract": extract, "model": model, "load": load}


def run_step(
    spark: SparkSession,
    config: Config,
    step: str,
    on_start: Callable[[str], None] | None = None,
) -> StepReport:
    """Run the named step. The load step is retried on failure according to `config.load_retry`."""

    def run_attempt() -> StepReport:
        if on_start:
            on_start(step)
        return STEPS[step](spark, config)

    return config.load_retry.run(run_attempt) if step == "load" else run_attempt()


def latest_report(spark: SparkSession, config: Config, step: str) -> StepReport | None:
    """Return the report from the last successful execution of `step`, or None if none was saved.

    Covers both standalone executions and workflow runs.
    """
    reports_folder = _reports_folder(spark, config)
    file_name = reports_folder and reports_folder.last_child(step)
    return (
        StepReport(**reports_folder.read_json(f"{step}/{file_name}"))
        if file_name
        else None
    )


def _read_exports(spark: SparkSession, config: Config) -> DataFrame:
    if not config.infer_types:
        require_header(read_headers(spark, config.exports), PRODUCT_COLUMNS)
        return read_products(spark, config.exports)
    fields = read_fields(spark, config.exports)
    column_types = sorted(infer_column_types(fields).collect())
    return fields.select(
        typed_fields({row.column_name: row.data_type for row in column_types})
    )


def _reports_folder(spark: SparkSession, config: Config) -> Folder | None:
    return (
        Folder(spark, f"{config.journal_folder()}/reports")
        if config.has_journal
        else None
    )


def _build_report(
    spark: SparkSession, step: str, config: Config, table: Table, **details
) -> StepReport:
    report = StepReport(step, config.table_names[step], table.read().count(), **details)
    log.info("%s: wrote %d rows to %s", step, report.row_count, report.table)
    if reports_folder := _reports_folder(spark, config):
        sequence_number = (
            int((reports_folder.last_child(step) or "0").removesuffix(".json")) + 1
        )
        reports_folder.create_json(
            f"{step}/{sequence_number:010d}.json", asdict(report)
        )
    return report

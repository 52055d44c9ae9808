"""Jobs that run the workflow steps, individually or end to end, on a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import Config
from larder.functions.names import quoted
from larder.operators.cleaning import complete_rows
from larder.operators.numbering import first_by_id
from larder.plans.datasets import unpack_exports_with_original_headers, unpack_exports
from larder.plans.runs import RunJournal, run_workflow
from larder.plans.steps import STEPS, run_step
from larder.schemas import EXPORTED_FEATURES, NUTRIENTS, WIDE_COLUMN_ORDER
from larder.sources.inputs import input_path, read_input, create_local_df
from larder.sources.scratch import output_folder


def seed_products_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed step: ingest the CSV exports into the raw table, generating an id for each record.

    Every non-header, non-blank line becomes a row, including malformed and duplicate lines.
    Missing fields, empty fields and unparseable numbers become null.
    """
    config = Config(output_folder(spark, out_dir), unpack_exports(spark, data_dir))
    return _run_step_and_read_output("seed", spark, config)


def seed_with_inferred_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed step: ingest exports with arbitrary columns, using header names and inferred types.

    Fields are mapped by their own file's header. A column's type is the first of int, bigint,
    double, timestamp, boolean and string that fits all its values across all files. The table keeps
    the header names; the returned DataFrame replaces their hyphens with underscores.
    """
    raw_df = _run_step_and_read_output(
        "seed", spark, _build_wide_export_config(spark, data_dir, out_dir)
    )
    known_columns = [name for name in WIDE_COLUMN_ORDER if name in raw_df.columns]
    columns = [
        "id",
        *known_columns,
        *(name for name in raw_df.columns[1:] if name not in known_columns),
    ]
    return raw_df.select(
        *(F.col(quoted(name)).alias(name.replace("-", "_")) for name in columns)
    )


def extract_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract step: standardise energy, protein and fat for complete products.

    Scaling prevents the much larger energy values from dominating the clustering. A product
    is complete if no column is null or NaN and its features are finite.
    """
    config = Config(
        output_folder(spark, out_dir), raw_table=input_path(data_dir, "products_raw")
    )
    return _run_step_and_read_output("extract", spark, config)


def extract_all_nutrients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract step: standardise all six nutrients, allowing missing values in other columns."""
    config = Config(
        output_folder(spark, out_dir),
        raw_table=input_path(data_dir, "products_raw"),
        features_table="products_nutrients",
        features=NUTRIENTS,
        complete_rows_only=False,
    )
    return _run_step_and_read_output("extract", spark, config)


def cluster_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model step: fit k-means and assign each valid feature vector to one of five clusters.

    A valid vector has exactly three finite values. The centroids and mean silhouette score are
    recorded in the run journal; see `steps.latest_report`.
    """
    source_path = input_path(data_dir, "products_features")
    config = Config(output_folder(spark, out_dir), features_table=source_path)
    return _run_step_and_read_output("model", spark, config)


def load_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load step: publish the predictions as the clustered table."""
    source_path = input_path(data_dir, "products_predictions")
    config = Config(output_folder(spark, out_dir), predictions_table=source_path)
    return _run_step_and_read_output("load", spark, config)


def preview_products_clustered(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, rows: int = 100
) -> DataFrame:
    """Return the rows with the lowest ids as a deterministic, read-only preview of the clusters.

    Reads the clustered table in `warehouse` if given. Otherwise reads the predictions in
    `data_dir`, which the load step would publish unchanged.
    """
    if warehouse is None:
        return first_by_id(read_input(spark, data_dir, "products_predictions"), rows)
    config = Config(warehouse)
    return first_by_id(config.table(spark, config.clustered_table).read(), rows)


def run_all_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full workflow; return each published product with its code, features and cluster.

    The three tables are co-partitioned by segment, so these joins need no shuffle.
    """
    config = Config(output_folder(spark, out_dir), unpack_exports(spark, data_dir))
    run_workflow(spark, config)
    table_names = (config.raw_table, config.features_table, config.clustered_table)
    raw_df, features_df, clustered_df = (
        config.table(spark, name).read() for name in table_names
    )
    return raw_df.select("id", "code").join(features_df, "id").join(clustered_df, "id")


def run_with_model_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_preview: Callable[[list[dict]], None] | None = None,
) -> DataFrame:
    """Run the workflow on exports with arbitrary columns and validate the saved model.

    Returns one row per reloaded centroid with its product count, plus the run's counts and
    silhouette score. `mismatch_count` should be 0: it counts predictions that differ, or are
    missing on either side, between the published table and the raw table rescored with the
    reloaded scaler and centroids. Five published rows are logged, recorded in the `RunJournal`
    and passed to `on_preview`.
    """
    config = _build_wide_export_config(spark, data_dir, out_dir)
    run_workflow(spark, config)
    journal = RunJournal(spark, config.journal_folder(), resume=True)
    seed_report, extract_report, model_report, load_report = map(
        journal.finished, STEPS
    )
    if on_preview:
        on_preview(load_report.preview)
    model = model_report.cluster_model()

    products_df = complete_rows(
        config.table(spark, config.raw_table).read(), config.features
    )
    published_df = config.table(spark, config.clustered_table).read()
    comparison_df = model.score(products_df, "rescored").join(
        published_df, "id", "full"
    )
    pair_counts = comparison_df.groupBy("rescored", "prediction").count().collect()
    mismatch_count = sum(
        count for rescored, prediction, count in pair_counts if rescored != prediction
    )
    run_metrics = (
        seed_report.row_count,
        extract_report.row_count,
        mismatch_count,
        model_report.silhouette,
    )
    rows = [
        (
            cluster_id,
            centroid,
            sum(count for rescored, _, count in pair_counts if rescored == cluster_id),
            *run_metrics,
        )
        for cluster_id, centroid in enumerate(model_report.centroids)
    ]
    schema = (
        "prediction int, centroid array<double>, product_count bigint, seeded_count bigint, "
        "kept_count bigint, mismatch_count bigint, silhouette double"
    )
    return create_local_df(spark, rows, schema)


def _build_wide_export_config(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Config:
    exports_dir = unpack_exports_with_original_headers(
        spark, data_dir, "wide_export_csv"
    )
    output_dir = output_folder(spark, out_dir)
    return Config(output_dir, exports_dir, infer_types=True, features=EXPORTED_FEATURES)


def _run_step_and_read_output(
    step: str, spark: SparkSession, config: Config
) -> DataFrame:
    return config.table(spark, run_step(spark, config, step).table).read()

"""Jobs that validate the model input and fit and apply the scaler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clock import day_of
from larder.operators import cleaning
from larder.plans.datasets import read_scorable_edits, fit_training_scaler
from larder.schemas import DIMENSIONS, FEATURES, NUTRIENTS
from larder.sources.inputs import read_input
from larder.sources.scratch import output_folder
from larder.sources.tables import save_table

# Physical limits per 100 g: 100 g of any nutrient, and 900 kcal (pure fat).
NUTRIENT_UPPER_BOUNDS = {**dict.fromkeys(NUTRIENTS, 100), "energy_kcal_100g": 900}


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the products that fail the completeness filter on a missing value.

    Also counts those for which that column is the sole cause. Null and NaN count as missing;
    empty strings and infinities do not.
    """
    return cleaning.count_missing_values(
        read_input(spark, data_dir, "products_raw").drop("id")
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble unscaled feature vectors and flag the rows that pass the completeness filter."""
    return cleaning.assemble_features(
        read_input(spark, data_dir, "products_raw"), FEATURES
    )


def check_stored_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the stored feature vectors and return the quarantined rows.

    Writes `features_accepted` and `features_quarantined`. `reason` is the first failed check, in
    this order: 'null_array', 'wrong_length', 'null_element', 'not_finite'.
    """
    folder = output_folder(spark, out_dir)
    vectors = read_input(spark, data_dir, "products_features")
    save_table(
        cleaning.filter_valid_vectors(vectors, DIMENSIONS),
        f"{folder}/features_accepted",
    )
    invalid_vectors = cleaning.find_invalid_vectors(vectors, DIMENSIONS)
    return save_table(invalid_vectors, f"{folder}/features_quarantined").drop(
        "features"
    )


def implausible_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range nutrient values per 100 g, which would distort the scaler and clusters."""
    products = read_input(spark, data_dir, "products_raw")
    violations = cleaning.find_out_of_range_values(
        products, ["id", "code"], NUTRIENT_UPPER_BOUNDS
    )
    return violations.select("id", "nutrient", "code", "amount", "reason")


def fit_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on complete products and save each feature's mean and standard deviation.

    Use `Scaler.from_frame` to rebuild the scaler from the returned DataFrame.
    """
    moments = fit_training_scaler(spark, data_dir).to_frame(spark)
    return save_table(moments, f"{output_folder(spark, out_dir)}/scaler")


def scale_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of product edits with the scaler fitted on the raw table.

    Returns one row per edit with finite features. Edits are not used to fit the scaler.
    """
    edits = read_scorable_edits(spark, data_dir, "code")
    return (
        fit_training_scaler(spark, data_dir)
        .transform(edits)
        .select("edit_id", "code", "features")
    )


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean and standard deviation of the edits' scaled features.

    Edits distributed like the raw table have a mean near 0 and a standard deviation near 1. Drift
    from these values indicates when to refit.
    """
    scaler = fit_training_scaler(spark, data_dir)
    return (
        read_scorable_edits(spark, data_dir, "received_at")
        .select(
            day_of("received_at"),
            *(scaler.scaled(name).alias(name) for name in FEATURES),
        )
        .unpivot("day", FEATURES, "feature", "scaled")
        .groupBy("day", "feature")
        .agg(
            F.count("*").alias("edit_count"),
            F.avg("scaled").alias("scaled_mean"),
            F.stddev_samp("scaled").alias("scaled_std"),
        )
    )

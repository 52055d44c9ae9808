"""Reports that profile clusters by their products and nutritional values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import parse_comma_separated
from larder.functions.validity import is_finite
from larder.operators.clusters import build_cluster_lookup, with_cluster_stats
from larder.operators.groups import approx_quantiles, top_n_per_key
from larder.plans.datasets import read_clustered_points, read_clustered_products
from larder.schemas import DIMENSIONS, FEATURES, NUTRIENTS
from larder.sources.inputs import read_input
from larder.sources.scratch import materialize, output_folder
from larder.sources.tables import BucketedTable


def clustered_product_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every product with its name, features and cluster (null if unassigned)."""
    products = read_clustered_products(spark, data_dir, "left")
    mart = BucketedTable(spark, f"{output_folder(spark, out_dir)}/products_mart")
    mart.replace(
        products.select("id", "code", "product_name", "brands", *FEATURES, "prediction")
    )
    return mart.read()


def cluster_nutrition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each nutrient's finite values per cluster.

    Values are unscaled (kcal and grams), so clusters can be interpreted as types of food.
    """
    amounts = _unpivot_finite_amounts(
        read_clustered_products(spark, data_dir), NUTRIENTS, "nutrient"
    )
    return amounts.groupBy("prediction", "nutrient").agg(
        F.count("*").alias("product_count"),
        F.count("amount").alias("value_count"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"),
        F.min("amount").alias("minimum"),
        F.max("amount").alias("maximum"),
    )


def cluster_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 per cluster and feature, giving a range robust to outliers."""
    amounts = _unpivot_finite_amounts(
        read_clustered_products(spark, data_dir), FEATURES, "feature"
    )
    return (
        amounts.filter("amount IS NOT NULL")
        .groupBy("prediction", "feature")
        .agg(
            F.count("*").alias("value_count"),
            *approx_quantiles("amount", (10, 50, 90), error=0.002),
        )
    )


def cluster_top_categories(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each cluster's most frequent categories and the share of its products in each.

    Categories are trimmed and lowercased. Ties are broken by category name.
    """
    # Append an empty sentinel category to every product. Its count equals the cluster size and it
    # ranks first, so a single pass computes both the counts and their denominator.
    categories = F.array_append(parse_comma_separated(F.col("categories")), "")
    counts = (
        read_clustered_products(spark, data_dir)
        .select("prediction", F.explode(categories).alias("category"))
        .groupBy("prediction", "category")
        .agg(F.count("*").alias("product_count"))
    )
    top_counts = top_n_per_key(
        counts, "prediction", [F.desc("product_count"), "category"], top + 1
    )
    cluster_size = F.max("product_count").over(Window.partitionBy("prediction"))
    shares = top_counts.select(
        "prediction",
        (F.col("place") - 1).alias("place"),
        "category",
        "product_count",
        (F.col("product_count") / cluster_size).alias("share"),
    )
    return shares.filter("category <> ''")


def brand_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's product distribution across clusters and flag its dominant cluster.

    Brands are trimmed and lowercased. A product is counted once for each of its brands.
    """
    counts = (
        read_clustered_products(spark, data_dir)
        .select(
            F.explode(parse_comma_separated(F.col("brands"))).alias("brand"),
            "prediction",
        )
        .groupBy("brand", "prediction")
        .agg(F.count("*").alias("product_count"))
    )
    # Each window partition has at most one row per cluster, so large brands don't cause skew.
    brand_window = Window.partitionBy("brand")
    rank = F.row_number().over(
        brand_window.orderBy(F.desc("product_count"), "prediction")
    )
    share = F.col("product_count") / F.sum("product_count").over(brand_window)
    return counts.withColumns({"share": share, "dominant": rank == 1})


def cluster_exemplars(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` products closest to each cluster's centroid.

    Ties are broken by lowest id. Vectors with no matching raw product contribute to the centroid
    but are excluded from the result.
    """
    product_names = read_input(spark, data_dir, "products_raw").select(
        "id", "code", "product_name"
    )
    products = _read_points_with_distances(spark, data_dir).join(product_names, "id")
    exemplars = top_n_per_key(products, "prediction", ["squared_distance", "id"], top)
    return exemplars.select(
        "prediction", "place", "id", "squared_distance", "code", "product_name"
    )


def cluster_outliers(spark: SparkSession, data_dir: str, radii: float = 3) -> DataFrame:
    """Find products further from their centroid than `radii` times the cluster's RMS radius.

    These are likely data entry errors or incorrect cluster assignments.
    """
    ratios = _read_points_with_distances(spark, data_dir).selectExpr(
        "id",
        "prediction",
        "squared_distance",
        "try_divide(squared_distance, spread) AS ratio",
    )
    # Allow for floating-point error at the threshold. For example, one point in a cluster with
    # nine identical others lies at exactly three radii, and rounding could flag it as an outlier.
    return ratios.filter(F.col("ratio") > radii**2 * (1 + 1e-12))


def _read_points_with_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    points = materialize(read_clustered_points(spark, data_dir))
    return with_cluster_stats(points, build_cluster_lookup(points), DIMENSIONS)


def _unpivot_finite_amounts(
    products: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Unpivot to one row per product and column, setting non-finite `amount` values to null."""
    amounts = (F.when(is_finite(name), F.col(name)).alias(name) for name in columns)
    return products.select("prediction", *amounts).unpivot(
        "prediction", columns, label, "amount"
    )

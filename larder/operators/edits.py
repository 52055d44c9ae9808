"""Apply a change feed of full-record edits to stored products, keyed by barcode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.groups import latest_per_key
from larder.operators.joins import salted_join
from larder.operators.models import ClusterModel
from larder.operators.numbering import with_generated_ids
from larder.sources.scratch import materialize
from larder.sources.tables import BucketedTable


def newest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each barcode, ignoring edits with a null barcode."""
    return latest_per_key(
        edits.filter("code IS NOT NULL"), ["code"], ["last_modified_t", "edit_id"]
    )


def merge_edits(target: BucketedTable, edits: DataFrame) -> DataFrame:
    """Upsert edits into a product table and return the `id` and `action` of each change.

    The latest edit per barcode overwrites matching products unless they are newer, preserving their
    ids. New barcodes are inserted with unused ids. The merge is idempotent.
    """
    products = target.read()
    latest_edits = newest_edits(edits)
    unmatched_edits = latest_edits.join(
        products.select("code").distinct(), "code", "left_anti"
    )
    inserted = with_generated_ids(
        unmatched_edits, above=products.agg(F.max("id")).first()[0]
    )
    updated = _join_applicable_edits(products, latest_edits)
    changes = materialize(
        updated.select(*products.columns, F.lit("updated").alias("action")).union(
            inserted.select(*products.columns, F.lit("inserted").alias("action"))
        )
    )
    target.merge(changes)
    return changes.select("id", "action")


def rescore(
    target: BucketedTable, products: DataFrame, edits: DataFrame, model: ClusterModel
) -> DataFrame:
    """Update `target` for products whose edit changes their cluster, and return those changes.

    A product is inserted if its features become valid and deleted if they become invalid.
    """
    features = model.scaler.features
    latest_edits = newest_edits(
        edits.select("code", "last_modified_t", "edit_id", *features)
    )
    edited = _join_applicable_edits(
        model.score(products, "old_prediction"),
        model.score(latest_edits, "new_prediction").drop(*features),
        keep=["old_prediction"],
    )
    reassigned = edited.filter("old_prediction IS DISTINCT FROM new_prediction")
    changes = materialize(
        reassigned.select("id", "edit_id", "old_prediction", "new_prediction")
    )
    merge_source = changes.withColumnRenamed("new_prediction", "prediction")
    target.merge(merge_source, delete_where=F.isnull("prediction"))
    return changes


def _join_applicable_edits(
    products: DataFrame, latest_edits: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each product's `id` and `keep` columns to its edit on `code`, dropping stale edits."""
    stored = products.filter("code IS NOT NULL").select(
        "id", "code", F.col("last_modified_t").alias("stored_t"), *keep
    )
    matched = salted_join(stored, latest_edits, ["code"], spread_by="id")
    return matched.filter("stored_t IS NULL OR stored_t <= last_modified_t").drop(
        "stored_t"
    )

"""DuckDB reference queries for the final results of the product streaming jobs."""

from larder.plans.features_sql import FEATURE_MOMENTS
from larder.plans.shared_sql import (
    IS_COMPLETE,
    CSV_RECORDS,
    FEATURES,
    FINITE_FEATURES,
    IS_LATEST_EDIT,
    PRODUCT_COLUMNS,
    SCALED_ROWS,
    format_columns,
    nearest_current_centroid,
)

STREAMED_PRODUCTS_WITHOUT_IDS = f"WITH {CSV_RECORDS} SELECT * FROM seeded"

LATEST_EDIT_CLUSTERS = f"""
WITH {SCALED_ROWS}, newest AS (SELECT * FROM scaled_edits WHERE {IS_LATEST_EDIT})
SELECT code, edit_id, {nearest_current_centroid("e.features")} AS prediction FROM newest e
"""

MOMENTS_OF_PRODUCTS_AND_EDITS = f"""
WITH observations AS (
    SELECT {PRODUCT_COLUMNS} FROM products_raw
    UNION ALL
    SELECT DISTINCT ON (edit_id) {PRODUCT_COLUMNS} FROM product_edits
),
training AS (SELECT * FROM observations WHERE {IS_COMPLETE} AND {FINITE_FEATURES})
SELECT * EXCLUDE (position) FROM ({format_columns(FEATURES, FEATURE_MOMENTS, "UNION ALL")})
"""

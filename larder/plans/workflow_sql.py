"""DuckDB SQL reference queries for the workflow step outputs."""

from larder.plans.shared_sql import (
    IS_COMPLETE,
    CSV_RECORDS,
    FEATURES,
    FINITE_FEATURES,
    MOMENTS,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    SCALED,
    SCALED_ROWS,
    format_columns,
)

SEEDED_PRODUCTS_WITHOUT_IDS = f"WITH {CSV_RECORDS} SELECT {PRODUCT_COLUMNS} FROM seeded"

SEEDED_FEATURES = f"""
WITH {CSV_RECORDS},
kept AS (SELECT * FROM seeded WHERE {IS_COMPLETE} AND {FINITE_FEATURES}),
scaler AS (SELECT {format_columns(FEATURES, MOMENTS)} FROM kept)
SELECT code, [{format_columns(FEATURES, SCALED)}] AS features FROM kept, scaler
"""

STANDARDISED_FEATURES = f"""
WITH {SCALED_ROWS}
SELECT id, features FROM scaled_products SEMI JOIN training USING (id)
"""

STANDARDISED_NUTRIENTS = f"""
WITH kept AS (SELECT * FROM products_raw WHERE {format_columns(NUTRIENTS, "isfinite({name})", " AND ")}),
scaler AS (SELECT {format_columns(NUTRIENTS, MOMENTS)} FROM kept)
SELECT id, [{format_columns(NUTRIENTS, SCALED)}] AS features FROM kept, scaler
"""

PUBLISHED_PREDICTIONS = "SELECT id, prediction FROM products_predictions"

FIRST_PUBLISHED_PREDICTIONS = f"{PUBLISHED_PREDICTIONS} ORDER BY id LIMIT 100"

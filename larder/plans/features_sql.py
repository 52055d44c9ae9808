"""DuckDB reference queries for the feature jobs."""

from larder.plans.shared_sql import (
    IS_COMPLETE,
    FEATURES,
    FINITE_FEATURES,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    SCALED_ROWS,
    format_columns,
)

_IS_NAN = "(typeof({name}) = 'DOUBLE' AND isnan(TRY_CAST({name} AS DOUBLE)))"
_IS_MISSING = f"({{name}} IS NULL OR {_IS_NAN})"
_COLUMN_MISSING_COUNTS = f"""
SELECT '{{name}}' AS column_name,
    count(*) FILTER ({{name}} IS NULL) AS null_count,
    count(*) FILTER ({_IS_NAN}) AS nan_count,
    count(*) FILTER ({_IS_MISSING} AND gaps = 1) AS sole_cause,
    count(*) AS row_count,
    count(*) FILTER (gaps = 0) AS complete_count
FROM counted
"""

MISSING_VALUES = f"""
WITH counted AS (SELECT *, {format_columns(PRODUCT_COLUMNS, _IS_MISSING + "::INT", " + ")} AS gaps FROM products_raw)
{format_columns(PRODUCT_COLUMNS, _COLUMN_MISSING_COUNTS, "UNION ALL")}
"""

RAW_FEATURE_VECTORS = f"""
SELECT id, [{FEATURES}] AS raw_features, {IS_COMPLETE} AS complete
FROM products_raw WHERE {FINITE_FEATURES}
"""

INVALID_VECTORS = """
SELECT id,
    CASE
        WHEN features IS NULL THEN 'null_array'
        WHEN len(features) <> 3 THEN 'wrong_length'
        WHEN list_count(features) < 3 THEN 'null_element'
        WHEN len([x FOR x IN features IF isfinite(x)]) < 3 THEN 'not_finite'
    END AS reason,
    len(features)::INT AS element_count
FROM products_features WHERE reason IS NOT NULL
"""

IMPLAUSIBLE_AMOUNTS = f"""
SELECT id, nutrient, code, amount, if(amount < 0, 'negative', 'too_high') AS reason
FROM products_raw UNPIVOT (amount FOR nutrient IN ({NUTRIENTS}))
WHERE NOT isnan(amount) AND amount NOT BETWEEN 0 AND if(nutrient = 'energy_kcal_100g', 900, 100)
"""

FEATURE_MOMENTS = """
SELECT {place} AS position, '{name}' AS feature, count(*) AS row_count, avg({name}) AS mean,
    if(min({name}) = max({name}), 0, stddev_samp({name})) AS std
FROM training
"""

FITTED_SCALER = (
    f"WITH {SCALED_ROWS} {format_columns(FEATURES, FEATURE_MOMENTS, 'UNION ALL')}"
)

SCALED_EDITS = f"""
WITH {SCALED_ROWS} SELECT edit_id, code, features FROM scaled_edits WHERE features IS NOT NULL
"""

_FEATURE_DRIFT = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, '{name}' AS feature,
    count(*) AS edit_count, avg(features[{place}]) AS scaled_mean,
    stddev_samp(features[{place}]) AS scaled_std
FROM scaled_edits WHERE features IS NOT NULL GROUP BY day
"""

DAILY_DRIFT = (
    f"WITH {SCALED_ROWS} {format_columns(FEATURES, _FEATURE_DRIFT, 'UNION ALL')}"
)

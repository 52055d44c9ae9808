"""DuckDB reference queries for the raw table ingestion jobs."""

from larder.plans.shared_sql import (
    CSV_RECORDS,
    DECIMAL_PATTERN,
    IS_LATEST_EDIT,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    INTEGER_PATTERN,
    format_columns,
)

_COLUMN_TYPE = f"""
SELECT {{place}} AS position, '{{name}}' AS column_name, count({{name}}) AS filled, CASE
    WHEN bool_and(regexp_full_match({{name}}, {INTEGER_PATTERN}))
        AND count(TRY_CAST({{name}} AS INT)) = filled THEN 'int'
    WHEN bool_and(regexp_full_match({{name}}, {INTEGER_PATTERN}))
        AND count(TRY_CAST({{name}} AS BIGINT)) = filled THEN 'bigint'
    WHEN bool_and(regexp_full_match({{name}}, {DECIMAL_PATTERN})) THEN 'double'
    ELSE 'string'
END AS data_type
FROM records
"""

CSV_COLUMN_TYPES = (
    f"WITH {CSV_RECORDS} {format_columns(PRODUCT_COLUMNS, _COLUMN_TYPE, 'UNION ALL')}"
)

_INVALID_DOUBLE_CASE = (
    f"WHEN NOT regexp_full_match({{name}}, {DECIMAL_PATTERN}) THEN '{{name}}'"
)

QUARANTINED_LINES = f"""
WITH {CSV_RECORDS},
checked AS (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(last_modified_t, {INTEGER_PATTERN})
                OR last_modified_t IS NOT NULL AND TRY_CAST(last_modified_t AS BIGINT) IS NULL
                THEN 'last_modified_t'
            {format_columns(NUTRIENTS, _INVALID_DOUBLE_CASE, " ")}
        END AS unreadable,
        CASE
            WHEN is_broken THEN 'broken_quoting'
            WHEN len(fields) < 13 THEN 'too_few_fields'
            WHEN len(fields) > 13 THEN 'too_many_fields'
            WHEN unreadable IS NOT NULL THEN 'bad_number'
        END AS reason
    FROM records
)
SELECT file_name, line_no, line_text, reason,
    if(reason = 'bad_number', unreadable, NULL) AS bad_column
FROM checked WHERE reason IS NOT NULL
"""

CONSECUTIVE_ROW_IDS = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS id
FROM product_csv WHERE line_no > 1 AND replace(line_text, ' ', '') <> ''
"""

PRODUCTS_AS_STORED_IN_DATABASE = f"""
SELECT * REPLACE ({format_columns(NUTRIENTS, "if(isfinite({name}), {name}, NULL) AS {name}")})
FROM products_raw
"""

FIRST_PRODUCTS = "SELECT * FROM products_raw ORDER BY id LIMIT 100"

IDS_BY_STAGES_REACHED = """
SELECT r.id IS NOT NULL AS in_raw, f.id IS NOT NULL AS in_features,
    p.id IS NOT NULL AS in_predictions, count(*) AS id_count,
    min(coalesce(r.id, f.id, p.id)) AS min_id, max(coalesce(r.id, f.id, p.id)) AS max_id
FROM products_raw r
FULL JOIN products_features f ON f.id = r.id
FULL JOIN products_predictions p ON p.id = coalesce(r.id, f.id)
GROUP BY ALL
"""

PRODUCTS_AFTER_EDITS = f"""
WITH newest AS (SELECT * FROM product_edits WHERE {IS_LATEST_EDIT})
SELECT r.id AS old_id,
    CASE
        WHEN r.id IS NULL THEN 'inserted'
        WHEN e.edit_id IS NULL THEN 'kept'
        WHEN r.last_modified_t IS NULL OR r.last_modified_t <= e.last_modified_t THEN 'updated'
        ELSE 'kept'
    END AS action,
    {format_columns(PRODUCT_COLUMNS, "if(action = 'kept', r.{name}, e.{name}) AS {name}")}
FROM products_raw r FULL JOIN newest e ON e.code = r.code
"""

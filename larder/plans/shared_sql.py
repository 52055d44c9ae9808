"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over performance and share no code with the Spark jobs.
"""

TEXT_COLUMNS = "code, product_name, brands, categories, countries, ingredients_text"
FEATURES = "energy_kcal_100g, proteins_100g, fat_100g"
NUTRIENTS = f"{FEATURES}, carbohydrates_100g, sugars_100g, salt_100g"
PRODUCT_COLUMNS = f"{TEXT_COLUMNS}, last_modified_t, {NUTRIENTS}"

MEMORY = "metric = 'container_memory_working_set_bytes'"
CPU = "metric = 'container_cpu_usage_seconds_total'"
JOB_MEMORY = f"{MEMORY} AND container = 'main'"
JOB_CPU = f"{CPU} AND container = 'main'"
JOB_LABELS = "namespace, pod, container_id"
ALL_LABELS = "metric, namespace, pod, container, container_id"


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Render `template` for each column and join the results with `separator`.

    {name} is replaced with the column name and {place} with its 1-based position.
    """
    indexed_columns = enumerate(columns.split(", "), 1)
    return separator.join(
        template.format(name=name, place=i) for i, name in indexed_columns
    )


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def micros_to_timestamp(micros: str) -> str:
    return f"(make_timestamp(CAST({micros} AS BIGINT)) AT TIME ZONE 'UTC')"


def distance(left: str, right: str) -> str:
    """Build an expression for the squared Euclidean distance between two 3-dimensional vectors."""
    diff = f"({left}[{{place}}] - {right}[{{place}}])"
    return f"({format_columns(FEATURES, f'{diff} * {diff}', ' + ')})"


def nearest_current_centroid(vector: str) -> str:
    """Build a subquery for a vector's cluster in the 'current' model (null for a null vector)."""
    return f"""(
        SELECT c.prediction FROM model_centroids c
        WHERE c.model_name = 'current' AND {vector} IS NOT NULL
        ORDER BY {distance(vector, "c.centroid")}, c.prediction LIMIT 1
    )"""


def readings(labels: str, condition: str) -> str:
    """Build a subquery for the maximum finite value per series and timestamp."""
    return f"""(
        SELECT {labels}, epoch_us(ts) AS us, max(value) AS value
        FROM metric_samples WHERE {condition} AND isfinite(value) GROUP BY ALL
    )"""


def counter_increases(labels: str, condition: str) -> str:
    """Build a subquery for the counter increase and seconds elapsed since the previous reading.

    The first reading of each series is excluded.
    """
    return f"""(
        SELECT *, value < lag(value) OVER series AS is_reset,
            if(is_reset, value, value - lag(value) OVER series) AS increase,
            (us - lag(us) OVER series) / 1e6 AS duration
        FROM {readings(labels, condition)}
        WINDOW series AS (PARTITION BY {labels} ORDER BY us)
        QUALIFY duration IS NOT NULL
    )"""


def expand_to_ticks(relation: str, step_seconds: int) -> str:
    """Build a subquery that repeats each row for every tick whose 30-second lookback contains it.

    Ticks are timestamps at multiples of `step_seconds`.
    """
    step_us = step_seconds * 1_000_000
    return f"""(
        SELECT r.*, (us // {step_us} + ahead) * {step_us} AS tick FROM {relation} r, range(-1, 5) a(ahead)
        WHERE us <= tick AND us > tick - 30000000
    )"""


FINITE_FEATURES = format_columns(FEATURES, "isfinite({name})", " AND ")
IS_COMPLETE = " AND ".join(
    [
        format_columns(PRODUCT_COLUMNS, "{name} IS NOT NULL", " AND "),
        format_columns(NUTRIENTS, "NOT isnan({name})", " AND "),
    ]
)

MOMENTS = (
    "avg({name}) AS mean_{place}, "
    "if(min({name}) = max({name}), 0, stddev_samp({name})) AS std_{place}"
)
SCALED = "if(std_{place} > 0, ({name} - mean_{place}) / std_{place}, 0)"

# Defines the `training` CTE, plus `scaled_products` and `scaled_edits` with a `features` vector.
SCALED_ROWS = f"""
training AS (SELECT * FROM products_raw WHERE {IS_COMPLETE} AND {FINITE_FEATURES}),
scaler AS (SELECT {format_columns(FEATURES, MOMENTS)} FROM training),
scaled_products AS (
    SELECT p.*, if({FINITE_FEATURES}, [{format_columns(FEATURES, SCALED)}], NULL) AS features
    FROM products_raw p, scaler
),
scaled_edits AS (
    SELECT DISTINCT ON (edit_id) e.*, if({FINITE_FEATURES}, [{format_columns(FEATURES, SCALED)}], NULL)
        AS features
    FROM product_edits e, scaler
)"""

IS_LATEST_EDIT = """code IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, edit_id DESC
) = 1"""

# Defines the CTEs `vectors` (valid feature vectors) and `points` (those with a stored prediction).
POINTS = """
vectors AS (
    SELECT * FROM products_features
    WHERE len(features) = 3 AND len([x FOR x IN features IF isfinite(x)]) = 3
),
points AS (SELECT * FROM vectors JOIN products_predictions USING (id))"""

# Defines the `assigned` CTE: each vector's nearest centroid in each saved model. Requires POINTS.
ASSIGNED = f"""
assigned AS (
    SELECT model_name, id, features, prediction,
        {distance("features", "centroid")} AS squared_distance
    FROM vectors, model_centroids
    QUALIFY row_number() OVER (
        PARTITION BY model_name, id ORDER BY squared_distance, prediction
    ) = 1
)"""

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_CSV_FIELD_PATTERN = r"""("(?:[^"\\]|\\.)*"|[^",][^,]*|),"""
_UNQUOTED = r"""nullif(if(
    fields[{place}] LIKE '"%',
    regexp_replace(fields[{place}][2:-2], '\\(["\\])', '\1', 'g'),
    fields[{place}]
), '') AS {name}"""
_AS_DOUBLE = f"if(regexp_full_match({{name}}, {DECIMAL_PATTERN}), {{name}}, NULL)::DOUBLE AS {{name}}"

# Defines the CTEs `records` (product columns as strings) and `seeded` (cast to their types).
CSV_RECORDS = f"""
split_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1) AS fields,
        NOT regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})*') AS is_broken
    FROM product_csv WHERE line_no > 1 AND replace(line_text, ' ', '') <> ''
),
records AS (SELECT *, {format_columns(PRODUCT_COLUMNS, _UNQUOTED)} FROM split_lines),
seeded AS (
    SELECT file_name, {TEXT_COLUMNS},
        TRY_CAST(if(regexp_full_match(last_modified_t, {INTEGER_PATTERN}), last_modified_t, NULL)
            AS BIGINT) AS last_modified_t,
        {format_columns(NUTRIENTS, _AS_DOUBLE)}
    FROM records
)"""

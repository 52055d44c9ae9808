"""Input table schemas and metric names."""

from larder.functions.clock import SECOND

TEXT_COLUMNS = (
    "code",
    "product_name",
    "brands",
    "categories",
    "countries",
    "ingredients_text",
)
FEATURES = ("energy_kcal_100g", "proteins_100g", "fat_100g")
NUTRIENTS = (*FEATURES, "carbohydrates_100g", "sugars_100g", "salt_100g")

PRODUCT_TYPES = {
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    "last_modified_t": "bigint",
    **dict.fromkeys(NUTRIENTS, "double"),
}
PRODUCT_COLUMNS = tuple(PRODUCT_TYPES)
PRODUCT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in PRODUCT_TYPES.items()
)

# Wide exports hyphenate the energy column. The order is for display only; columns may be absent.
EXPORTED_FEATURES = ("energy-kcal_100g", "proteins_100g", "fat_100g")
WIDE_COLUMN_ORDER = (
    *TEXT_COLUMNS,
    *(
        "quantity",
        "nutrition_grade",
        "organic",
        "additives_n",
        "image_id",
        "created_datetime",
    ),
    *("last_modified_t", "serving_quantity", *EXPORTED_FEATURES, "saturated-fat_100g"),
    *("carbohydrates_100g", "sugars_100g", "fiber_100g", "salt_100g"),
)

DIMENSIONS = len(FEATURES)
EMBEDDING_DIMENSIONS = 64

# Metric names, container name and time intervals used by the job monitor.
MEMORY = {"metric": "container_memory_working_set_bytes"}
CPU = {"metric": "container_cpu_usage_seconds_total"}
JOB_CONTAINER = "main"
SCRAPE_INTERVAL = 10 * SECOND
LOOK_BACK = 30 * SECOND
RETENTION_DAYS = 14

JOB_MEMORY = {**MEMORY, "container": JOB_CONTAINER}
JOB_CPU = {**CPU, "container": JOB_CONTAINER}

POD = ("namespace", "pod")
JOB_LABELS = (*POD, "container_id")
ALL_LABELS = ("metric", *POD, "container", "container_id")

TABLE_SCHEMAS = {
    "product_csv": "file_name string, line_no bigint, line_text string",
    "wide_export_csv": "file_name string, line_no bigint, line_text string",
    "products_raw": f"id bigint, {PRODUCT_SCHEMA}",
    "product_edits": f"edit_id bigint, received_at timestamp, {PRODUCT_SCHEMA}",
    "products_features": "id bigint, features array<double>",
    "products_predictions": "id bigint, prediction int",
    "model_centroids": "model_name string, prediction int, centroid array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "metric_samples": (
        "pod string, namespace string, container string, container_id string, "
        "extra_labels map<string,string>, metric string, ts timestamp, value double, "
        "received_at timestamp"
    ),
    "step_attempts": (
        "attempt_id bigint, run_id bigint, step string, attempt int, namespace string, "
        "pod string, container_id string, started_at timestamp, finished_at timestamp, "
        "exit_code int, cpu_request double, cpu_limit double, memory_request bigint, "
        "memory_limit bigint"
    ),
    "panel_requests": (
        "request_id bigint, namespace string, pod string, range_start timestamp, "
        "range_end timestamp, step_seconds int"
    ),
}

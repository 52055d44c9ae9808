"""DuckDB reference queries for the cluster reports."""

from larder.plans.evaluation_sql import POINTS_WITH_DISTANCES
from larder.plans.shared_sql import FEATURES, NUTRIENTS

_PRODUCTS = (
    "products AS (SELECT * FROM products_raw JOIN products_predictions USING (id))"
)

PRODUCT_MART = f"""
SELECT id, code, product_name, brands, {FEATURES}, prediction
FROM products_raw LEFT JOIN products_predictions USING (id)
"""

NUTRITION_PROFILES = f"""
WITH {_PRODUCTS},
amounts AS (
    SELECT prediction, nutrient, if(isfinite(amount), amount, NULL) AS x
    FROM products UNPIVOT INCLUDE NULLS (amount FOR nutrient IN ({NUTRIENTS}))
)
SELECT prediction, nutrient, count(*) AS product_count, count(x) AS value_count, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum
FROM amounts GROUP BY ALL
"""

TOP_CATEGORIES = f"""
WITH {_PRODUCTS},
counts AS (
    SELECT prediction, lower(trim(entry, ' ')) AS category, count(DISTINCT id) AS product_count
    FROM products, unnest(string_split(categories, ',')) e(entry)
    WHERE category <> '' GROUP BY ALL
)
SELECT prediction,
    row_number() OVER (PARTITION BY prediction ORDER BY product_count DESC, category)::INT AS place,
    category, product_count, product_count / size AS share
FROM counts JOIN (SELECT prediction, count(*) AS size FROM products GROUP BY ALL) USING (prediction)
QUALIFY place <= 10
"""

BRAND_MIX = f"""
WITH {_PRODUCTS},
counts AS (
    SELECT lower(trim(entry, ' ')) AS brand, prediction, count(DISTINCT id) AS product_count
    FROM products, unnest(string_split(brands, ',')) e(entry)
    WHERE brand <> '' GROUP BY ALL
)
SELECT *, product_count / sum(product_count) OVER (PARTITION BY brand) AS share,
    row_number() OVER (PARTITION BY brand ORDER BY product_count DESC, prediction) = 1 AS dominant
FROM counts
"""

TYPICAL_PRODUCTS = f"""
WITH {POINTS_WITH_DISTANCES}
SELECT prediction,
    row_number() OVER (PARTITION BY prediction ORDER BY squared_distance, id)::INT AS place,
    id, squared_distance, code, product_name
FROM measured JOIN products_raw USING (id)
QUALIFY place <= 10
"""

OUTLYING_PRODUCTS = f"""
WITH {POINTS_WITH_DISTANCES}
SELECT id, prediction, squared_distance,
    squared_distance / avg(squared_distance) OVER (PARTITION BY prediction) AS ratio
FROM measured WHERE NOT all_equal
QUALIFY ratio > 9
"""

FEATURE_VALUES_PER_CLUSTER = f"""
WITH {_PRODUCTS}
SELECT prediction, feature, list(amount ORDER BY amount) AS sorted_values
FROM products UNPIVOT (amount FOR feature IN ({FEATURES}))
WHERE isfinite(amount) GROUP BY ALL
"""

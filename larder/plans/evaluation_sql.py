"""DuckDB reference queries for the evaluation jobs."""

from larder.plans.shared_sql import ASSIGNED, FEATURES, POINTS, distance, format_columns

# Defines the `scores` CTE from `labelled` (model_name, id, features, prediction), using
# per-dimension sums.
_SILHOUETTES = """
coordinates AS (
    SELECT model_name, id, prediction, generate_subscripts(features, 1) AS axis,
        unnest(features)::DOUBLE AS x
    FROM labelled
),
sums AS (
    SELECT model_name, prediction AS cluster, axis, count(*) AS n, sum(x) AS s, sum(x * x) AS q
    FROM coordinates GROUP BY ALL
),
totals AS (
    SELECT model_name, id, prediction, cluster, n, sum(n * x * x - 2 * x * s + q) AS total
    FROM coordinates JOIN sums USING (model_name, axis) GROUP BY ALL
),
distances AS (
    SELECT model_name, id, prediction,
        min(total / (n - 1)) FILTER (cluster = prediction AND n > 1) AS a,
        min(total / n) FILTER (cluster <> prediction) AS b,
        first(cluster ORDER BY total / n, cluster) FILTER (cluster <> prediction) AS neighbour
    FROM totals GROUP BY ALL
),
scores AS (
    SELECT *,
        CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END
            AS silhouette
    FROM distances
)"""

_STORED_SILHOUETTES = f"""
{POINTS}, labelled AS (SELECT 'stored' AS model_name, * FROM points), {_SILHOUETTES}"""

# Defines the `measured` CTE: each point with its cluster centroid and squared distance to it.
POINTS_WITH_DISTANCES = f"""
{POINTS},
means AS (
    SELECT prediction, [{format_columns(FEATURES, "avg(features[{place}])")}] AS centroid,
        min(features) = max(features) AS all_equal
    FROM points GROUP BY prediction
),
measured AS (
    SELECT *, if(all_equal, 0, {distance("features", "centroid")}) AS squared_distance
    FROM points JOIN means USING (prediction)
)"""

MEAN_SILHOUETTE = f"""
WITH {_STORED_SILHOUETTES}
SELECT count(*) AS point_count, count(DISTINCT prediction)::INT AS cluster_count,
    avg(silhouette) AS silhouette
FROM scores
"""

PRODUCT_SILHOUETTES = f"""
WITH {_STORED_SILHOUETTES} SELECT id, prediction, neighbour, silhouette FROM scores
"""

LABEL_SILHOUETTES = f"""
WITH labelled AS (
    SELECT 'given' AS model_name, vec_id AS id, embedding AS features, label AS prediction
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), {_SILHOUETTES}
SELECT prediction AS label, count(*) AS point_count, avg(silhouette) AS silhouette,
    count(*) FILTER (silhouette < 0) AS negative_count
FROM scores GROUP BY prediction
"""

CLUSTER_SUMS = f"""
WITH {POINTS_WITH_DISTANCES}
SELECT prediction, count(*) AS point_count,
    [{format_columns(FEATURES, "sum(features[{place}])")}] AS feature_sum,
    sum(list_dot_product(features, features)) AS squared_norm_sum,
    any_value(centroid) AS centroid, sum(squared_distance) AS cost
FROM measured GROUP BY prediction
"""

SAVED_MODEL_SCORES = f"""
WITH {POINTS}, {ASSIGNED}, labelled AS (SELECT * FROM assigned), {_SILHOUETTES}
SELECT model_name, count(*)::INT AS k,
    (SELECT count(DISTINCT prediction) FROM assigned WHERE model_name = m.model_name)::INT
        AS used_clusters,
    (SELECT coalesce(sum(squared_distance), 0) FROM assigned WHERE model_name = m.model_name)
        AS cost,
    (SELECT avg(silhouette) FROM scores WHERE model_name = m.model_name) AS silhouette
FROM model_centroids m GROUP BY model_name
"""

RENUMBERED_PREDICTIONS = f"""
WITH {POINTS_WITH_DISTANCES}
SELECT id, p.prediction AS old_prediction,
    (dense_rank() OVER (ORDER BY centroid NULLS LAST, p.prediction) - 1)::INT AS prediction
FROM products_predictions p LEFT JOIN means USING (prediction)
"""

CLUSTER_TRANSITIONS = f"""
WITH {POINTS}, {ASSIGNED}
SELECT o.prediction AS old_prediction, n.prediction AS new_prediction, count(*) AS product_count,
    count(*) / sum(count(*)) OVER (PARTITION BY o.prediction) AS share
FROM products_predictions o
FULL JOIN (SELECT * FROM assigned WHERE model_name = 'current') n USING (id)
GROUP BY o.prediction, n.prediction
"""

ADJUSTED_RAND_INDICES = f"""
WITH {POINTS}, {ASSIGNED},
partners AS (
    SELECT model_name,
        count(*) OVER (PARTITION BY model_name) - 1 AS anywhere,
        count(*) OVER (PARTITION BY model_name, p.prediction) - 1 AS in_stored,
        count(*) OVER (PARTITION BY model_name, m.prediction) - 1 AS in_model,
        count(*) OVER (PARTITION BY model_name, p.prediction, m.prediction) - 1 AS in_both
    FROM points p JOIN assigned m USING (id)
),
pairs AS (
    SELECT model_name, count(*) AS n, sum(anywhere) / 2 AS t, sum(in_stored) / 2 AS a,
        sum(in_model) / 2 AS b, sum(in_both) / 2 AS s
    FROM partners GROUP BY model_name
)
SELECT model_name, coalesce(n, 0) AS point_count,
    CASE
        WHEN n < 2 THEN NULL
        WHEN (a + b) / 2 = a * b / t THEN 1
        ELSE (s - a * b / t) / ((a + b) / 2 - a * b / t)
    END AS adjusted_rand
FROM (SELECT DISTINCT model_name FROM model_centroids) LEFT JOIN pairs USING (model_name)
"""

"""DuckDB reference queries for the final results of the metric streaming jobs."""

from larder.plans.shared_sql import (
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    MEMORY,
    counter_increases,
    micros_to_timestamp,
    expand_to_ticks,
    utc_day,
)

INGESTED_SAMPLE_COUNTS = f"""
WITH instants AS (
    SELECT {utc_day("ts")} AS day, metric, max(value) FILTER (isfinite(value)) AS largest,
        count(*) FILTER (isfinite(value)) AS usable, count(*) AS received
    FROM metric_samples GROUP BY metric, namespace, pod, container, container_id, ts
)
SELECT day, metric, count(largest) AS stored_count, sum(largest) AS value_sum,
    sum(received - usable)::BIGINT AS rejected_count,
    (sum(usable) - count(largest))::BIGINT AS repeat_count
FROM instants GROUP BY ALL
"""

SLIDING_MEMORY_PEAKS = f"""
SELECT namespace, pod, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    max(value) AS peak_bytes
FROM metric_samples, (VALUES (0), (5), (10)) b(back)
WHERE {JOB_MEMORY} AND isfinite(value) AND namespace <> '' AND pod <> ''
GROUP BY ALL
"""

HALF_MINUTE_CPU_RATES = f"""
SELECT {JOB_LABELS}, {micros_to_timestamp("tick")} AS window_end, sum(increase) / sum(duration) AS cores
FROM {expand_to_ticks(counter_increases(JOB_LABELS, JOB_CPU), 30)} GROUP BY ALL
"""

ATTEMPTS_NEAR_MEMORY_LIMIT = f"""
SELECT attempt_id, step, min(ts) AS first_ts, max(ts) AS last_ts, max(value) AS peak_bytes
FROM step_attempts JOIN metric_samples USING (container_id)
WHERE {MEMORY} AND isfinite(value) AND memory_limit > 0 AND value >= 0.9::DOUBLE * memory_limit
GROUP BY ALL
"""

"""DuckDB SQL reference queries for the sample store maintenance jobs."""

from larder.plans.shared_sql import (
    ALL_LABELS,
    JOB_LABELS,
    JOB_MEMORY,
    micros_to_timestamp,
    readings,
    utc_day,
)

RETAINED_AND_EXPIRED_COUNTS = f"""
SELECT {utc_day("ts")} AS day, metric,
    count(*) FILTER (ts >= TIMESTAMPTZ '2025-05-05 09:30:00+00') AS kept_count,
    count(*) FILTER (ts < TIMESTAMPTZ '2025-05-05 09:30:00+00') AS dropped_count
FROM metric_samples GROUP BY ALL
"""

FIVE_MINUTE_MEMORY = f"""
SELECT {JOB_LABELS}, time_bucket(INTERVAL 5 MINUTE, {micros_to_timestamp("us")}) AS window_start,
    count(*) AS sample_count, min(value) AS min_bytes, max(value) AS max_bytes,
    avg(value) AS mean_bytes
FROM {readings(JOB_LABELS, JOB_MEMORY)} GROUP BY ALL
"""

GAPS_BETWEEN_SAMPLES = f"""
SELECT {ALL_LABELS}, {micros_to_timestamp("lag(us) OVER series")} AS gap_start, {micros_to_timestamp("us")} AS gap_end,
    (us - lag(us) OVER series) / 1e6 AS gap_seconds
FROM {readings(ALL_LABELS, "true")}
WINDOW series AS (PARTITION BY {ALL_LABELS} ORDER BY us)
QUALIFY gap_seconds > 30
"""

EXACT_ACTIVE_SERIES = f"""
WITH seen AS (
    SELECT {utc_day("ts")} AS day, ({ALL_LABELS}) AS series, count(*) AS n
    FROM metric_samples GROUP BY ALL
)
SELECT day, sum(n)::BIGINT AS row_count, count(*) AS day_series,
    (SELECT count(DISTINCT series) FROM seen s WHERE s.day BETWEEN d.day - 13 AND d.day)
        AS retained_series
FROM seen d GROUP BY day
"""

STORE_AFTER_EACH_RUN = """
WITH runs AS (
    SELECT run_no, make_timestamptz(2025, 5, day, 9, 30, 0, 'UTC') AS moment,
        make_timestamptz(2025, 5, day, 9, 30, 0, 'UTC') - INTERVAL 336 HOURS AS oldest
    FROM (VALUES (1, 14), (2, 17), (3, 19)) AS days(run_no, day)
), held AS (
    SELECT run_no, metric, ts, max(value) AS value
    FROM metric_samples JOIN runs ON ts >= oldest AND (received_at < moment OR run_no = 3)
    WHERE isfinite(value) GROUP BY run_no, metric, namespace, pod, container, container_id, ts
), after_run AS (
    SELECT run_no, metric, count(*) AS n, sum(value) AS value_sum FROM held GROUP BY ALL
), before_run AS (
    SELECT runs.run_no, metric, count(*) FILTER (ts < oldest) AS expired,
        count(*) FILTER (ts >= oldest) AS kept
    FROM held JOIN runs ON runs.run_no = held.run_no + 1 GROUP BY ALL
)
SELECT run_no, metric, coalesce(expired, 0) AS expired_count,
    coalesce(n, 0) - coalesce(kept, 0) AS added_count, coalesce(n, 0) AS stored_count, value_sum
FROM (SELECT DISTINCT run_no, metric FROM runs, metric_samples)
LEFT JOIN after_run USING (run_no, metric) LEFT JOIN before_run USING (run_no, metric)
"""

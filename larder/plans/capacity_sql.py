"""DuckDB SQL equivalents of the capacity planning jobs."""

from larder.plans.shared_sql import (
    CPU,
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    MEMORY,
    counter_increases,
    micros_to_timestamp,
    readings,
    expand_to_ticks,
    utc_day,
)

DAILY_PEAKS_PER_CONTAINER = f"""
SELECT namespace, pod, container, container_id, {utc_day("ts")} AS day, max(value) AS peak_bytes,
    first(ts ORDER BY value DESC, ts) AS peak_ts
FROM metric_samples WHERE {MEMORY} AND isfinite(value) GROUP BY ALL
"""

DAILY_PEAKS_PER_NAMESPACE = f"""
WITH live AS (
    SELECT {JOB_LABELS}, tick, arg_max(value, us) AS held
    FROM {expand_to_ticks(readings(JOB_LABELS, JOB_MEMORY), 10)} GROUP BY ALL
),
totals AS (
    SELECT namespace, {utc_day(micros_to_timestamp("tick"))} AS day, sum(held) AS peak_bytes,
        {micros_to_timestamp("tick")} AS peak_ts, count(*) AS live_series
    FROM live GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (PARTITION BY namespace, day ORDER BY peak_bytes DESC, peak_ts) = 1
"""

CPU_SECONDS_PER_DAY = f"""
SELECT namespace, {utc_day(micros_to_timestamp("us"))} AS day, sum(increase) AS cpu_seconds,
    count(*) FILTER (is_reset) AS reset_count, count(DISTINCT (pod, container_id)) AS series_count
FROM {counter_increases(JOB_LABELS, JOB_CPU)} GROUP BY ALL
"""

USAGE_PER_ATTEMPT = f"""
WITH peaks AS (
    SELECT container_id, max(value) AS peak_bytes
    FROM {readings("container_id", MEMORY)} GROUP BY ALL
),
used AS (
    SELECT container_id, sum(increase) AS cpu_seconds
    FROM {counter_increases("container_id", CPU)} GROUP BY ALL
),
lives AS (
    SELECT container_id, (max(us) - min(us)) / 1e6 AS life
    FROM {readings("container_id", CPU)} GROUP BY ALL
)
SELECT attempt_id, run_id, step, peak_bytes, cpu_seconds, cpu_seconds / life AS mean_cores,
    if(memory_limit > 0, peak_bytes / memory_limit, NULL) AS memory_share,
    if(isfinite(cpu_limit) AND cpu_limit > 0, mean_cores / cpu_limit, NULL) AS cpu_share
FROM step_attempts
LEFT JOIN peaks USING (container_id)
LEFT JOIN used USING (container_id)
LEFT JOIN lives USING (container_id)
"""

USAGE_PER_CONTAINER = f"""
SELECT container_id, max(value) AS peak_bytes, avg(value) AS mean_bytes,
    (max(us) - min(us)) / 1e6 AS life_seconds
FROM {readings("container_id", JOB_MEMORY)} GROUP BY ALL
"""

MEMORY_VALUES_PER_STEP = f"""
SELECT step, list(value ORDER BY value) AS sorted_values
FROM (SELECT DISTINCT step, container_id FROM step_attempts)
JOIN {readings("container_id", MEMORY)} USING (container_id)
GROUP BY step
"""

RECOMMENDED_STEP_LIMITS = f"""
SELECT a.step, count(peak_bytes) AS measured_count,
    count(*) FILTER (exit_code = 137) AS killed_count, max(a.memory_limit) AS present_memory_limit,
    ceil(avg(peak_bytes) / 2 ** 28)::BIGINT * 268435456 AS memory_request,
    ceil(max(peak_bytes) * 1.25 / 2 ** 28)::BIGINT * 268435456 AS memory_limit,
    avg(mean_cores) AS cpu_request
FROM step_attempts a JOIN ({USAGE_PER_ATTEMPT}) USING (attempt_id) GROUP BY a.step
"""

RUN_OUTCOMES = """
SELECT run_id, min(a.started_at) AS started_at,
    CASE WHEN last(finished_at ORDER BY a.started_at, attempt_id) IS NOT NULL
        THEN (epoch_us(max(finished_at)) - epoch_us(min(a.started_at))) / 1e6
    END AS run_seconds,
    count(*) FILTER (attempt > 1) AS retry_count,
    last(step ORDER BY a.started_at, attempt_id) AS last_step,
    CASE
        WHEN count(*) FILTER (step = 'load' AND exit_code = 0) > 0 THEN 'succeeded'
        WHEN last(exit_code ORDER BY a.started_at, attempt_id) <> 0 THEN 'failed'
        ELSE 'unfinished'
    END AS outcome
FROM step_attempts a GROUP BY run_id
"""

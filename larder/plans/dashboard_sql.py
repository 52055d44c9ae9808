"""DuckDB SQL equivalents of the dashboard jobs."""

from larder.plans.shared_sql import (
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    counter_increases,
    micros_to_timestamp,
    readings,
    expand_to_ticks,
)

_GRID = """
grid AS (
    SELECT request_id, namespace, pod, unnest(generate_series(
        epoch_us(range_start), epoch_us(range_end),
        if(step_seconds >= 1, step_seconds, 10)::BIGINT * 1000000
    )) AS tick
    FROM panel_requests
)"""
_IN_LOOK_BACK = "USING (namespace, pod) WHERE us <= tick AND us > tick - 30000000"

NAMESPACES = f"""
SELECT DISTINCT namespace FROM metric_samples WHERE {JOB_MEMORY} AND namespace <> ''
"""

PODS = f"""
SELECT DISTINCT namespace, pod FROM metric_samples
WHERE {JOB_MEMORY} AND namespace <> '' AND pod <> ''
"""

SELECTED_SERIES = f"""
SELECT metric, {JOB_LABELS}, count(DISTINCT ts) AS sample_count, min(ts) AS first_ts,
    max(ts) AS last_ts, last(value ORDER BY ts, value) AS latest_value
FROM metric_samples
WHERE container = 'main' AND extra_labels['zone'] = 'zone-b' AND isfinite(value)
GROUP BY ALL
"""

CPU_RATES_AT_SAMPLES = f"""
WITH steps AS {counter_increases(JOB_LABELS, JOB_CPU)}
SELECT t.namespace, t.pod, t.container_id, {micros_to_timestamp("t.us")} AS ts,
    sum(s.increase) / sum(s.duration) AS cores
FROM steps t JOIN steps s
    ON s.container_id = t.container_id AND s.pod IS NOT DISTINCT FROM t.pod
    AND s.namespace IS NOT DISTINCT FROM t.namespace AND s.us <= t.us AND s.us > t.us - 30000000
GROUP BY ALL
"""

PEAK_MEMORY_PER_VIEW = f"""
SELECT request_id, (
    SELECT max(value) FROM metric_samples s
    WHERE {JOB_MEMORY} AND isfinite(value) AND s.namespace = r.namespace AND s.pod = r.pod
        AND ts > range_start AND ts <= range_end
) AS peak_bytes
FROM panel_requests r
"""

MEMORY_LINES_PER_VIEW = f"""
WITH {_GRID}
SELECT request_id, container_id, {micros_to_timestamp("tick")} AS ts, pod || ' (main)' AS legend,
    arg_max(value, us) AS memory_bytes
FROM grid JOIN {readings(JOB_LABELS, JOB_MEMORY)} {_IN_LOOK_BACK}
GROUP BY ALL
"""

CPU_LINES_PER_VIEW = f"""
WITH {_GRID}
SELECT request_id, container_id, {micros_to_timestamp("tick")} AS ts, pod || ' (main)' AS legend,
    sum(increase) / sum(duration) AS cores
FROM grid JOIN {counter_increases(JOB_LABELS, JOB_CPU)} {_IN_LOOK_BACK}
GROUP BY ALL
"""

PEAK_CPU_PER_VIEW = f"""
SELECT request_id, max(cores) AS peak_cores
FROM panel_requests LEFT JOIN ({CPU_LINES_PER_VIEW}) USING (request_id)
GROUP BY request_id
"""

POD_PEAKS = f"""
WITH rates AS (
    SELECT {JOB_LABELS}, tick, sum(increase) / sum(duration) AS cores
    FROM {expand_to_ticks(counter_increases(JOB_LABELS, JOB_CPU), 10)} GROUP BY ALL
)
SELECT namespace, pod, min(ts) AS first_ts, max(ts) AS last_ts, max(value) AS peak_bytes,
    (SELECT max(cores) FROM rates r WHERE r.namespace = s.namespace AND r.pod = s.pod) AS peak_cores
FROM metric_samples s
WHERE {JOB_MEMORY} AND isfinite(value) AND namespace <> '' AND pod <> ''
GROUP BY namespace, pod
"""

MEMORY_LINES = f"""
SELECT {JOB_LABELS}, {micros_to_timestamp("us")} AS ts, pod || ' (main)' AS legend, value AS memory_bytes
FROM {readings(JOB_LABELS, JOB_MEMORY)} WHERE namespace <> '' AND pod <> ''
"""

CPU_LINES = f"""
SELECT {JOB_LABELS}, {micros_to_timestamp("tick")} AS ts, pod || ' (main)' AS legend,
    sum(increase) / sum(duration) AS cores
FROM {expand_to_ticks(counter_increases(JOB_LABELS, JOB_CPU), 10)} WHERE namespace <> '' AND pod <> ''
GROUP BY ALL
"""

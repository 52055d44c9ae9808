"""Capacity planning jobs that report on workflow runs and their resource usage to size limits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clock import SECOND, utc_day
from larder.functions.validity import is_finite
from larder.operators import kmeans, series
from larder.operators.groups import approx_quantiles
from larder.operators.joins import prefilter, salted_join
from larder.operators.scaling import standardise
from larder.plans.datasets import read_job_samples, metric_samples
from larder.schemas import (
    CPU,
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    MEMORY,
    POD,
    SCRAPE_INTERVAL,
)
from larder.sources.inputs import read_input
from larder.sources.scratch import materialize

# Exit code of a killed container, which is how out-of-memory failures are reported.
OOM_EXIT_CODE = 137

MEMORY_UNIT = 256 << 20

_CONTAINER_KEY = ["container_id"]


def series_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's daily peak memory and its earliest timestamp, including sidecars."""
    labels = [*POD, "container", "container_id"]
    return _daily_peaks(
        series.readings(metric_samples(spark, data_dir), MEMORY, labels), labels
    )


def namespace_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent memory usage of job containers per namespace and day.

    Usage is summed every 10 seconds, taking each container's latest sample in the last 30 seconds.
    """
    spans = series.gauge_spans(
        read_job_samples(spark, data_dir, JOB_MEMORY), JOB_LABELS
    )
    totals = (
        series.resample_to_grid(spans, ["namespace"], SCRAPE_INTERVAL)
        .groupBy("namespace", "us")
        .agg(F.sum("value").alias("value"), F.count("*").alias("live_series"))
    )
    return _daily_peaks(totals, ["namespace"], "live_series")


def daily_cpu_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job container CPU seconds per namespace and day, accounting for counter resets.

    Each increase is attributed to the day of the sample that reports it.
    """
    return (
        series.compute_increases(read_job_samples(spark, data_dir, JOB_CPU), JOB_LABELS)
        .groupBy(*JOB_LABELS, utc_day(F.col("us")).alias("day"))
        .agg(F.sum("increase").alias("used"), F.count_if("is_reset").alias("resets"))
        .groupBy("namespace", "day")
        .agg(
            F.sum("used").alias("cpu_seconds"),
            F.sum("resets").alias("reset_count"),
            F.count("*").alias("series_count"),
        )
    )


def step_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step attempt's peak memory and CPU usage, and its utilization of each limit.

    Utilization is null if there is no measurement or no positive limit.
    """
    return _attempts_with_usage(spark, data_dir).select(
        "attempt_id",
        "run_id",
        "step",
        "peak_bytes",
        "cpu_seconds",
        "mean_cores",
        _utilization("peak_bytes", "memory_limit").alias("memory_share"),
        _utilization("mean_cores", "cpu_limit").alias("cpu_share"),
    )


def step_memory_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's peak and approximate p50, p95 and p99 memory usage across attempts."""
    attempts, samples = _read_attempts_and_samples(spark, data_dir)
    steps = attempts.select("step", *_CONTAINER_KEY).distinct()
    rows = series.readings(samples, MEMORY, _CONTAINER_KEY)
    deduplicated = series.one_per_instant(rows, _CONTAINER_KEY)
    return (
        salted_join(deduplicated, steps, _CONTAINER_KEY, spread_by="us", counted=rows)
        .groupBy("step")
        .agg(
            F.count("*").alias("sample_count"),
            F.max("value").alias("peak_bytes"),
            *approx_quantiles("value", (50, 95, 99), error=0.0004),
        )
    )


def recommend_step_limits(
    spark: SparkSession, data_dir: str, headroom: float = 1.25
) -> DataFrame:
    """Recommend memory and CPU settings for each step based on its measured attempts.

    The request covers the mean peak, and the limit the highest peak with `headroom`; both are
    rounded up to a multiple of 256 MiB. Killed attempts may have needed more than their peak.
    """

    def round_up_memory(memory: Column) -> Column:
        return F.try_multiply(F.ceil(memory / MEMORY_UNIT), F.lit(MEMORY_UNIT))

    return (
        _attempts_with_usage(spark, data_dir)
        .groupBy("step")
        .agg(
            F.count("peak_bytes").alias("measured_count"),
            F.count_if(F.col("exit_code") == OOM_EXIT_CODE).alias("killed_count"),
            F.max("memory_limit").alias("present_memory_limit"),
            round_up_memory(F.avg("peak_bytes")).alias("memory_request"),
            round_up_memory(F.max("peak_bytes") * headroom).alias("memory_limit"),
            F.avg("mean_cores").alias("cpu_request"),
        )
    )


def workflow_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow run's duration, retry count, last step and outcome.

    The outcome is 'succeeded' if any load attempt succeeded, else 'failed' if the last attempt
    failed, else 'unfinished'. The duration is null if the last attempt has no finish time.
    """
    last_attempt = F.max(
        F.struct("started_at", "attempt_id", "step", "exit_code", "finished_at")
    )
    outcome = (
        F.when(F.bool_or(F.expr("step = 'load' AND exit_code = 0")), "succeeded")
        .when(last_attempt["exit_code"] != 0, "failed")
        .otherwise("unfinished")
    )
    end = F.when(last_attempt["finished_at"].isNotNull(), F.max("finished_at"))
    duration = F.unix_micros(end) - F.unix_micros(F.min("started_at"))
    return (
        read_input(spark, data_dir, "step_attempts")
        .groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            (duration / SECOND).alias("run_seconds"),
            F.count_if(F.col("attempt") > 1).alias("retry_count"),
            last_attempt["step"].alias("last_step"),
            outcome.alias("outcome"),
        )
    )


def cluster_containers_by_usage(
    spark: SparkSession, data_dir: str, seed: int = kmeans.SEED
) -> DataFrame:
    """Cluster job containers into five size classes by peak memory, mean memory and lifetime."""
    usage = materialize(
        series.one_per_instant(
            read_job_samples(spark, data_dir, JOB_MEMORY), _CONTAINER_KEY
        )
        .groupBy(_CONTAINER_KEY)
        .agg(
            F.max("value").alias("peak_bytes"),
            F.avg("value").alias("mean_bytes"),
            ((F.max("us") - F.min("us")) / SECOND).alias("life_seconds"),
        )
    )
    features = ["peak_bytes", "mean_bytes", "log_life"]
    vectors = standardise(
        usage.withColumn("log_life", F.log1p("life_seconds")), features
    )
    centroids = kmeans.fit_centroids(
        vectors, len(features), seed=seed, key="container_id"
    )
    return centroids.assign(vectors).select(*usage.columns, "prediction")


def _daily_peaks(rows: DataFrame, labels: list[str], *kept: str) -> DataFrame:
    """Return each series' daily max `value`, its earliest time and that row's `kept` columns."""
    peak_row = F.max(F.struct("value", (-F.col("us")).alias("earliness"), *kept))
    peaks = rows.groupBy(*labels, utc_day(F.col("us")).alias("day")).agg(
        peak_row.alias("peak")
    )
    return peaks.selectExpr(
        *labels,
        "day",
        "peak.value AS peak_bytes",
        "timestamp_micros(-peak.earliness) AS peak_ts",
        *(f"peak.{name}" for name in kept),
    )


def _read_attempts_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read step attempts and samples, prefiltering out most samples from unrelated containers."""
    attempts = read_input(spark, data_dir, "step_attempts")
    samples = metric_samples(spark, data_dir).filter("container_id IS NOT NULL")
    return attempts, prefilter(samples, attempts, _CONTAINER_KEY)


def _attempts_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join step attempts with their container's `peak_bytes`, `cpu_seconds` and `mean_cores`."""
    attempts, samples = _read_attempts_and_samples(spark, data_dir)
    memory = series.readings(samples, MEMORY, _CONTAINER_KEY)
    cpu = series.compute_increases(
        series.readings(samples, CPU, _CONTAINER_KEY), _CONTAINER_KEY
    )
    usage = (
        memory.unionByName(cpu, allowMissingColumns=True)
        .groupBy(_CONTAINER_KEY)
        .agg(
            F.max("value").alias("peak_bytes"),
            F.sum("increase").alias("cpu_seconds"),
            series.per_second_rate(F.sum("increase"), F.sum("duration")).alias(
                "mean_cores"
            ),
        )
    )
    return salted_join(
        attempts, usage, _CONTAINER_KEY, spread_by="attempt_id", how="left"
    )


def _utilization(usage_col: str, limit_col: str) -> Column:
    return F.when(
        is_finite(limit_col) & (F.col(limit_col) > 0),
        F.col(usage_col) / F.col(limit_col),
    )

"""The job monitoring dashboard: dropdown options, peak usage, and memory and CPU time series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import series
from larder.operators.views import Views
from larder.plans.datasets import read_job_samples, metric_samples
from larder.schemas import (
    JOB_CONTAINER,
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    POD,
    SCRAPE_INTERVAL,
)
from larder.sources.inputs import read_input
from larder.sources.scratch import output_folder
from larder.sources.tables import save_table

DEFAULT_SELECTOR = {"container": JOB_CONTAINER, "zone": "zone-b"}


def list_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the namespaces in which job containers reported memory, for the first dropdown."""
    samples = series.filter_by_labels(metric_samples(spark, data_dir), JOB_MEMORY)
    return samples.filter("namespace <> ''").select("namespace").distinct()


def list_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each namespace's pods with job container memory samples, for the dependent dropdown."""
    samples = series.filter_by_labels(metric_samples(spark, data_dir), JOB_MEMORY)
    return series.filter_pod_samples(samples).select(*POD).distinct()


def select_series_by_labels(
    spark: SparkSession, data_dir: str, selector: Mapping[str, str] = DEFAULT_SELECTOR
) -> DataFrame:
    """Return the sample count, time range and latest value of each series matching `selector`."""
    labels = ("metric", *JOB_LABELS)
    rows = series.readings(metric_samples(spark, data_dir), selector, labels)
    return (
        series.one_per_instant(rows, labels)
        .groupBy(*labels)
        .agg(
            F.count("*").alias("sample_count"),
            F.timestamp_micros(F.min("us")).alias("first_ts"),
            F.timestamp_micros(F.max("us")).alias("last_ts"),
            F.max_by("value", "us").alias("latest_value"),
        )
    )


def cpu_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job container's CPU rate in cores at each sample, over a 30-second lookback.

    Handles counter resets and missed scrapes. A container's first sample has no rate.
    """
    rates = series.rates_at_samples(
        read_job_samples(spark, data_dir, JOB_CPU), JOB_LABELS
    )
    return rates.select(*JOB_LABELS, _timestamp(), F.col("rate").alias("cores"))


def panel_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak memory of any job container in each view's pod and time range.

    The range includes its end but not its start. The peak is null for views without samples.
    """
    peaks = _views(spark, data_dir).peak_in_range(
        read_job_samples(spark, data_dir, JOB_MEMORY)
    )
    return peaks.withColumnRenamed("peak", "peak_bytes")


def panel_peak_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak CPU rate of any job container in each view's pod, on the view's time grid.

    The grid begins at the range start and has a point every `step_seconds` (default 10). The peak
    is null for views without any rate.
    """
    rows = read_job_samples(spark, data_dir, JOB_CPU)
    peaks = _views(spark, data_dir).peak_on_grid(rows, series.rate_spans)
    return peaks.withColumnRenamed("peak", "peak_cores")


def panel_memory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a memory usage time series for each job container in each view's pod.

    Each grid point takes the latest sample in a 30-second lookback, or is omitted if there is none.
    """
    rows = read_job_samples(spark, data_dir, JOB_MEMORY)
    values = _views(spark, data_dir).values_on_grid(rows, series.gauge_spans)
    return values.select("request_id", "container_id", *_plot_columns("memory_bytes"))


def panel_cpu_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a CPU rate time series for each job container in each view's pod.

    Each grid point takes the rate over a 30-second lookback, or is omitted if there is none.
    """
    rows = read_job_samples(spark, data_dir, JOB_CPU)
    values = _views(spark, data_dir).values_on_grid(rows, series.rate_spans)
    return values.select("request_id", "container_id", *_plot_columns("cores"))


def pod_monitor_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard tables for all pods and return each pod's time range and peak usage.

    Writes the tables `memory_profile`, `cpu_profile`, `pods` and `namespaces`.
    """
    folder = output_folder(spark, out_dir)
    gauges = series.filter_pod_samples(read_job_samples(spark, data_dir, JOB_MEMORY))
    memory = series.one_per_instant(gauges, JOB_LABELS)
    memory = save_table(
        memory.select(*JOB_LABELS, *_plot_columns("memory_bytes")),
        f"{folder}/memory_profile",
    )

    counters = series.filter_pod_samples(read_job_samples(spark, data_dir, JOB_CPU))
    cpu = series.resample_to_grid(
        series.rate_spans(counters, JOB_LABELS), JOB_LABELS, SCRAPE_INTERVAL
    )
    cpu = save_table(
        cpu.select(*JOB_LABELS, *_plot_columns("cores")), f"{folder}/cpu_profile"
    )

    peaks = (
        memory.unionByName(cpu.drop("ts"), allowMissingColumns=True)
        .groupBy(*POD)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("memory_bytes").alias("peak_bytes"),
            F.max("cores").alias("peak_cores"),
        )
    )
    pods = save_table(peaks.filter("peak_bytes IS NOT NULL"), f"{folder}/pods")
    save_table(pods.select("namespace").distinct(), f"{folder}/namespaces")
    return pods


def _views(spark: SparkSession, data_dir: str) -> Views:
    return Views(read_input(spark, data_dir, "panel_requests"))


def _timestamp() -> Column:
    return F.timestamp_micros("us").alias("ts")


def _plot_columns(value_name: str) -> list[Column]:
    """Return the timestamp, legend and value columns for a time series plot."""
    legend = F.concat("pod", F.lit(f" ({JOB_CONTAINER})"))
    return [_timestamp(), legend.alias("legend"), F.col("value").alias(value_name)]

"""Maintenance jobs for the metric sample store: retention, rollups, gaps and cardinality."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clock import SECOND, day_of
from larder.operators import series
from larder.operators.sample_store import (
    DeduplicatedSampleStore,
    MemoryRollup,
    expire,
    get_retention_cutoff,
    vacuum_store,
    sample_store,
)
from larder.plans.datasets import metric_samples
from larder.schemas import ALL_LABELS, LOOK_BACK, RETENTION_DAYS
from larder.sources.inputs import create_local_df
from larder.sources.scratch import output_folder
from larder.sources.tables import save_table

UPKEEP_RUNS = tuple(datetime(2025, 5, day, 9, 30, tzinfo=UTC) for day in (14, 17, 19))
LATENESS_THRESHOLD = 60 * SECOND

# 2^15 registers give the distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = datetime(2025, 5, 19, 9, 30, tzinfo=UTC),
) -> DataFrame:
    """Store the samples, apply retention, and count kept and dropped rows per day and metric.

    A sample is retained if its timestamp is no more than 14 days before `now`.
    """
    samples_df = metric_samples(spark, data_dir)
    store = sample_store(spark, f"{output_folder(spark, out_dir)}/metric_samples")
    store.replace(samples_df)
    expire(store, now)
    before_df = samples_df.select(
        day_of("ts"), "metric", F.lit(False).alias("is_after")
    )
    after_df = store.read().select(day_of("ts"), "metric", F.lit(True))
    kept_count = F.count_if("is_after")
    received_count = F.count_if(~F.col("is_after"))
    return (
        before_df.union(after_df)
        .groupBy("day", "metric")
        .agg(
            kept_count.alias("kept_count"),
            (received_count - kept_count).alias("dropped_count"),
        )
    )


def maintain_sample_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = UPKEEP_RUNS,
) -> DataFrame:
    """Maintain a persistent store with 14-day retention and return counts per run and metric.

    There is one run per timestamp in `moments`. Each run reopens the store, removes expired
    samples, ingests those received since the previous run, and compacts. The last run replays all
    samples, which does not restore expired ones. Directories used only by earlier runs are listed
    in the `awaiting_removal` table.
    """
    output_dir = output_folder(spark, out_dir)
    samples_df = metric_samples(spark, data_dir)
    prior_run_count = sum(
        ((F.col("received_at") >= ts).cast("int") for ts in moments), F.lit(0)
    )
    run_numbers = F.explode(F.lit(list(range(1, len(moments) + 1)))).alias("run_no")
    run_dfs = [samples_df.select("metric").distinct().select(run_numbers, "metric")]
    for run_no, run_time in enumerate(moments, 1):
        store = DeduplicatedSampleStore(spark, f"{output_dir}/samples")
        before_df = store.read()
        expire(store, run_time)
        is_replay = run_no == len(moments)
        store.take_in(
            samples_df
            if is_replay
            else samples_df.filter(prior_run_count == run_no - 1)
        )
        store.compact()
        stale_dirs = vacuum_store(store)
        run_col = F.lit(run_no).alias("run_no")
        is_expired = F.col("ts") < get_retention_cutoff(store)
        run_dfs.append(before_df.select(run_col, "metric", is_expired.alias("expired")))
        run_dfs.append(store.read().select(run_col, "metric", "value"))
    save_table(
        create_local_df(spark, zip(stale_dirs), "folder string"),
        f"{output_dir}/awaiting_removal",
    )

    all_runs_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), run_dfs
    )
    report_df = all_runs_df.groupBy("run_no", "metric").agg(
        F.count_if("expired").alias("expired_count"),
        (F.count("value") - F.count_if(~F.col("expired"))).alias("added_count"),
        F.count("value").alias("stored_count"),
        F.sum("value").alias("value_sum"),
    )
    return save_table(report_df, f"{output_dir}/upkeep_report")


def rollup_with_late_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the five-minute memory rollup from on-time samples, then merge in late arrivals.

    A sample is late if it arrived more than a minute after its event time. The result equals a
    full recompute over all samples.
    """
    samples_df = metric_samples(spark, data_dir)
    is_late = F.unix_micros("received_at") - F.unix_micros("ts") > LATENESS_THRESHOLD
    rollup = MemoryRollup(spark, f"{output_folder(spark, out_dir)}/memory_rollup")
    rollup.build(samples_df.filter(~is_late))
    rollup.merge(samples_df.filter(is_late), samples_df)
    return rollup.read()


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series gaps longer than the lookback window, where the dashboard shows no data."""
    readings_df = series.readings(metric_samples(spark, data_dir), {}, ALL_LABELS)
    return series.gaps(readings_df, ALL_LABELS, longer_than=LOOK_BACK).select(
        *ALL_LABELS,
        F.timestamp_micros("from_us").alias("gap_start"),
        F.timestamp_micros("to_us").alias("gap_end"),
        ((F.col("to_us") - F.col("from_us")) / SECOND).alias("gap_seconds"),
    )


def active_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day, and estimate distinct series per day and trailing retention window.

    Each day's HyperLogLog sketch is merged into every window that contains the day.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each label.
    series_hash = F.xxhash64(*ALL_LABELS, *map(F.isnull, ALL_LABELS))
    daily_df = (
        metric_samples(spark, data_dir)
        .select(day_of("ts"), series_hash.alias("series"))
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("series", _SKETCH_BITS).alias("sketch"),
        )
    )
    windows_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(RETENTION_DAYS - 1)))
    )
    is_last_day = F.col("age") == 0
    estimates_df = windows_df.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(is_last_day, F.col("rows"))).alias("row_count"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias("day_series"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("retained_series"),
    )
    return estimates_df.filter("row_count IS NOT NULL")

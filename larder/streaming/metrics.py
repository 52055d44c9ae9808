"""Streaming jobs on container metrics. Each micro-batch writes only the affected keys."""

from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.clock import ceil_to, day_of, floor_to, utc_day
from larder.functions.validity import is_finite
from larder.operators import series
from larder.operators.groups import latest_per_key
from larder.operators.joins import prefilter, salted_join
from larder.operators.sample_store import DeduplicatedSampleStore, expire
from larder.schemas import (
    JOB_CPU,
    JOB_LABELS,
    JOB_MEMORY,
    LOOK_BACK,
    MEMORY,
    POD,
    TABLE_SCHEMAS,
)
from larder.sources.incremental import AppendTable, UpsertTable
from larder.sources.inputs import read_input, create_local_df, stream_input
from larder.sources.scratch import cached, output_folder
from larder.sources.tables import save_table
from larder.streaming.job import StreamJob, is_pending


class SampleIngest(StreamJob):
    """Deduplicates samples by series and timestamp, and quarantines null or non-finite values.

    The store holds the series labels, the maximum value and the number of `copies` received. The
    quarantine table holds full rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = DeduplicatedSampleStore(spark, f"{folder}/samples")
        self.quarantine = AppendTable(
            spark, f"{folder}/samples_quarantined", TABLE_SCHEMAS["metric_samples"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.quarantine, batch_id):
            self.quarantine.append(
                batch_df.filter(~is_finite("value")), batch_id=batch_id
            )
        if is_pending(self.store, batch_id):
            self.store.take_in(batch_df, batch_id=batch_id)

    def expire(self, now: datetime) -> list[str]:
        """Apply retention and return the folders pending deletion. The stream must be stopped."""
        return expire(self.store, now)

    def result(self) -> DataFrame:
        """Summarise the stored, rejected and duplicate samples per day and metric."""
        rejected_df = self.quarantine.read().select("metric", "ts")
        return (
            self.store.read()
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(day_of("ts"), "metric")
            .agg(
                F.count("value").alias("stored_count"),
                F.sum("value").alias("value_sum"),
                F.count_if(F.isnull("value")).alias("rejected_count"),
                F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat_count"),
            )
        )


class LivePeakMemory(StreamJob):
    """Maintains each pod's peak memory over 15-minute windows that slide every 5 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "namespace string, pod string, window_start timestamp, peak_bytes double"
        )
        day_col = day_of("window_start")
        self.peaks = UpsertTable(
            spark, f"{folder}/peak_memory", schema, self._highest, day_col
        )

    @staticmethod
    def _highest(peaks_df: DataFrame) -> DataFrame:
        return peaks_df.groupBy(*POD, "window_start").agg(
            F.max("peak_bytes").alias("peak_bytes")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        samples_df = series.filter_pod_samples(
            series.filter_by_labels(stream_df, JOB_MEMORY)
        ).filter(is_finite("value"))
        windowed_df = samples_df.select(
            *POD, F.window("ts", "15 minutes", "5 minutes"), "value"
        )
        return windowed_df.selectExpr(
            *POD, "window.start AS window_start", "value AS peak_bytes"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.peaks, batch_id):
            self.peaks.upsert(self._highest(batch_df), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.peaks.read()


class LiveCpuRate(StreamJob):
    """Maintains each job container's CPU rate over 30-second tumbling windows.

    A late sample affects its own window and that of the next sample, which may be arbitrarily far
    ahead. To locate it, a table tracks the last sample in each time slice of each series, so a batch
    recomputes only the affected slices and their successors. That history is read only for late
    samples, because `tips` separately stores the last samples of each series' two latest slices.
    """

    _SERIES = "series struct<namespace: string, pod: string, container_id: string>"
    _SLICE_KEY = ["slice", "series"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"slice bigint, {self._SERIES}, us bigint, value double"
        layout = {"day": utc_day(F.col("slice")), "order": ["slice"]}
        deduplicate = partial(series.one_per_instant, labels=self._SLICE_KEY)
        self.readings = UpsertTable(
            spark, f"{folder}/readings", schema, deduplicate, **layout
        )
        self.slice_ends = UpsertTable(
            spark, f"{folder}/slice_ends", schema, self._last_per_slice, **layout
        )
        self.tips = UpsertTable(spark, f"{folder}/series_tips", schema, self._tips)
        self.rates = UpsertTable(
            spark,
            f"{folder}/cpu_rates",
            f"{self._SERIES}, window_end timestamp, cores double, changed_in bigint",
            partial(
                latest_per_key, keys=["window_end", "series"], order=["changed_in"]
            ),
            day_of("window_end"),
            ["window_end"],
        )

    @classmethod
    def _last_per_slice(cls, rows: DataFrame, *flags: str) -> DataFrame:
        """Return the last reading per series and slice, with each of `flags` OR-aggregated."""
        last_reading = F.max(F.struct("us", "value")).alias("last")
        ends_df = rows.groupBy(cls._SLICE_KEY).agg(
            last_reading, *(F.max(flag).alias(flag) for flag in flags)
        )
        return ends_df.select(*cls._SLICE_KEY, "last.*", *flags)

    @classmethod
    def _tips(cls, ends_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy("series").orderBy(F.desc("slice"))
        )
        merged_df = cls._last_per_slice(ends_df.repartition("series"))
        return merged_df.withColumn("age", recency_rank).filter("age <= 2").drop("age")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Slices are end-inclusive like the windows, so no window spans two slices.
        return series.readings(stream_df, JOB_CPU, JOB_LABELS).select(
            floor_to(F.col("us") - 1, series.SLICE_DURATION).alias("slice"),
            F.struct(*JOB_LABELS).alias("series"),
            "us",
            "value",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.readings, batch_id):
            self.readings.upsert(
                series.one_per_instant(batch_df, self._SLICE_KEY), batch_id=batch_id
            )
        if is_pending(self.slice_ends, batch_id):
            self.slice_ends.upsert(self._last_per_slice(batch_df), batch_id=batch_id)
        new_ends_df = self.slice_ends.last_written()
        if is_pending(self.rates, batch_id):
            with cached(self._stale_slices(new_ends_df)) as stale_df:
                rates_df = self._rates_in(stale_df).withColumn(
                    "changed_in", F.lit(batch_id)
                )
                self.rates.upsert(rates_df, batch_id=batch_id)
        # Update `tips` last, because the rates depend on its state from before this batch.
        if is_pending(self.tips, batch_id):
            self.tips.upsert(self._tips(new_ends_df), batch_id=batch_id)

    def _stale_slices(self, new_ends_df: DataFrame) -> DataFrame:
        """Return the slices whose rates need recomputing, each with its preceding reading."""
        is_new = F.col("is_new")
        recent_ends_df = prefilter(self.tips.read_unmerged(), new_ends_df, ["series"])
        ends_df = new_ends_df.withColumn("is_new", F.lit(True)).union(
            recent_ends_df.select("*", F.lit(False))
        )
        bounds_df = ends_df.groupBy("series").agg(
            F.min(F.when(is_new, F.col("slice"))).alias("first_new"),
            F.sort_array(
                F.collect_set(F.when(~is_new, F.col("slice"))), asc=False
            ).alias("known"),
        )
        late_series_df = bounds_df.filter(F.col("first_new") <= F.get("known", 1))
        if late_series_df.count():
            history_df = self.slice_ends.read_unmerged().join(
                late_series_df, "series", "left_semi"
            )
            ends_df = ends_df.unionByName(history_df.withColumn("is_new", F.lit(False)))

        series_window = Window.partitionBy("series").orderBy("slice")
        lagged_df = self._last_per_slice(
            ends_df.repartition("series"), "is_new"
        ).select(
            *self._SLICE_KEY,
            F.lag("us").over(series_window).alias("before_us"),
            F.lag("value").over(series_window).alias("before_value"),
            (is_new | F.lag(is_new).over(series_window)).alias("is_stale"),
        )
        return lagged_df.filter("is_stale").drop("is_stale")

    def _rates_in(self, slices_df: DataFrame) -> DataFrame:
        start = F.col("slice")
        day_ranges = (
            slices_df.groupBy(utc_day(start)).agg(F.min(start), F.max(start)).collect()
        )
        in_range = reduce(
            or_,
            (start.between(first, last) for _, first, last in day_ranges),
            F.lit(False),
        )
        readings_df = self.readings.read_unmerged(
            [day for day, _, _ in day_ranges]
        ).filter(in_range)
        readings_df = prefilter(readings_df, slices_df, self._SLICE_KEY).join(
            slices_df, self._SLICE_KEY
        )
        window_end = F.timestamp_micros(ceil_to(F.col("us"), LOOK_BACK)).alias(
            "window_end"
        )
        return (
            series.increases_within_slices(
                series.one_per_instant(readings_df, slices_df.columns)
            )
            .groupBy(*self._SLICE_KEY, window_end)
            .agg(
                series.per_second_rate(F.sum("increase"), F.sum("duration")).alias(
                    "cores"
                )
            )
            .drop("slice")
        )

    def result(self) -> DataFrame:
        return self.rates.read().select("series.*", "window_end", "cores")


class MemoryLimitAlerts(StreamJob):
    """Maintains one alert per step attempt whose memory has reached `share` of its limit."""

    def __init__(
        self, spark: SparkSession, folder: str, attempts: DataFrame, share: float = 0.9
    ):
        super().__init__(spark, folder)
        self._watched = attempts.filter(
            "memory_limit > 0 AND container_id IS NOT NULL"
        ).select(
            "attempt_id",
            "step",
            "container_id",
            (F.col("memory_limit") * share).alias("threshold"),
        )
        schema = (
            "attempt_id bigint, step string, first_ts timestamp, last_ts timestamp, "
            "peak_bytes double"
        )
        merge_alerts = partial(self._extent, keys=["attempt_id", "step"])
        self.alerts = UpsertTable(
            spark, f"{folder}/memory_alerts", schema, merge_alerts
        )

    @staticmethod
    def _extent(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(keys).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak_bytes").alias("peak_bytes"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Most samples are below every threshold, so push that filter down to the scan.
        min_threshold = self._watched.agg(F.min("threshold")).first()[0]
        samples_df = series.filter_by_labels(stream_df, MEMORY).filter(
            is_finite("value")
        )
        return samples_df.filter(F.col("value") >= min_threshold).selectExpr(
            "container_id",
            "value",
            "ts AS first_ts",
            "ts AS last_ts",
            "value AS peak_bytes",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.alerts, batch_id):
            return
        # Deduplicate each container's values and thresholds so every pair is compared only once.
        limit_keys = ["container_id", "threshold"]
        limits_df = self._watched.select(limit_keys).distinct()
        with cached(self._extent(batch_df, ["container_id", "value"])) as usage_df:
            joined_df = salted_join(
                usage_df, limits_df, ["container_id"], spread_by="value"
            )
            breaches_df = self._extent(
                joined_df.filter("value >= threshold"), limit_keys
            )
            alerts_df = salted_join(
                self._watched, breaches_df, limit_keys, spread_by="attempt_id"
            )
            self.alerts.upsert(alerts_df.drop(*limit_keys), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_ingest_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Stream the samples into a deduplicated store and return ingestion counts.

    If `now` is given, samples expired by then are first dropped from the store and are no longer
    accepted. Folders that are no longer needed are listed in the `awaiting_removal` table.
    """
    job = SampleIngest(spark, f"{output_folder(spark, out_dir)}/sample_ingest")
    if now:
        unused_folders_df = create_local_df(
            spark, zip(job.expire(now)), "folder string"
        )
        save_table(unused_folders_df, f"{job.folder}/awaiting_removal")
    return job.catch_up(stream_input(spark, data_dir, "metric_samples"))


def stream_peak_memory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each pod's peak memory per sliding window from the sample stream."""
    job = LivePeakMemory(spark, f"{output_folder(spark, out_dir)}/live_peak_memory")
    return job.catch_up(stream_input(spark, data_dir, "metric_samples"))


def stream_cpu_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each job container's CPU rate per 30-second window, including late samples."""
    job = LiveCpuRate(spark, f"{output_folder(spark, out_dir)}/live_cpu_rate")
    return job.catch_up(stream_input(spark, data_dir, "metric_samples"))


def stream_memory_limit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each step attempt whose samples reach 90% of its memory limit.

    Each attempt has at most one alert; further breaches update its time range and peak.
    """
    attempts = read_input(spark, data_dir, "step_attempts")
    job = MemoryLimitAlerts(
        spark, f"{output_folder(spark, out_dir)}/limit_alerts", attempts
    )
    return job.catch_up(stream_input(spark, data_dir, "metric_samples"))

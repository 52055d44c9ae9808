"""Storage, retention and rollup of container metric samples."""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clock import MINUTE, day_of, floor_to
from larder.functions.validity import is_finite
from larder.operators import series
from larder.operators.groups import latest_per_key
from larder.operators.joins import prefilter, salted_join
from larder.operators.merging import aggregate_by_key
from larder.schemas import (
    ALL_LABELS,
    JOB_LABELS,
    JOB_MEMORY,
    RETENTION_DAYS,
    TABLE_SCHEMAS,
)
from larder.sources.incremental import AppendTable, UpsertTable
from larder.sources.scratch import cached

log = logging.getLogger(__name__)

ROLLUP_WINDOW = 5 * MINUTE


def sample_store(spark: SparkSession, root: str) -> AppendTable:
    """Return the table of raw samples, partitioned by day."""
    return AppendTable(
        spark, root, TABLE_SCHEMAS["metric_samples"], day_of("ts"), ["ts"]
    )


class DeduplicatedSampleStore(UpsertTable):
    """Samples deduplicated by series and timestamp, with the max value and a `copies` count."""

    def __init__(self, spark: SparkSession, root: str):
        label_fields = ", ".join(f"{label} string" for label in ALL_LABELS)
        schema = f"{label_fields}, ts timestamp, value double, copies bigint"
        super().__init__(spark, root, schema, self._largest, day_of("ts"), ["ts"])

    @staticmethod
    def _largest(samples_df: DataFrame) -> DataFrame:
        return aggregate_by_key(
            samples_df, [*ALL_LABELS, "ts"], value=F.max, copies=F.sum
        )

    def take_in(self, samples_df: DataFrame, **properties) -> None:
        """Upsert samples with a finite value, skipping those older than the retention cutoff."""
        valid_df = samples_df.filter(is_finite("value")).withColumn("copies", F.lit(1))
        if cutoff := get_retention_cutoff(self):
            valid_df = valid_df.filter(F.col("ts") >= cutoff)
        self.upsert(self._largest(valid_df), **properties)


def get_retention_cutoff(store: AppendTable) -> datetime | None:
    """Return the cutoff last applied by `expire`, or None if it has never run."""
    cutoff = store.pointer.properties.get("expired_before")
    return datetime.fromisoformat(cutoff) if cutoff else None


def expire(
    store: AppendTable, now: datetime, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Remove samples whose `ts` is more than `retention_days` before `now`; see `vacuum_store`.

    Fully expired partitions are dropped without being read; only the cutoff day is rewritten.
    """
    cutoff = now.astimezone(UTC) - timedelta(days=retention_days)
    cutoff = max(cutoff, get_retention_cutoff(store) or cutoff)
    retained_df = store.read([cutoff.date()]).filter(F.col("ts") >= cutoff)
    affected_days = [day for day in store.days() if day <= cutoff.date()]
    store.rewrite(affected_days, retained_df, expired_before=cutoff.isoformat())
    return vacuum_store(store)


def vacuum_store(store: AppendTable) -> list[str]:
    """Delete unused folders written by this `store` instance and return the other unused paths.

    The remaining folders were written by earlier runs and may still have readers, so deleting them
    is left to the store's operator.
    """
    unused = store.unused_folders()
    pending_paths = [
        store.folder.path(name) for name in unused if not store.folder.discard(name)
    ]
    log.info("%d folders of %s await removal", len(pending_paths), store.folder.root)
    return pending_paths


class MemoryRollup:
    """A persisted five-minute rollup of memory per job container, for long dashboard ranges."""

    _KEY = (*JOB_LABELS, "window_start")
    _SCHEMA = (
        "namespace string, pod string, container_id string, window_start timestamp, "
        "sample_count bigint, min_bytes double, max_bytes double, mean_bytes double, revision int"
    )

    def __init__(self, spark: SparkSession, root: str):
        deduplicate = partial(latest_per_key, keys=self._KEY, order=["revision"])
        day = day_of("window_start")
        self.table = UpsertTable(
            spark, root, self._SCHEMA, deduplicate, day, ["window_start"]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("revision")

    def build(self, samples_df: DataFrame) -> None:
        """Rebuild the entire rollup from `samples_df`."""
        self.table.replace(
            self._as_rows(_aggregate_windows(_assign_windows(samples_df)))
        )

    def merge(self, late_df: DataFrame, samples_df: DataFrame) -> None:
        """Recompute windows affected by `late_df` from `samples_df`, which must include late rows.

        A late sample may duplicate or supersede one that is already counted, so it can't be added
        incrementally. Recomputing also makes the merge idempotent. Only the affected time range of
        each day is read from `samples_df`, and only the affected windows are aggregated.
        """
        with cached(
            _assign_windows(late_df).select("window").distinct()
        ) as affected_df:
            df = prefilter(
                _assign_windows(samples_df.filter(_in_window_range(affected_df))),
                affected_df,
                ["window"],
            )
            df = salted_join(
                df, affected_df, ["window"], F.spark_partition_id(), "left_semi"
            )
            self.table.upsert(self._as_rows(_aggregate_windows(df)))

    def _as_rows(self, summary_df: DataFrame) -> DataFrame:
        revision = F.lit(self.table.pointer.number).alias("revision")
        return summary_df.select("window.*", "*", revision).drop("window")


def _in_window_range(windows_df: DataFrame) -> Column:
    """Build a predicate matching `ts` from the first through the last window of each day."""
    start = F.unix_micros("window.window_start")
    by_day = windows_df.groupBy(day_of("window.window_start"))
    predicates = [
        F.col("ts").between(
            F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))
        )
        for _, first, last in by_day.agg(
            F.min(start), F.max(start) + (ROLLUP_WINDOW - 1)
        ).collect()
    ]
    return reduce(or_, predicates, F.lit(False))


def _assign_windows(samples_df: DataFrame) -> DataFrame:
    """Key memory readings by a `window` struct of labels and start time, for null-safe joins."""
    start = F.timestamp_micros(floor_to(F.col("us"), ROLLUP_WINDOW)).alias(
        "window_start"
    )
    readings_df = series.readings(samples_df, JOB_MEMORY, JOB_LABELS)
    return readings_df.select(
        F.struct(*JOB_LABELS, start).alias("window"), "us", "value"
    )


def _aggregate_windows(readings_df: DataFrame) -> DataFrame:
    return (
        series.one_per_instant(readings_df, ["window"])
        .groupBy("window")
        .agg(
            F.count("*").alias("sample_count"),
            F.min("value").alias("min_bytes"),
            F.max("value").alias("max_bytes"),
            F.avg("value").alias("mean_bytes"),
        )
    )

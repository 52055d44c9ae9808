"""Time series operations on container metrics: filtering, adjacent samples, gaps and counter rates.

*Readings* are rows with label columns, a timestamp `us` in epoch microseconds and a finite
`value`. Callers choose the labels that identify a series, and null is a regular label value.
No series is processed as a whole: it is partitioned into time slices sorted by separate tasks,
and each slice receives only the last preceding reading. The window functions that carry this
state forward see one row per slice, so their size depends on the time range, not the reading count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.clock import MINUTE, SECOND, floor_to, grid_points
from larder.functions.validity import is_finite
from larder.schemas import ALL_LABELS, LOOK_BACK

SLICE_DURATION = 15 * MINUTE

_CELLS_PER_SEGMENT = 10


def filter_by_labels(samples_df: DataFrame, selector: Mapping[str, str]) -> DataFrame:
    """Return the samples that match every label in `selector`.

    Labels without a dedicated column are looked up in `extra_labels`.
    """
    for label, value in selector.items():
        column = F.col(label) if label in ALL_LABELS else F.col("extra_labels")[label]
        samples_df = samples_df.filter(column == value)
    return samples_df


def filter_pod_samples(samples_df: DataFrame) -> DataFrame:
    """Return the samples that have a namespace and pod. Empty labels are treated as missing."""
    return samples_df.filter("namespace <> '' AND pod <> ''")


def readings(
    samples_df: DataFrame, selector: Mapping[str, str], labels: Sequence[str]
) -> DataFrame:
    """Return the finite samples matching `selector` as readings, without deduplicating."""
    valid_df = filter_by_labels(samples_df, selector).filter(is_finite("value"))
    return valid_df.select(*labels, F.unix_micros("ts").alias("us"), "value")


def one_per_instant(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Deduplicate to the max value per series and timestamp. Duplicates are combined map-side."""
    return rows.groupBy(*labels, "us").agg(F.max("value").alias("value"))


def gaps(rows: DataFrame, labels: Sequence[str], longer_than: int) -> DataFrame:
    """Return `from_us` and `to_us` for consecutive readings more than `longer_than` apart.

    Such a gap cannot fit in a time bucket (`cell`) of that width, so only each cell's first and
    last timestamps matter. One aggregation finds them per segment of cells, without sorting readings.
    """
    us = F.col("us")
    segment_duration = _CELLS_PER_SEGMENT * longer_than
    bucketed_df = rows.withColumn(
        "cell", F.floor(F.pmod(us, segment_duration) / longer_than)
    )
    cell_times = [
        F.when(bucketed_df.cell == cell, us) for cell in range(_CELLS_PER_SEGMENT)
    ]
    segments_df = bucketed_df.groupBy(
        *labels, floor_to(us, segment_duration).alias("stretch")
    ).agg(
        F.array_compact(F.array(*map(F.min, cell_times))).alias("firsts"),
        F.array_compact(F.array(*map(F.max, cell_times))).alias("lasts"),
    )
    previous_us = F.lag(F.array_max("lasts")).over(
        Window.partitionBy(*labels).orderBy("stretch")
    )
    lagged_df = segments_df.withColumn("lasts", F.concat(F.array(previous_us), "lasts"))
    bounds = F.inline(F.arrays_zip("lasts", "firsts")).alias("from_us", "to_us")
    return lagged_df.select(*labels, bounds).filter(
        F.col("to_us") - F.col("from_us") > longer_than
    )


def compute_increases(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute `increase`, `is_reset` and `duration` for each counter reading after the first.

    All three are relative to the previous reading, regardless of its age. A decrease is treated as
    a counter reset, after which the counter restarted from zero.
    """
    increases_df = _compute_slice_increases(rows, labels, reach=1)
    return increases_df.select("series.*", "us", "increase", "is_reset", "duration")


def per_second_rate(increase: Column, duration_us: Column) -> Column:
    """Return the increase per second for a duration in microseconds, or null if that is zero."""
    return F.try_divide(increase, duration_us / SECOND)


def rates_at_samples(
    rows: DataFrame, labels: Sequence[str], look_back: int = LOOK_BACK
) -> DataFrame:
    """Compute a counter's `rate` at each reading after the first in its series.

    The rate at t is the total increase divided by the total duration of the readings in
    (t - look_back, t]; see `compute_increases`.
    """
    rates_df = _compute_rate_changes(rows, labels, look_back)
    return rates_df.filter("enters AND us >= slice").select("series.*", "us", "rate")


def rate_spans(
    rows: DataFrame, labels: Sequence[str], look_back: int = LOOK_BACK
) -> DataFrame:
    """Return a counter's rate as time spans; see `gauge_spans` and `rates_at_samples`.

    The rate changes only when a reading enters or leaves the look-back window.
    """
    rates_df = _compute_rate_changes(rows, labels, look_back).withColumnRenamed(
        "rate", "value"
    )
    return _changes_to_spans(rates_df, look_back).filter("value IS NOT NULL")


def gauge_spans(
    rows: DataFrame, labels: Sequence[str], look_back: int = LOOK_BACK
) -> DataFrame:
    """Return a gauge as time spans, forward-filling each reading for at most `look_back`.

    Each row gives the `value` of a series from `first_us` to `last_us`, inclusive. Spans of
    one series don't overlap, and each lies within the slice that starts at `slice`.
    """
    return _changes_to_spans(_partition_by_slice(rows, labels, look_back), look_back)


def resample_to_grid(
    spans_df: DataFrame, labels: Sequence[str], step: int
) -> DataFrame:
    """Resample each series at epoch-aligned multiples of `step`, omitting times without a value."""
    timestamps = grid_points(F.col("first_us"), F.col("last_us"), step)
    return spans_df.select(*labels, F.explode(timestamps).alias("us"), "value")


def explode_time_slices(rows: DataFrame, reach: int) -> DataFrame:
    """Replicate each reading into every `slice` that overlaps [us, us + reach), in microseconds."""
    slice_starts = F.sequence(
        floor_to(rows.us, SLICE_DURATION), rows.us + (reach - 1), F.lit(SLICE_DURATION)
    )
    return rows.withColumn("slice", F.explode(slice_starts))


def increases_within_slices(rows: DataFrame) -> DataFrame:
    """Compute counter increases for readings with a `slice` column and a `series` label struct.

    The first reading of a slice is compared with `before_us` and `before_value`, if they are set.
    """
    lagged_df = rows.withColumns(
        {
            "previous_us": F.coalesce(F.lag("us").over(_slice_window()), "before_us"),
            "previous": F.coalesce(
                F.lag("value").over(_slice_window()), "before_value"
            ),
        }
    )
    return lagged_df.filter("previous_us IS NOT NULL").selectExpr(
        "slice",
        "series",
        "us",
        "if(value < previous, value, value - previous) AS increase",
        "value < previous AS is_reset",
        "us - previous_us AS duration",
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("slice", "series").orderBy("us")


def _partition_by_slice(
    rows: DataFrame, labels: Sequence[str], reach: int
) -> DataFrame:
    sliced_df = explode_time_slices(one_per_instant(rows, labels), reach)
    keyed_df = sliced_df.select(
        "slice", F.struct(*labels).alias("series"), "us", "value"
    )
    return keyed_df.repartition("slice", "series")


def _compute_slice_increases(
    rows: DataFrame, labels: Sequence[str], reach: int
) -> DataFrame:
    """Compute increases in every slice within `reach`. Both uses of `sliced_df` share a shuffle."""
    sliced_df = _partition_by_slice(rows, labels, reach)
    # Readings that overlap the next slice are already replicated there, so don't carry them over.
    carryover_us = F.when(
        F.col("us") + reach <= F.col("slice") + SLICE_DURATION, F.col("us")
    )
    slice_ends_df = sliced_df.groupBy("slice", "series").agg(
        F.max(carryover_us).alias("us"), F.max_by("value", carryover_us).alias("value")
    )
    series_window = Window.partitionBy("series").orderBy("slice")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = slice_ends_df.select(
        "slice",
        "series",
        F.last("us", ignorenulls=True).over(preceding_window).alias("before_us"),
        F.last("value", ignorenulls=True).over(preceding_window).alias("before_value"),
    ).filter("before_us IS NOT NULL")
    return increases_within_slices(
        sliced_df.join(carryover_df, ["slice", "series"], "left")
    )


def _compute_rate_changes(
    rows: DataFrame, labels: Sequence[str], look_back: int
) -> DataFrame:
    """Compute the `rate` each time a reading `enters` or leaves the look-back window.

    Spark recomputes a sliding frame's sum for every row, which is quadratic for a dense series,
    and subtracting running totals loses precision after a huge value. Instead, time is bucketed
    into cells of width `look_back`. The window contains the readings that entered earlier in the
    cell plus those that will leave later in it, so two running sums suffice, with no subtraction.
    """
    us, is_entry = F.col("us"), F.col("enters")
    events_df = (
        _compute_slice_increases(rows, labels, look_back)
        .withColumn("enters", F.explode(F.lit([True, False])))
        .withColumn("us", F.when(is_entry, us).otherwise(us + look_back))
        .withColumn("cell", floor_to(us, look_back))
    )
    cell_window = Window.partitionBy("slice", "series", "cell")
    running_window = cell_window.orderBy(us).rangeBetween(Window.unboundedPreceding, 0)
    following_window = cell_window.orderBy(us.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over_look_back(column: Column) -> Column:
        remaining_sum = F.sum(F.when(~is_entry, column)).over(following_window)
        return F.zeroifnull(remaining_sum) + F.zeroifnull(
            F.sum(F.when(is_entry, column)).over(running_window)
        )

    rate = per_second_rate(
        sum_over_look_back(events_df.increase), sum_over_look_back(events_df.duration)
    )
    return events_df.select("slice", "series", "us", "enters", rate.alias("rate"))


def _changes_to_spans(changes_df: DataFrame, look_back: int) -> DataFrame:
    """Extend each value to the earliest of the next change, its look-back end and its slice end."""
    end_us = F.least(
        F.lead("us").over(_slice_window()),
        F.col("us") + look_back,
        F.col("slice") + SLICE_DURATION,
    )
    spans_df = changes_df.select(
        "series.*",
        "slice",
        F.greatest("us", "slice").alias("first_us"),
        (end_us - 1).alias("last_us"),
        "value",
    )
    return spans_df.filter("first_us <= last_us")

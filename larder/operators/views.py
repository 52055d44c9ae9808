"""Batch evaluation of dashboard views.

A view queries one pod over a time range. Views and readings are never joined on the pod alone,
which would pair every view of a busy pod with all of its readings in one task. The join key is the
pod plus a short time bucket, and the views of hot pods are also salted.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.clock import HOUR, MINUTE, SECOND, ceil_to, floor_to, grid_points
from larder.operators.joins import hash_bucket, prefilter, salt_counts, salted_join
from larder.operators.series import SLICE_DURATION, explode_time_slices
from larder.schemas import JOB_LABELS, LOOK_BACK, POD, SCRAPE_INTERVAL
from larder.sources.scratch import materialize

SpanBuilder = Callable[[DataFrame, Sequence[str]], DataFrame]

# Widths of the time cells used to pre-aggregate maxima, finest first. The last is wide enough for
# any timestamp. Each width divides the next.
_CELL_WIDTHS = (1, MINUTE, 30 * MINUTE, 12 * HOUR, 100_000_000 * 12 * HOUR)

# A pod's concurrent containers are hashed into 64 shards to spread them across join keys.
_SHARD_BITS = 6
_SHARD_SLICE_KEYS = (*POD, "shard", "slice")

# A period spans as many slices as fit in a 64-bit mask.
_PERIOD = 64 * SLICE_DURATION

# Views are exploded to one row per period. Longer views use a wildcard that matches every period.
_MAX_LISTED_PERIODS = 64
_WILDCARD_PERIOD = -1

_HAS_POD_KEY = "namespace IS NOT NULL AND pod IS NOT NULL"


class Views:
    """A batch of dashboard view requests.

    Requests have `request_id`, `namespace`, `pod`, `range_start`, `range_end` and `step_seconds`.
    A view's time grid runs from the start of its range to the end, inclusive.
    """

    def __init__(self, requests: DataFrame, views_per_salt: int = 2000):
        seconds = F.col("step_seconds")
        step = F.when(seconds >= 1, seconds.cast("bigint") * SECOND).otherwise(
            SCRAPE_INTERVAL
        )
        self._request_ids = requests.select("request_id")
        valid_requests = requests.filter(_HAS_POD_KEY).filter(
            "range_start <= range_end"
        )
        self._views = valid_requests.select(
            "request_id",
            *POD,
            F.unix_micros("range_start").alias("start_us"),
            F.unix_micros("range_end").alias("end_us"),
            step.alias("step"),
        )
        self._views_per_salt = views_per_salt
        self._has_hot_pod = salt_counts(self._views, POD, views_per_salt) is not None

    def peak_in_range(self, rows: DataFrame) -> DataFrame:
        """Return each request's `peak` pod reading in (start, end], or null if there is none.

        A range is split into the coarsest cells that fit, with finer ones towards both ends. Each
        view therefore joins a few dozen pre-aggregated maxima, and raw readings only in its first
        and last minute. Cells are joined on `block`, their parent cell at the next width.
        """
        width_pairs = [
            F.struct(F.lit(width), F.lit(block_width))
            for width, block_width in pairwise(_CELL_WIDTHS)
        ]
        levels = F.inline(F.array(*width_pairs)).alias("width", "wider")
        width = F.col("width")
        block_width = F.col("wider")
        us = F.col("us")
        join_keys = [*POD, "width", "block"]

        start = F.col("start_us") + 1
        end = F.col("end_us") + 1
        low = ceil_to(start, width)
        high = floor_to(end, width)
        block_low = ceil_to(start, block_width)
        block_high = floor_to(end, block_width)
        head = F.struct(low, F.least(block_low, high))
        tail = F.struct(F.greatest(block_low, block_high), high)
        view_ranges = (
            self._views.select("*", levels)
            .select("*", F.inline(F.array(head, tail)).alias("from_us", "until_us"))
            .filter("from_us < until_us")
            .withColumn("block", floor_to(F.col("from_us"), block_width))
        )

        bucket_cols = {"block": floor_to(us, block_width), "cell": floor_to(us, width)}
        cells = prefilter(
            rows.select("*", levels).withColumns(bucket_cols), view_ranges, join_keys
        )
        maxima = cells.groupBy(*join_keys, "cell").agg(F.max("value").alias("value"))
        joined = self._join(view_ranges, maxima, join_keys)
        return self._peak_per_request(
            joined.filter("from_us <= cell AND cell < until_us")
        )

    def values_on_grid(self, rows: DataFrame, to_spans: SpanBuilder) -> DataFrame:
        """Return the span `value` for each request, container and grid timestamp `us`."""
        rows = self._of_viewed_pods(rows)
        joined = self._join(
            self._slices(rows),
            _with_shard(to_spans(rows, JOB_LABELS)),
            _SHARD_SLICE_KEYS,
        )
        times = grid_points(*_overlap_bounds(), F.col("step"), F.col("from_us"))
        return joined.select(
            "request_id", *JOB_LABELS, F.explode(times).alias("us"), "value"
        )

    def peak_on_grid(self, rows: DataFrame, to_spans: SpanBuilder) -> DataFrame:
        """Return each request's `peak` of `values_on_grid`, or null if it has no values.

        The grid is never exploded. Views with the same grid timestamps in a slice are
        deduplicated, so that the slice is evaluated once for all of them.
        """
        rows = self._of_viewed_pods(rows)
        view_slices = self._slices(rows)
        grid_keys = [*_SHARD_SLICE_KEYS, "from_us", "to_us", "step"]
        first, last = _overlap_bounds()
        spans = _with_shard(to_spans(rows, JOB_LABELS))
        slice_peaks = (
            self._join(
                view_slices.select(grid_keys).distinct(), spans, _SHARD_SLICE_KEYS
            )
            .filter(ceil_to(first, F.col("step"), F.col("from_us")) <= last)
            .groupBy(grid_keys)
            .agg(F.max("value").alias("value"))
        )
        return self._peak_per_request(self._join(view_slices, slice_peaks, grid_keys))

    def _of_viewed_pods(self, rows: DataFrame) -> DataFrame:
        # Spark would infer these null filters, but for only one use of the readings, and would
        # then scan and shuffle them again for the other.
        return prefilter(rows.filter(_HAS_POD_KEY), self._views, POD)

    def _slices(self, rows: DataFrame) -> DataFrame:
        """Return each view's first and last grid timestamp per non-empty pod shard and slice.

        Non-empty slices are tracked in one bitmask per shard and period. Salting reads the result
        several times, so it is materialized if any pod is hot.
        """
        bit_index = (F.pmod("slice", _PERIOD) / SLICE_DURATION).cast("int")
        slice_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        period_masks = (
            _with_shard(explode_time_slices(rows, LOOK_BACK))
            .groupBy(*POD, "shard", floor_to(F.col("slice"), _PERIOD).alias("period"))
            .agg(F.bit_or(slice_mask).alias("mask"))
            .withColumn(
                "asked_period", F.explode(F.array("period", F.lit(_WILDCARD_PERIOD)))
            )
        )
        start, end = F.col("start_us"), F.col("end_us")
        periods = F.when(
            end - start < _MAX_LISTED_PERIODS * _PERIOD,
            F.sequence(floor_to(start, _PERIOD), end, F.lit(_PERIOD)),
        ).otherwise(F.lit([_WILDCARD_PERIOD]))
        views = self._views.withColumn("asked_period", F.explode(periods))
        first = floor_to(F.greatest("start_us", "period"), SLICE_DURATION)
        last = F.least("end_us", F.col("period") + (_PERIOD - 1))
        slices = (
            self._join(views, period_masks, [*POD, "asked_period"])
            .withColumn("slice", F.explode(grid_points(first, last, SLICE_DURATION)))
            .filter(F.bit_get("mask", bit_index) == 1)
        )
        grid = (F.col("step"), F.col("start_us"))
        slice_bounds = slices.select(
            "request_id",
            *_SHARD_SLICE_KEYS,
            "step",
            ceil_to(F.greatest("start_us", "slice"), *grid).alias("from_us"),
            floor_to(
                F.least("end_us", F.col("slice") + (SLICE_DURATION - 1)), *grid
            ).alias("to_us"),
        ).filter("from_us <= to_us")
        return materialize(slice_bounds) if self._has_hot_pod else slice_bounds

    def _join(self, views: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join, salting only if a pod is hot. Keys include the pod, so none is hot otherwise."""
        if not self._has_hot_pod:
            return views.join(other, list(on))
        row_struct = F.struct(views.columns)
        return salted_join(
            views, other, on, row_struct, rows_per_salt=self._views_per_salt
        )

    def _peak_per_request(self, values: DataFrame) -> DataFrame:
        matched = values.select("request_id", "value")
        all_requests = matched.unionByName(self._request_ids, allowMissingColumns=True)
        return all_requests.groupBy("request_id").agg(F.max("value").alias("peak"))


def _with_shard(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shard", hash_bucket(["container_id"], _SHARD_BITS))


def _overlap_bounds() -> tuple[Column, Column]:
    """Return the inclusive bounds of the overlap between a span and a view's range in a slice."""
    return F.greatest("first_us", "from_us"), F.least("last_us", "to_us")

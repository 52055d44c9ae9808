"""Exact time arithmetic on Unix epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(
    micros: Column, step: Column | int, origin: Column | None = None
) -> Column:
    """Round `micros` down to a multiple of `step` from `origin` (default: the Unix epoch)."""
    return micros - F.pmod(micros if origin is None else micros - origin, step)


def ceil_to(micros: Column, step: Column | int, origin: Column | None = None) -> Column:
    """Round `micros` up to a multiple of `step` from `origin` (default: the Unix epoch)."""
    return micros + F.pmod(-micros if origin is None else origin - micros, step)


def grid_points(
    start: Column, end: Column, step: Column | int, origin: Column | None = None
) -> Column:
    """Return an array of the step-aligned times in [`start`, `end`], or null if there are none."""
    aligned_start = ceil_to(start, step, origin)
    return F.when(aligned_start <= end, F.sequence(aligned_start, end, F.lit(step)))


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date((floor_to(micros, DAY) / DAY).cast("int"))


def day_of(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, aliased as `day`."""
    return utc_day(F.unix_micros(timestamp_col)).alias("day")

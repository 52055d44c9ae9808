"""Skew-resistant joins for data in which a single key accounts for a large share of the rows.

Every broadcast in this module has a size limit that is independent of the data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

MAX_LOOKUP_ROWS = 10_000

_BYTES_PER_BUCKET = 16
_HISTOGRAM_BITS = 12
_MAX_SALTS = 1024


def hash_bucket(keys: Sequence[str], bits: int) -> Column:
    """Hash `keys` into one of 2^bits buckets. Unlike modulo, the bit shift adds no null checks."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits)


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df` before they are shuffled.

    This is only an optimisation: all matching rows are kept, along with false positives from hash
    collisions. Only bucket ids are broadcast, and the bucket count is capped to fit within
    `spark.sql.autoBroadcastJoinThreshold` regardless of the size of `keys_df`.
    """
    max_buckets = (
        rows.sparkSession._jconf.autoBroadcastJoinThreshold() // _BYTES_PER_BUCKET
    )
    if max_buckets < 2:
        return rows
    bucket = hash_bucket(keys, max_buckets.bit_length() - 1).alias("key_bucket")
    buckets_df = F.broadcast(keys_df.select(bucket).distinct())
    return (
        rows.select("*", bucket)
        .join(buckets_df, "key_bucket", "left_semi")
        .drop("key_bucket")
    )


def salt_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> Column | None:
    """Return an expression for the number of salts per key, or None if there are no hot keys.

    Builds a fixed-size histogram of key hashes in one pass. A key gets one salt per
    `rows_per_salt` rows, or per roughly a thousandth of all `rows` if that is larger.
    """
    bucket = hash_bucket(keys, _HISTOGRAM_BITS)
    histogram = dict(rows.groupBy(bucket).count().collect())
    limit = max(rows_per_salt, sum(histogram.values()) / _MAX_SALTS)
    entries = [
        f"{i}L, {math.ceil(size / limit)}"
        for i, size in histogram.items()
        if size > limit
    ]
    return (
        F.coalesce(F.expr(f"map({', '.join(entries)})")[bucket], F.lit(1))
        if entries
        else None
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    counted: DataFrame | None = None,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run an inner, left or semi join, salting the hot keys of `rows` to spread them across tasks.

    `spread_by` determines each row's salt. Only right-side rows for hot keys are replicated, once
    per salt; without hot keys this is a plain join. Pass `counted` to estimate skew from a
    DataFrame that is cheaper to compute than `rows` and contains each key at least as often.
    """
    num_salts = salt_counts(rows if counted is None else counted, keys, rows_per_salt)
    if num_salts is None:
        return rows.join(right_df, list(keys), how)
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: broadcasting the salted side would put a whole hot key in one task.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


class Lookup:
    """A lookup table with one fixed-width summary row per key, to join back to the source rows.

    It is broadcast if it has at most `max_rows` rows, and otherwise materialized for a salted join.
    """

    def __init__(
        self, summary_df: DataFrame, key: str, max_rows: int = MAX_LOOKUP_ROWS
    ):
        head = summary_df.limit(max_rows + 1).toArrow()
        self.key = key
        self.is_small = head.num_rows <= max_rows
        if self.is_small:
            self.rows = summary_df.sparkSession.createDataFrame(head, summary_df.schema)
        else:
            self.rows = materialize(summary_df)

    def attach_to(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Inner-join `rows` to the lookup table on its key."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.key)
        return salted_join(rows, self.rows, [self.key], spread_by)

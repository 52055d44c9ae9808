"""Latest row, top N and quantiles per group. Each task reduces its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import quoted


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by the `order` columns, with nulls first."""
    non_key_struct = F.struct(
        *(quoted(name) for name in rows.columns if name not in keys)
    )
    latest = rows.groupBy(*keys).agg(
        F.max_by(non_key_struct, F.struct(*order)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*map(quoted, rows.columns))


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with their 1-based rank in `place`.

    Spark applies a limit of up to 1000 on both sides of the shuffle, so no task gets a whole group.
    """
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= n)


def approx_quantiles(
    column_name: str, percentiles: Sequence[int], error: float
) -> list[Column]:
    """Return percentile aggregates such as `p50`, with a relative rank error of at most `error`.

    All share one bounded-size sketch, so no group is ever fully sorted or held in memory.
    """
    quantiles = F.percentile_approx(
        column_name, [percentile / 100 for percentile in percentiles], round(1 / error)
    )
    return [
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]

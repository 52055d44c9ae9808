"""Aggregation by high-cardinality keys, where there are nearly as many keys as rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000

_KEY_BUCKETS = 1024
_ORIGIN_COLUMN = "merge_origin"


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Return one row per key, aggregating the named columns with `agg_funcs` such as `F.max`.

    A plain aggregation holds every key of an input split, and then of a shuffle partition, in one
    task. This function counts the rows eagerly and repartitions by key, scaling the partition count
    to the row count. If a hot key exceeds `ROWS_PER_TASK`, rows are first pre-aggregated per input
    partition, so each function must also be correct when applied to its own partial results.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    histogram_df = df.groupBy(F.pmod(F.xxhash64(*keys), _KEY_BUCKETS)).count()
    bucket_sizes = [count for _, count in histogram_df.collect()]
    total_rows = sum(bucket_sizes)
    if total_rows > ROWS_PER_TASK:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(math.ceil(total_rows / ROWS_PER_TASK), parallelism)
        if max(bucket_sizes) - total_rows / _KEY_BUCKETS > ROWS_PER_TASK:
            salted_df = df.withColumn(_ORIGIN_COLUMN, F.spark_partition_id())
            df = (
                salted_df.repartition(num_partitions, *keys, _ORIGIN_COLUMN)
                .groupBy(*keys, _ORIGIN_COLUMN)
                .agg(*agg_exprs)
            )
        df = df.repartition(num_partitions, *keys)
    return df.groupBy(*keys).agg(*agg_exprs)

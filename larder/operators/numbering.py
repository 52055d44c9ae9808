"""Row id generation and selection of the rows with the lowest ids."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

# `monotonically_increasing_id` starts partition p at p * 2^33.
IDS_PER_PARTITION = 1 << 33


def with_generated_ids(df: DataFrame, above: int | None = None) -> DataFrame:
    """Prepend a unique, non-consecutive `id`, greater than `above` if given, without a shuffle.

    Materialize the result before shuffling it unless `df` is read directly from files: a retried
    task must assign ids to the same rows in the same order.
    """
    offset = (
        0 if above is None else (above // IDS_PER_PARTITION + 1) * IDS_PER_PARTITION
    )
    return df.select((F.monotonically_increasing_id() + offset).alias("id"), "*")


def with_consecutive_ids(df: DataFrame, *order: str, name: str = "id") -> DataFrame:
    """Add a zero-based row number by the `order` columns, which must uniquely identify a row.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the
    preceding partitions. Only these counts are collected, one per shuffle partition.
    The partitions are materialized between the two steps because their boundaries are sampled and
    would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "range_no": F.spark_partition_id(),
        "row_in_range": F.monotonically_increasing_id() % IDS_PER_PARTITION,
    }
    numbered_df = materialize(sorted_df.withColumns(position_cols))
    partition_sizes = dict(numbered_df.groupBy("range_no").count().collect())
    row_number = partition_offset(F.col("range_no"), partition_sizes) + F.col(
        "row_in_range"
    )
    return numbered_df.select(*df.columns, row_number.alias(name))


def partition_offset(partition_id: Column, sizes: dict[int, int]) -> Column:
    """Return the total size of all partitions before `partition_id`."""
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]


def first_by_id(df: DataFrame, count: int) -> DataFrame:
    """Return the `count` rows with the lowest ids, sorted by id. Ids must be unique.

    Finds the cutoff by scanning only `id`, so that predicate pushdown can skip the data beyond it.
    """
    max_id = df.select("id").orderBy("id").limit(count).agg(F.max("id")).first()[0]
    return df.filter(F.col("id") <= max_id).orderBy("id").limit(count)

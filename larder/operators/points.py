"""Feature vectors cached on the executors for iterative model fitting."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from larder.functions import blocks
from larder.sources.scratch import cached

Batches = Iterator[pa.RecordBatch]

# Above this many tasks, partial results are reduced in a shuffle before the driver collects them.
_MAX_DIRECT_SUMS = 64

_PACKED_SCHEMA = (
    StructType()
    .add("size", LongType())
    .add("keys", BinaryType())
    .add("block", BinaryType())
)
_SUMS_SCHEMA = StructType().add("slot", LongType()).add("total", DoubleType())
_DRAWS_SCHEMA = StructType().add("request", LongType()).add("wait", DoubleType())
_DRAWS_SCHEMA = _DRAWS_SCHEMA.add("features", ArrayType(DoubleType()))


class Points:
    """Vectors cached for repeated scans; see `cached_points`."""

    def __init__(self, packed_df: DataFrame, dimensions: int):
        sizes_df = packed_df.select("size", F.spark_partition_id().alias("partition"))
        count, last_partition = (
            sizes_df.agg(F.sum("size"), F.max("partition")).fillna(0).first()
        )
        self.count = count
        self.dimensions = dimensions
        self.tasks = last_partition + 1
        self._packed = packed_df

    def add_up(
        self, func: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum `func(block)`, an array of the given shape, over all blocks in one pass."""
        size = math.prod(shape)

        def sum_partition(batches: Batches) -> Batches:
            total = sum(
                (func(block) for _, block in blocks.unpack_blocks(batches)),
                np.zeros(shape),
            )
            yield pa.record_batch({"slot": np.arange(size), "total": total.ravel()})

        sums_df = self._packed.mapInArrow(sum_partition, _SUMS_SCHEMA)
        if self.tasks > _MAX_DIRECT_SUMS:
            sums_df = sums_df.groupBy("slot").agg(F.sum("total").alias("total"))
        table = sums_df.toArrow()
        return np.bincount(
            table["slot"].to_numpy(), table["total"].to_numpy(), size
        ).reshape(shape)

    def draw(
        self, count: int, requests: Sequence[tuple[np.ndarray, int]]
    ) -> list[np.ndarray]:
        """Sample up to `count` points for each `(vectors, seed)` request, weighted by distance.

        A point's weight is its squared distance to the nearest of the vectors, so those are never
        resampled. Each point gets an exponential `wait` with its weight as the rate, and the
        smallest are selected. This takes one pass for all requests and needs no total weight.
        """
        dimensions = self.dimensions

        def sample_partition(batches: Batches) -> Batches:
            reservoirs = [np.empty((0, 1 + dimensions))] * len(requests)
            for keys, block in blocks.unpack_blocks(batches):
                for i, request in enumerate(requests):
                    block_sample = blocks.sample_by_distance(
                        keys, block, *request, count
                    )
                    rows = np.vstack([reservoirs[i], block_sample])
                    reservoirs[i] = rows[np.argsort(rows[:, 0])[:count]]
            for i, rows in enumerate(reservoirs):
                if len(rows):
                    columns = {"wait": rows[:, 0], "features": list(rows[:, 1:])}
                    yield pa.record_batch({"request": [i] * len(rows), **columns})

        candidates_df = self._packed.mapInArrow(sample_partition, _DRAWS_SCHEMA)
        if self.tasks > _MAX_DIRECT_SUMS:
            rank = F.row_number().over(Window.partitionBy("request").orderBy("wait"))
            candidates_df = candidates_df.withColumn("place", rank).filter(
                F.col("place") <= count
            )
        samples = [[] for _ in requests]
        for row in sorted(candidates_df.collect()):
            samples[row.request].append(row.features)
        return [np.array(sample[:count]).reshape(-1, dimensions) for sample in samples]


@contextmanager
def cached_points(
    rows: DataFrame, dimensions: int, key: str = "id"
) -> Iterator[Points]:
    """Cache the finite vectors in `features` on the executors until the context exits.

    Each Arrow batch is cached as one row of raw bytes to avoid per-row conversion on every pass.
    The cache spills to disk and keeps its lineage, so only lost partitions need recomputing.
    `key` names a unique id column; random sampling depends on it, never on partitioning.
    """

    def pack_batches(batches: Batches) -> Batches:
        return (
            blocks.pack_block(batch["key"], batch["features"], dimensions)
            for batch in batches
        )

    vectors_df = rows.select(
        F.xxhash64(key).alias("key"), F.col("features").cast("array<double>")
    )
    with cached(vectors_df.mapInArrow(pack_batches, _PACKED_SCHEMA)) as packed_df:
        yield Points(packed_df, dimensions)

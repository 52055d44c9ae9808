"""Distances between a vector column and a fixed set of centres."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import blocks

# Up to this many coordinates, distances are inlined as SQL and use whole-stage codegen. Beyond it
# the generated method is too large for the JIT compiler, and Arrow batches are many times faster.
MAX_INLINE_COORDINATES = 48

_NEAREST_CENTRE_TYPE = "struct<distance: double, number: int>"


def squared_distance(left: str, right: str, dimensions: int) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    if dimensions <= MAX_INLINE_COORDINATES:
        return F.expr(
            _squared_distance_sql(
                left, (f"{right}[{axis}]" for axis in range(dimensions))
            )
        )
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(
    vector: str,
    numbers: Sequence[int],
    centres: np.ndarray,
    offsets: np.ndarray | None = None,
    barred: str | None = None,
) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its ID (`number`).

    `numbers` must list the cluster IDs in ascending order; ties go to the lowest. `offsets` adds a
    constant per centre to the distances, and `barred` names a column with a cluster ID to exclude
    for each row. Both fields are null if the vector is null or no candidate centre remains.
    """
    if not numbers:
        return F.lit(None).cast(_NEAREST_CENTRE_TYPE)
    offsets = np.zeros(len(numbers)) if offsets is None else offsets
    search_fn = (
        _nearest_inline
        if centres.size <= MAX_INLINE_COORDINATES
        else _nearest_in_batches
    )
    return search_fn(vector, numbers, centres, offsets, barred or "int(NULL)")


def nearest_centre_per_model(vector: str, models: Sequence[np.ndarray]) -> Column:
    """Return an array of the nearest centre's index in each model. The vector must be finite."""
    if not models:
        return F.array().cast("array<bigint>")

    @F.arrow_udf("array<bigint>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        block = blocks.from_arrow(vectors, models[0].shape[1])
        indices = np.column_stack(
            [blocks.nearest(block, centres)[0] for centres in models]
        )
        list_offsets = np.arange(0, indices.size + 1, len(models))
        return pa.ListArray.from_arrays(list_offsets, indices.ravel())

    return find_nearest(vector)


def _nearest_inline(
    vector: str,
    numbers: Sequence[int],
    centres: np.ndarray,
    offsets: np.ndarray,
    barred: str,
) -> Column:
    distance_exprs = (
        f"{_squared_distance_sql(vector, map(_double_literal_sql, centre))}"
        f" + if({barred} = {cluster_id}, NULL, {_double_literal_sql(offset)})"
        for cluster_id, centre, offset in zip(numbers, centres, offsets)
    )
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    min_dist = F.array_min(distances)
    cluster_id = F.get(
        F.lit(list(numbers)), F.array_position(distances, min_dist).cast("int") - 1
    )
    return F.struct(min_dist.alias("distance"), cluster_id.alias("number"))


def _nearest_in_batches(
    vector: str,
    numbers: Sequence[int],
    centres: np.ndarray,
    offsets: np.ndarray,
    barred: str,
) -> Column:
    dimensions = centres.shape[1]
    cluster_ids = pa.array(numbers, pa.int32())

    @F.arrow_udf(_NEAREST_CENTRE_TYPE)
    def find_nearest(vectors: pa.Array, excluded_ids: pa.Array) -> pa.Array:
        excluded_indices = (
            pc.index_in(excluded_ids, cluster_ids).fill_null(-1).to_numpy()
        )
        block = blocks.from_arrow(vectors.fill_null([0.0] * dimensions), dimensions)
        indices, distances = blocks.nearest(block, centres, offsets, excluded_indices)
        null_mask = pc.or_(vectors.is_null(), pa.array(indices == excluded_indices))
        return pa.StructArray.from_arrays(
            [distances, cluster_ids.take(indices)],
            ["distance", "number"],
            mask=null_mask,
        )

    return find_nearest(vector, F.expr(barred))


def _squared_distance_sql(vector: str, coordinates: Iterable[str]) -> str:
    diffs = [f"({vector}[{axis}] - {value})" for axis, value in enumerate(coordinates)]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _double_literal_sql(value: float) -> str:
    """Format `value` as a SQL double without loss of precision."""
    return f"double('{float(value)!r}')"

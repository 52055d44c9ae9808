"""Predicates for detecting missing and invalid values. They never evaluate to null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from larder.functions.names import quoted


def can_be_nan(field: StructField) -> bool:
    """Check whether the field is floating-point. The string 'NaN' does not count as NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. Spark sorts NaN above infinity."""
    return _all_of(
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, names)
    )


def is_complete(schema: StructType) -> Column:
    """Check that no column is null or NaN.

    Keeps the same rows as `DataFrame.dropna`, but its null checks are pushed down to the source.
    """
    not_null = [f"{quoted(field.name)} IS NOT NULL" for field in schema]
    not_nan = [
        f"NOT isnan({quoted(field.name)})" for field in schema if can_be_nan(field)
    ]
    return _all_of(not_null + not_nan)


def is_vector(name: str, dimensions: int) -> Column:
    """Check that the column is an array of exactly `dimensions` finite numbers.

    Avoids `forall`, which would disable whole-stage codegen.
    """
    array = quoted(name)
    # `array_contains` returns null, not false, if there is no match and the array contains a null.
    return _all_of(
        [
            f"{array} IS NOT NULL",
            f"size({array}) = {dimensions}",
            f"array_contains({array}, float('-inf')) IS FALSE",
            f"(array_max({array}) < float('inf')) IS TRUE",
        ]
    )


def invalid_vector_reason(name: str, dimensions: int) -> Column:
    """Return the reason an array fails vector validation, or null if it is valid."""
    array = F.col(quoted(name))
    return (
        F.when(array.isNull(), "null_array")
        .when(F.size(array) != dimensions, "wrong_length")
        .when(F.size(F.array_compact(array)) < dimensions, "null_element")
        .when(~is_vector(name, dimensions), "not_finite")
    )


def _all_of(conditions: Iterable[str]) -> Column:
    return F.expr(" AND ".join(conditions) or "true")

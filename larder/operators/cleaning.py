"""Filters that select valid rows for modelling, and data quality reports on the rest."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from larder.functions.names import quoted
from larder.functions.validity import (
    can_be_nan,
    is_complete,
    is_finite,
    is_vector,
    invalid_vector_reason,
)
from larder.sources.inputs import create_local_df


def require_numeric(rows: DataFrame, features: Sequence[str]) -> None:
    """Raise ValueError unless every feature is a numeric column of `rows`."""
    types = {field.name: field.dataType for field in rows.schema}
    for feature in features:
        if feature not in types:
            raise ValueError(f"feature column {feature!r} is absent")
        if not isinstance(types[feature], NumericType):
            actual_type = types[feature].simpleString()
            raise ValueError(
                f"feature column {feature!r} is {actual_type}, not numeric"
            )


def with_finite(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all finite, regardless of other columns."""
    require_numeric(rows, features)
    return rows.filter(is_finite(*features))


def complete_rows(rows: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Return the rows with no null or NaN in any column and no infinite feature."""
    return with_finite(rows, features).filter(is_complete(rows.schema))


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build an unscaled vector for each row with finite features, and flag complete rows."""
    vector = F.array(*(F.col(quoted(feature)).cast("double") for feature in features))
    return with_finite(rows, features).select(
        "id", vector.alias("raw_features"), is_complete(rows.schema).alias("complete")
    )


def filter_valid_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """Return the rows whose `features` are exactly `dimensions` finite numbers."""
    return rows.filter(is_vector("features", dimensions))


def find_invalid_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """Return the rows rejected by `filter_valid_vectors`, with the reason and array length."""
    return rows.filter(~is_vector("features", dimensions)).withColumns(
        {
            "reason": invalid_vector_reason("features", dimensions),
            "element_count": F.array_size("features"),
        }
    )


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Count each column's nulls, NaNs and the rows where it is the only missing value.

    Rows are counted by missingness pattern in a single pass, and only the patterns are exploded.
    """
    present, null, nan = range(3)
    states = [
        F.when(F.isnull(quoted(field.name)), null)
        .when(F.isnan(quoted(field.name)) if can_be_nan(field) else F.lit(False), nan)
        .otherwise(present)
        for field in rows.schema
    ]
    patterns = rows.groupBy(F.array(*states).alias("pattern")).count()
    # Add a zero-count pattern so that empty input still produces a row of zeros per column.
    placeholder = create_local_df(
        rows.sparkSession, [([present] * len(states), 0)], patterns.schema.toDDL()
    )
    exploded = patterns.union(placeholder).select(
        F.explode(F.map_from_arrays(F.lit(rows.columns), "pattern")).alias(
            "column_name", "state"
        ),
        F.size(F.array_remove("pattern", present)).alias("gaps"),
        "count",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, exploded["count"]).otherwise(0))

    return exploded.groupBy("column_name").agg(
        count_rows_where(exploded.state == null).alias("null_count"),
        count_rows_where(exploded.state == nan).alias("nan_count"),
        count_rows_where((exploded.state != present) & (exploded.gaps == 1)).alias(
            "sole_cause"
        ),
        F.sum("count").alias("row_count"),
        count_rows_where(exploded.gaps == 0).alias("complete_count"),
    )


def find_out_of_range_values(
    rows: DataFrame, id_columns: Sequence[str], upper_bounds: Mapping[str, float]
) -> DataFrame:
    """Return one row per value below 0 or above its column's bound, ignoring missing values."""
    amounts = rows.unpivot(
        list(id_columns), list(map(quoted, upper_bounds)), "nutrient", "amount"
    )
    bounds_map = F.map_from_arrays(
        F.lit(list(upper_bounds)), F.lit(list(upper_bounds.values()))
    )
    amount = F.col("amount")
    reason = F.when(amount < 0, "negative").when(
        amount > bounds_map[F.col("nutrient")], "too_high"
    )
    candidates = amounts.filter(
        ~amount.between(0, min(upper_bounds.values())) & ~F.isnan(amount)
    )
    return candidates.withColumn("reason", reason).filter("reason IS NOT NULL")

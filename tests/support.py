"""Helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.schemas import TABLE_SCHEMAS


def sample_data_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using an input table's schema. Missing columns are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame that raises on its last id, to simulate a task failure mid-write."""
    ids_df = spark.range(1000, numPartitions=8)
    return ids_df.selectExpr("if(id < 999, id, raise_error('made-up failure')) AS id")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in filter(query.__contains__, TABLE_SCHEMAS):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Avoid a view: Parquet statistics omit NaN, which breaks DuckDB's predicate pushdown.
            conn.execute(f"CREATE TABLE {name} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples with timezone-aware timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a float tolerance of 1e-9."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(to_tuples(df), to_tuples(expected))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _order(row: tuple) -> tuple:
    row = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, _format_rounded(row)


def _format_rounded(value) -> str:
    if isinstance(value, list):
        return str([_format_rounded(item) for item in value])
    return f"{round(value, 9) + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

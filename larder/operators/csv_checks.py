"""Pre-load validation of CSV exports, reporting how seeding would parse them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.functions.text import (
    TYPE_INFERENCE_ORDER,
    narrowest_type,
    try_parse,
    blank_quoted_fields,
)
from larder.schemas import PRODUCT_TYPES
from larder.sources.exports import DIALECT, filter_archived_records, text_schema


def infer_column_types(
    raw_df: DataFrame, allowed_types: Sequence[str] = TYPE_INFERENCE_ORDER
) -> DataFrame:
    """Count each string column's populated values and infer the narrowest type that fits them all.

    Types not in `allowed_types` fall back to string. Spark's own schema inference reports no
    counts, parses text such as '2d' as a number, and applies the first file's header to all files.
    """
    records = raw_df.select(F.array(*map(quoted, raw_df.columns)).alias("texts"))
    # An all-null record changes no counts and ensures that empty input still has a row per column.
    null_record = F.array_repeat(F.lit(None).cast("string"), len(raw_df.columns))
    records = records.union(raw_df.sparkSession.range(1).select(null_record))
    stats = (
        records.select(F.posexplode("texts").alias("index", "text"))
        .select("index", narrowest_type(F.col("text")).alias("rank"))
        .groupBy("index")
        .agg(
            F.count("rank").alias("filled"),
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
        )
    )
    # Type widening only applies to numeric types; other types must match for every value.
    has_common_type = (stats.high <= TYPE_INFERENCE_ORDER.index("double")) | (
        stats.low == stats.high
    )
    widest_type = F.get(F.lit(list(TYPE_INFERENCE_ORDER)), "high")
    return stats.select(
        (F.col("index") + 1).alias("position"),
        F.get(F.lit(raw_df.columns), "index").alias("column_name"),
        "filled",
        F.when(has_common_type & widest_type.isin(*allowed_types), widest_type)
        .otherwise("string")
        .alias("data_type"),
    )


def check_headers(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each `header` array with `expected`, adding an `accepted` flag and any differences.

    Names must match exactly. `missing_columns` and `moved_columns` follow the expected order, and
    `extra_columns` follows the header's order.
    """
    header = F.col("header")
    expected_names = F.lit(list(expected))

    def is_moved(name: Column, expected_index: Column) -> Column:
        return F.array_contains(
            F.filter(header, lambda _, i: i != expected_index), name
        )

    return headers.withColumns(
        {
            "accepted": header == expected_names,
            "missing_columns": F.filter(
                expected_names, lambda name: ~F.array_contains(header, name)
            ),
            "moved_columns": F.filter(expected_names, is_moved),
            "extra_columns": F.filter(
                header, lambda name: ~F.array_contains(expected_names, name)
            ),
        }
    )


def require_header(headers: DataFrame, expected: Sequence[str]) -> None:
    """Raise ValueError if any of `headers` doesn't match `expected`."""
    if (
        mismatch := check_headers(headers, expected)
        .filter("NOT accepted")
        .orderBy("path")
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} has a foreign header: it lacks {mismatch.missing_columns}, moves "
            f"{mismatch.moved_columns} and adds {mismatch.extra_columns}"
        )


def check_records(
    lines: DataFrame, types: Mapping[str, str] = PRODUCT_TYPES
) -> DataFrame:
    """Parse archived export records into typed fields, with a `reason` for each invalid record.

    When the reason is 'bad_number', `bad_column` names the first field that failed to parse.
    """
    masked_line = F.col("outline")
    text = F.col("text")
    value = F.col("value")
    field_count = (
        F.octet_length(masked_line)
        - F.octet_length(F.replace(masked_line, F.lit(",")))
        + 1
    )
    malformed_reason = (
        F.when(
            masked_line.startswith('"') | masked_line.contains(',"'), "broken_quoting"
        )
        .when(field_count < len(types), "too_few_fields")
        .when(field_count > len(types), "too_many_fields")
    )
    parsed_values = [
        try_parse(text[name], data_type).alias(name)
        for name, data_type in types.items()
    ]
    parse_failures = [
        F.when(F.isnotnull(text[name]) & F.isnull(value[name]), name)
        for name, data_type in types.items()
        if data_type != "string"
    ]
    return (
        filter_archived_records(lines)
        .withColumn("outline", blank_quoted_fields(F.col("line_text")))
        .withColumn("text", F.from_csv("line_text", text_schema(types), DIALECT))
        .withColumns({"misshapen": malformed_reason, "value": F.struct(*parsed_values)})
        .withColumn(
            "unreadable", F.coalesce(*parse_failures, F.lit(None).cast("string"))
        )
        .selectExpr(
            *lines.columns,
            "coalesce(misshapen, if(unreadable IS NULL, NULL, 'bad_number')) AS reason",
            "if(misshapen IS NULL, unreadable, NULL) AS bad_column",
            "value.*",
        )
    )

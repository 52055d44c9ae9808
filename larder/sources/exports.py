"""Product exports: CSV files with a header, uncompressed or gzipped.

Fields are comma-separated and optionally double-quoted. Inside quotes, a backslash escapes a
quote or a backslash. Exports are also archived as a table of lines (`file_name`, `line_no`,
`line_text`), which `unpack_archive` converts back to files.
"""

from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.functions.text import try_parse
from larder.operators.joins import Lookup
from larder.schemas import PRODUCT_COLUMNS, PRODUCT_TYPES
from larder.sources.inputs import stream_reader

DIALECT = {
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "mode": "PERMISSIVE",
    # Long text with missing quotes splits at every comma, and exceeding this limit fails the job.
    "maxColumns": "1000000",
}

_CSV_READ_OPTIONS = {**DIALECT, "header": "true", "recursiveFileLookup": "true"}

# Make the CSV writer emit a single column verbatim: every special character is set to a carriage
# return, which never appears in an archived line.
_RAW_LINE_OPTIONS = {
    **dict.fromkeys(["sep", "quote", "escape", "comment"], "\r"),
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LINES_PER_PIECE = 200_000
_MAX_HEADERS = 1_000

# Matches a comma and captures the quoted or unquoted field after it.
_HEADER_FIELD_PATTERN = r',("(?:[^"\\]++|\\.)*+"(?![^,])|[^,]*+)'

# An export's file name is hex-encoded and split across as many partition levels as needed.
_DIGITS_PER_FOLDER = 200
_NAME_PARTITION_PATTERN = "/export[0-9]+=x([0-9A-F]*)"


def text_schema(types: Mapping[str, str] = PRODUCT_TYPES) -> str:
    """Return a DDL schema that reads every field as a string, for `typed_fields` to cast."""
    return ", ".join(f"{quoted(name)} string" for name in types)


def typed_fields(types: Mapping[str, str] = PRODUCT_TYPES) -> list[Column]:
    """Return the string columns cast to their target types. Unparseable numbers become null."""
    return [
        try_parse(F.col(quoted(name)), data_type).alias(name)
        for name, data_type in types.items()
    ]


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path`, `file_name` and `header` (column name array) of each file under `path`."""

    def take_first_line_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_path = pa.array([""])
        for batch in batches:
            paths = batch["path"].cast(pa.string())
            yield batch.filter(
                pc.not_equal(paths, pa.concat_arrays([previous_path, paths[:-1]]))
            )
            previous_path = paths[-1:]

    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "value"), F.lit(_HEADER_FIELD_PATTERN)
    )
    column_names = F.transform(
        fields, lambda field: F.regexp_replace(field, r'^"(.*)"$', "$1")
    )
    headers_df = lines_df.mapInArrow(
        take_first_line_per_file, "path string, value string"
    )
    return headers_df.select(
        "path", _file_name(headers_df.path), column_names.alias("header")
    )


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under `path` as strings, using the union of all header columns.

    Fields are mapped by their own file's header. Columns missing from a file are null.
    """
    headers_df = read_headers(spark, path)
    distinct_headers = sorted(
        row.header
        for row in headers_df.select("header").distinct().take(_MAX_HEADERS + 1)
    )
    column_names = list(
        dict.fromkeys(chain(*sorted(distinct_headers, key=len, reverse=True)))
    )
    if not 0 < len(distinct_headers) <= _MAX_HEADERS:
        raise ValueError(
            f"the files under {path} must have 1 to {_MAX_HEADERS} different headers"
        )
    if any(
        len({name.lower() for name in header}) < len(header)
        for header in (column_names, *distinct_headers)
    ):
        raise ValueError(
            f"the headers under {path} repeat a name, or spell it in two cases"
        )

    positional_columns = [f"field_{i}" for i in range(max(map(len, distinct_headers)))]
    df = (
        spark.read.options(**_CSV_READ_OPTIONS)
        .schema(text_schema(dict.fromkeys(positional_columns)))
        .csv(path)
    )
    if len(distinct_headers) == 1:
        return df.toDF(*column_names)
    field_indices = F.transform(
        F.lit(column_names), lambda name: F.array_position("header", name) - 1
    )
    lookup = Lookup(
        headers_df.select("path", field_indices.cast("array<int>").alias("found_at")),
        "path",
    )
    df = df.select(
        F.col("_metadata.file_path").alias("path"),
        F.array(positional_columns).alias("fields"),
    )
    mapped_columns = [
        F.get("fields", F.col("found_at")[i]).alias(name)
        for i, name in enumerate(column_names)
    ]
    return lookup.attach_to(df, spread_by="fields").select(mapped_columns)


def read_products(
    spark: SparkSession, path: str, types: Mapping[str, str] = PRODUCT_TYPES
) -> DataFrame:
    """Read the CSV records under `path` into typed columns.

    Fields are mapped by position. Missing and empty fields become null; extra fields are dropped.
    """
    raw_df = (
        spark.read.options(**_CSV_READ_OPTIONS).schema(text_schema(types)).csv(path)
    )
    return raw_df.select(typed_fields(types))


def read_named_products(
    spark: SparkSession, path: str, types: Mapping[str, str] = PRODUCT_TYPES
) -> DataFrame:
    """Read records like `read_products`, adding each record's source `file_name`."""
    return _cast_with_file_name(
        spark.read.options(**_CSV_READ_OPTIONS).schema(text_schema(types)).csv(path),
        types,
    )


def stream_products(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from incoming files, parsed as in `read_named_products`."""
    return _cast_with_file_name(
        stream_reader(spark, text_schema()).options(**_CSV_READ_OPTIONS).csv(path)
    )


def filter_archived_records(lines_df: DataFrame) -> DataFrame:
    """Filter out header and blank lines from the archive."""
    return lines_df.filter("line_no > 1 AND trim(line_text) <> ''")


def unpack_archive(lines_df: DataFrame, path: str, keep_names: bool = False) -> None:
    """Write the archived records to the new directory `path` as CSV files with headers.

    By default, all exports must share a header, and each task writes the records it reads without
    a shuffle. With `keep_names`, each export keeps its own header and is written to a subdirectory
    that encodes its file name. Large exports are split into chunks written by separate tasks.
    """
    headers_df = lines_df.filter("line_no = 1")
    records_df = filter_archived_records(lines_df)
    # Spark skips tab-only lines as blank, so append an empty field to preserve the record.
    line_text = F.regexp_replace("line_text", r"\A[\x00-\x20]++\z", "$0,")
    if not keep_names:
        header = headers_df.select("line_text").first()
        column = line_text.alias(header[0] if header else ",".join(PRODUCT_COLUMNS))
        records_df.select(column).write.options(**_RAW_LINE_OPTIONS).csv(
            path, header=True
        )
        return

    chunk_id = F.floor(F.col("line_no") / _LINES_PER_PIECE).alias("piece")
    headers_df = headers_df.join(
        lines_df.select("file_name", chunk_id).distinct(), "file_name"
    )
    chunks_df = (
        records_df.select("*", chunk_id)
        .unionByName(headers_df)
        .repartition("file_name", "piece")
    )
    output_df = chunks_df.select(
        "line_no",
        line_text.alias("line"),
        *_file_name_partition_columns(lines_df),
        "piece",
    )
    partition_columns = output_df.columns[2:]
    sorted_df = output_df.sortWithinPartitions(*partition_columns, "line_no").drop(
        "line_no"
    )
    sorted_df.write.partitionBy(partition_columns).options(**_RAW_LINE_OPTIONS).csv(
        path
    )


def _cast_with_file_name(
    raw_df: DataFrame, types: Mapping[str, str] = PRODUCT_TYPES
) -> DataFrame:
    return raw_df.select(_file_name(F.col("_metadata.file_path")), *typed_fields(types))


def _file_name(path: Column) -> Column:
    """Decode the original export name from `path`, falling back to the file's base name."""
    hex_parts = F.regexp_extract_all(path, F.lit(_NAME_PARTITION_PATTERN))
    export_name = F.unhex(F.array_join(hex_parts, "")).cast("string")
    base_name = F.url_decode(
        F.regexp_replace(F.substring_index(path, "/", -1), r"\+", "%2B")
    )
    return (
        F.when(F.size(hex_parts) > 0, export_name)
        .otherwise(base_name)
        .alias("file_name")
    )


def _file_name_partition_columns(lines_df: DataFrame) -> list[Column]:
    hex_name = F.hex("file_name")
    max_hex_length = lines_df.agg(F.max(F.length(hex_name))).first()[0] or 0
    return [
        F.concat(
            F.lit("x"), F.substring(hex_name, offset + 1, _DIGITS_PER_FOLDER)
        ).alias(f"export{offset}")
        for offset in range(0, max_hex_length + 1, _DIGITS_PER_FOLDER)
    ]

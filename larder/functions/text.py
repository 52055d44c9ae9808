"""Column expressions for parsing numbers, lists and CSV structure from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts padding, suffixes such as '2d' and hexadecimal digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "timestamp": r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z",
    "boolean": r"\A(?:true|false)\z",
}

# An entire double-quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'(?s)"(?<![^,]")(?:[^"\\]++|\\.)*+"(?![^,])'

TYPE_INFERENCE_ORDER = ("int", "bigint", "double", "timestamp", "boolean", "string")


def try_parse(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, one of `TYPE_INFERENCE_ORDER`, returning null on failure."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Return the index of the first matching type in `TYPE_INFERENCE_ORDER`; null if `text` is."""
    type_index = TYPE_INFERENCE_ORDER.index
    non_numeric_index = (
        F.when(F.isnotnull(try_parse(text, "timestamp")), type_index("timestamp"))
        .when(F.isnotnull(try_parse(text, "boolean")), type_index("boolean"))
        .otherwise(type_index("string"))
    )
    return (
        F.when(~text.rlike(_DECIMAL_PATTERN), non_numeric_index)
        .when(~text.rlike(_INTEGER_PATTERN), type_index("double"))
        .when(F.isnotnull(text.try_cast("int")), type_index("int"))
        .when(F.isnotnull(text.try_cast("bigint")), type_index("bigint"))
        .when(F.isnotnull(text), type_index("double"))
    )


def blank_quoted_fields(line: Column) -> Column:
    """Replace each well-formed quoted field in a CSV line with an empty string.

    Every remaining comma is a field delimiter, and any field that still starts with a quote is
    malformed.
    """
    return F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")


def parse_comma_separated(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase, non-empty entries."""
    entries = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), " *, *")
    return F.array_remove(F.array_distinct(entries), "")

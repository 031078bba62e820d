"""JSON serialization and strict parsing.

Values are parsed as variants because ``from_json`` silently coerces numbers in string fields,
and validation needs the original JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    str_to_map,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfwright.functions.columns import let
from shelfwright.functions.numbers import is_whole_number_text

# Maps the prefix of a variant's Spark type name to its JSON type name.
JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def to_json_with_nulls(record: Column | str) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser ignores content after the first value. To detect it, the text is parsed as the
    first of two array elements and accepted only if the second is a sentinel (the text's hash).

    For duplicate object keys, the last value wins. Spark only exposes this as a session config,
    so this function enables it on the active session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped_json),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            value_at(parsed, "$[0]"),
        ),
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants; null for any other input."""
    return parse_json_strict(text).try_cast("map<string,variant>")


def value_at(document: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or null."""
    type_names = str_to_map(
        lit(",".join(f"{prefix}:{name}" for prefix, name in JSON_TYPES.items()))
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def is_string(value: Column) -> Column:
    """True if the variant is a string, including a numeric string."""
    return schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    """True if the variant is a boolean."""
    return schema_of_variant(value) == "BOOLEAN"


def is_number(value: Column) -> Column:
    """True if the variant has any numeric type."""
    return json_type(value) == "number"


def is_whole_number(value: Column) -> Column:
    """True if the variant is a number with no fractional part, including ``8.0``."""
    is_integer = schema_of_variant(value) == "BIGINT"
    return is_integer | (
        is_number(value) & is_whole_number_text(value.try_cast("string"))
    )


def string_at(document: Column, path: str) -> Column:
    """Return the decoded string at a JSON path, or null if the value is not a string."""
    value = value_at(document, path)
    return when(is_string(value), value.try_cast("string"))


def integer_at(document: Column, path: str) -> Column:
    """Return the whole number (including ``8.0``) at a JSON path, or null for any other value."""
    value = value_at(document, path)
    return when(is_whole_number(value), value.try_cast("bigint"))

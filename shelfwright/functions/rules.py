"""Data contract validation expressions for typed columns, strings and JSON values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    exists,
    forall,
    from_json,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    schema_of_variant,
    struct,
    when,
)

from shelfwright.functions.columns import any_of
from shelfwright.functions.json_text import (
    is_boolean,
    is_number,
    is_string,
    is_whole_number,
)
from shelfwright.functions.numbers import (
    is_decimal_text,
    is_finite,
    is_flag_text,
    is_whole_number_text,
)
from shelfwright.record import Field, FieldType

# Matches a scheme, a colon and non-whitespace characters. This is not the full URI grammar.
URI_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+:\S++\z"

# In tables cast from strings, this map column stores the raw values that failed to cast, by field.
TYPE_MISMATCHES_COLUMN = "misfits"

MAX_BYTES_PER_CODE_POINT = 4
VIOLATIONS_TYPE = "array<struct<field:string,rule:string>>"

TEXT_TYPE_VALIDATORS = {
    FieldType.NUMBER: is_decimal_text,
    FieldType.WHOLE_NUMBER: is_whole_number_text,
    FieldType.FLAG: is_flag_text,
}


class Check(NamedTuple):
    """A validation rule for one field. ``broken`` is false or null for rows that pass."""

    field: str
    rule: str
    broken: Column


def field_checks(field: Field, is_present: Column, value: Column) -> Iterator[Check]:
    """Yield the checks for a field. ``value`` must be null where the input has the wrong type.

    This ensures that a type mismatch triggers no other violation.
    """
    if field.required:
        yield Check(field.name, "required", ~is_present)
    yield Check(field.name, "type", is_present & value.isNull())
    if field.length:
        yield Check(field.name, "length", _is_length_out_of_range(value, *field.length))
    if field.minimum is not None:
        yield Check(field.name, "minimum", value < field.minimum)
    if field.kind is FieldType.URI_LIST:
        yield Check(
            field.name, "uri", exists(value, lambda uri: ~uri.rlike(URI_PATTERN))
        )


def typed_value_or_null(field: Field, value: Column) -> Column:
    """Null out values that the Spark type allows but the declared field type does not."""
    if field.kind is FieldType.NUMBER:
        return when(is_finite(value), value)
    if field.kind is FieldType.URI_LIST:
        return when(forall(value, lambda element: element.isNotNull()), value)
    return value


def try_cast_variant(field: Field, value: Column) -> Column:
    """Cast a variant, or return null if it is not of the declared type. Numbers become doubles."""
    if field.kind is FieldType.URI_LIST:
        is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
        return when(
            is_string_array,
            typed_value_or_null(field, value.try_cast(field.spark_type)),
        )
    if field.kind is FieldType.TEXT:
        return when(is_string(value), value.try_cast("string"))
    if field.kind is FieldType.FLAG:
        return when(is_boolean(value), value.try_cast("boolean"))
    matches_type = (
        is_whole_number if field.kind is FieldType.WHOLE_NUMBER else is_number
    )
    return when(matches_type(value), value.try_cast("double"))


def try_cast_text(field: Field, text: Column) -> Column:
    """Cast a string to the declared type, returning null if it is invalid or overflows the type.

    Lists may be JSON arrays or delimited by whitespace or pipes.
    """
    if field.kind is FieldType.TEXT:
        return text
    if field.kind is FieldType.URI_LIST:
        items = regexp_extract_all(text, lit(r"[^\s|]+"), 0)
        return coalesce(
            when(text.startswith("["), from_json(text, field.spark_type)), items
        )
    cast_input = (
        text.try_cast("decimal(38)") if field.kind is FieldType.WHOLE_NUMBER else text
    )
    return when(
        TEXT_TYPE_VALIDATORS[field.kind](text), cast_input.try_cast(field.spark_type)
    )


def _is_length_out_of_range(text: Column, min_length: int, max_length: int) -> Column:
    # Counting code points scans the string. The byte length is already known and usually suffices.
    may_be_out_of_range = ~octet_length(text).between(
        min_length * MAX_BYTES_PER_CODE_POINT, max_length
    )
    return may_be_out_of_range & ~length(text).between(min_length, max_length)


def violation(field: Column | str, rule: str) -> Column:
    """Build a ``(field, rule)`` violation struct."""
    return struct(lit(field).alias("field"), lit(rule).alias("rule"))


def violations(checks: Sequence[Check]) -> Column:
    """Return the array of a row's ``(field, rule)`` violations, which is empty for a valid row."""
    entries = array(*(when(c.broken, violation(c.field, c.rule)) for c in checks))
    # Most rows are valid, so only build the array when a check fails.
    row_violations = when(
        any_of(check.broken for check in checks), array_compact(entries)
    )
    return row_violations.otherwise(array()).cast(VIOLATIONS_TYPE)

"""Small helpers for composing expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    map_keys,
    map_values,
    octet_length,
    sha2,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nulls(schema: StructType) -> list[Column]:
    """Return a typed null column for each field in the schema."""
    return [lit(None).cast(field.dataType).alias(field.name) for field in schema]


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: eight bytes per value, plus string and binary lengths."""
    return sum(
        (_estimate_value_bytes(named(field.name), field.dataType) for field in schema),
        lit(8),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    def sum_element_bytes(elements: Column, element_type: DataType) -> Column:
        return aggregate(
            elements,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )

    match data_type:
        case StringType() | BinaryType():
            sizes = [octet_length(value)]
        case StructType():
            sizes = [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
        case ArrayType():
            sizes = [sum_element_bytes(value, data_type.elementType)]
        case MapType():
            keys = map_keys(value)
            values = map_values(value)
            sizes = [
                sum_element_bytes(keys, data_type.keyType),
                sum_element_bytes(values, data_type.valueType),
            ]
        case _:
            sizes = []
    return sum(map(zeroifnull, sizes), lit(8).cast("long"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once even if downstream steps filter on it.

    Predicate pushdown through a projection re-evaluates the projected expression. Spark does not
    push such a filter past a generator, so this wraps the value in a single-row generator.
    """
    return explode(array(value))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the per-element JVM call that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def digest(*cols: Column | str) -> Column:
    """Return the SHA-256 hash of string columns. Nulls and empty strings hash differently."""
    return sha2(to_json(array(*cols)), 256)

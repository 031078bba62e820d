"""Parse numbers and booleans from strings, and format numbers as strings.

Spark's casts accept formats that are invalid in supplier data (``1.5d``, ``0x1p3``, ``yes``), so
strings are validated against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    length,
    lit,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    sequence,
    substring_index,
    transform,
    when,
)

from shelfwright.functions.columns import let

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Spark formats a double without an exponent when its magnitude is in this half-open range.
PLAIN_NOTATION_RANGE = (1e-3, 1e7)


def matches_pattern(text: Column, pattern: str) -> Column:
    """True if the entire string matches ``pattern``, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_decimal_text(text: Column) -> Column:
    """True for digits with an optional sign, decimal point and exponent."""
    return matches_pattern(text, DECIMAL_PATTERN)


def is_bigint_text(text: Column) -> Column:
    """True for digits with an optional sign that fit in 64 bits."""
    return matches_pattern(text, "[+-]?[0-9]++") & text.try_cast("bigint").isNotNull()


def is_flag_text(text: Column) -> Column:
    """True for ``true`` and ``false`` (case-insensitive)."""
    return matches_pattern(text, "(?i:true|false)")


def is_whole_number_text(text: Column) -> Column:
    """True for a decimal number with no fractional part, such as ``8``, ``8.0`` or ``1.5e1``.

    Inspects the digits directly, since casting a long number to double loses its fractional part.
    """
    digits = regexp_replace(text, "[eE].*|[^0-9]", "")
    significant_length = length(rtrim(digits, lit("0")))
    integer_length = length(regexp_extract(text, r"\A[ +-]*([0-9]*)", 1))
    exponent = regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("double")
    is_integral = significant_length <= integer_length + coalesce(exponent, lit(0.0))
    return is_bigint_text(text) | (
        is_decimal_text(text) & ((significant_length == 0) | is_integral)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number or ``Infinity`` as a double, returning null for any other string."""
    return when(
        matches_pattern(text, f"{DECIMAL_PATTERN}|[+-]?Infinity"),
        text.try_cast("double"),
    )


def is_finite(number: Column) -> Column:
    """False for NaN, which Spark orders above every number, and for both infinities."""
    return F.abs(number) < math.inf


def plain_decimal(number: Column) -> Column:
    """Format a number as the shortest round-trip string with no exponent; null if non-finite."""
    magnitude = F.abs(number)
    low, high = PLAIN_NOTATION_RANGE
    sign = when(number < 0, "-").otherwise("")
    return when(
        (magnitude == 0) | ((magnitude >= low) & (magnitude < high)),
        number.cast("string"),
    ).when(
        is_finite(number),
        concat(sign, let(_to_shortest_scientific(magnitude), _to_plain_notation)),
    )


def _to_shortest_scientific(magnitude: Column) -> Column:
    """Return the shortest scientific notation that round-trips, up to 17 significant digits."""
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    return get(
        F.filter(
            candidates, lambda candidate: candidate.try_cast("double") == magnitude
        ),
        0,
    )


def _to_plain_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, "0"), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, lit(0)))
    )

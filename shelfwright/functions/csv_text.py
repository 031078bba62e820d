"""Parse CSV text into records and fields.

Spark's CSV reader applies one header to all files and does not report each record's field count.
Columns vary between supplier files, so they are parsed with regexes instead. The regexes use
possessive quantifiers to match in linear time and avoid stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    rtrim,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# A quote is only special at the start of a field, so 12" in an unquoted field is literal text.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+{UNQUOTED_PATTERN}"
# A record cannot start at a byte order mark, on an empty line or at the end of the input.
RECORD_PATTERN = (
    rf"(?!\A{BYTE_ORDER_MARK}|\r?\n|\r?\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
)


def split_records(content: Column) -> Column:
    """Split CSV text into records, dropping line terminators but keeping quoted line breaks."""
    return regexp_extract_all(content, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into field values. Empty fields become null, whether quoted or not."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    trimmed = rtrim(field)
    unquoted = replace(
        substr(trimmed, lit(2), length(trimmed) - 2), lit('""'), lit('"')
    )
    is_quoted = field.startswith('"') & trimmed.endswith('"') & (trimmed != '"')
    return when(is_quoted, when(trimmed != '""', unquoted)).when(field != "", field)


def parse_header(content: Column) -> Column:
    """Return the raw column names from the first CSV record, or an empty array if there is none."""
    first_record = regexp_substr(content, lit(RECORD_PATTERN))
    names = transform(split_fields(first_record), lambda name: coalesce(name, lit("")))
    return coalesce(names, array().cast("array<string>"))


def lower_all(names: Column) -> Column:
    """Lowercase every string in an array."""
    return transform(names, lambda name: lower(name))


def ends_inside_quotes(line: Column) -> Column:
    """True if a record's first line ends inside a quoted field, making it a multiline record."""
    complete_field_pattern = rf'(?:{QUOTED_PATTERN}|(?!")){UNQUOTED_PATTERN}'
    return line.rlike(rf'\A(?:{complete_field_pattern},)*+"(?:[^"]++|"")*+\z')


def has_unescaped_quote(line: Column) -> Column:
    """True if a line contains a quote that is not escaped by doubling."""
    return replace(line, lit('""')).contains('"')

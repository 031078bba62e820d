"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

ISO_LENGTH_WITH_FRACTION = len("2025-01-01T00:00:00.000000")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time, unaffected by DST transitions."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def time_bucket_start(instant: Column | str, bucket_size: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-size bucket, aligned to the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_micros(bucket_size)))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_time(instant).cast("date")


def iso_text(instant: Column | str) -> Column:
    """Format as ISO-8601 in UTC with no zone suffix, and six fractional digits unless all zero."""
    text = translate(_to_utc_wall_time(instant).cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, ISO_LENGTH_WITH_FRACTION, "0")
    ).otherwise(text)


def report_key(instant: Column | str) -> Column:
    """Return the report path for a timestamp's UTC date: ``reports/summary_YYYYMMDD.json``."""
    day = replace(utc_date(instant).cast("string"), lit("-"))
    return concat(lit("reports/summary_"), day, lit(".json"))


def _to_utc_wall_time(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)

"""Reassemble records from the lines of CSV files that are too large for one task.

Spark splits text files only at line boundaries, and a task cannot tell whether its first line is
inside a quoted field. Each line is therefore tagged with its effect on the quote state, and
running aggregates over these lightweight flags assign each line to a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfwright.functions.csv_text import has_unescaped_quote, ends_inside_quotes
from shelfwright.operators.ordered import with_running_max, with_running_sum
from shelfwright.operators.skew import lookup_join
from shelfwright.workspace import materialize

# Larger records raise an error, since they indicate two stray quotes far apart.
MAX_RECORD_BYTES = 64 * 1024 * 1024


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Group lines (``file_id``, ``place``, ``content``) into ``record_no`` and ``record``."""
    materialized_lines = materialize(lines)
    record_numbers = materialize(_assign_record_numbers(materialized_lines))
    _check_record_sizes(record_numbers)
    sorted_lines = sort_array(collect_list(struct("place", "content")))["content"]
    record = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
    return materialize(
        materialized_lines.join(record_numbers, ["file_id", "place"])
        .groupBy("file_id", "record_no")
        .agg(record.alias("record"))
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Compute ``record_no`` and ``bytes`` for each line, dropping empty lines between records.

    Whether a line ends inside quotes depends on whether it starts inside them. A line *resets* the
    quote state if the result is the same either way; otherwise it preserves or *toggles* it. The
    state at any line is thus the state at the last reset, inverted once per toggle since. From a
    file's last quote onward, nothing could close a field, so every line ends its record.
    """
    by_file = (["file_id"], ["place"])
    line = col("content")
    lines_with_quotes = lines.where(has_unescaped_quote(line))
    last_quotes = lines_with_quotes.groupBy("file_id").agg(
        F.max("place").alias("last_quote")
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flags = lines.select(
        "file_id",
        "place",
        (octet_length("content") + 1).alias("bytes"),
        line.isin("", "\r").alias("is_empty"),
        ends_inside_quotes(line).cast("int").alias("from_outside"),
        ends_inside_quotes(concat(lit('"'), line)).cast("int").alias("from_inside"),
    )
    flags = with_running_sum(
        flags, *by_file, (from_outside > from_inside).cast("int"), "flips"
    )
    reset = struct("place", (from_outside + col("flips")).alias("state"))
    flags = with_running_max(
        flags, *by_file, when(from_outside == from_inside, reset), "last"
    )
    flags = lookup_join(flags, last_quotes, ["file_id"], ["place"], census=lines)
    is_outside = (zeroifnull("last.state") + col("flips")) % 2 == 0
    ends_record = is_outside | (col("place") >= col("last_quote"))
    flags = flags.where(~(ends_record & col("is_empty"))).select(
        "file_id", "place", "bytes", ends_record.cast("int").alias("ends")
    )
    flags = with_running_sum(flags, *by_file, col("ends"), "ended")
    return flags.withColumn("record_no", col("ended") - col("ends")).drop(
        "ends", "ended"
    )


def _check_record_sizes(record_numbers: DataFrame) -> None:
    """Fail fast on an oversized record, before its lines are shuffled to a single task."""
    sizes = record_numbers.groupBy("file_id", "record_no").agg(
        F.sum("bytes").alias("bytes")
    )
    if oversized := sizes.where(col("bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"record {oversized.record_no} of {oversized.file_id} has stray quotes"
        )

"""Deduplicate rows by key.

Key comparison is exact and null-safe. Rows are selected by aggregation, so each task shuffles at
most one row per key, regardless of how many duplicates it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, max_by, min_by, struct

from shelfwright.functions.columns import named
from shelfwright.record import PRODUCT_KEY


def keep_any(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep one arbitrary, intact row per key. ``count_as`` adds the key's row count."""
    return _deduplicate(df, keys, first, count_as)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; nulls sort first."""
    return _deduplicate(df, keys, lambda row: min_by(row, struct(*order_by)), count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key; nulls sort first."""
    return _deduplicate(df, keys, lambda row: max_by(row, struct(*order_by)), count_as)


def deduplicate_feed(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first feed row per product, with ``row_id``, the raw key and ``columns``."""
    return keep_first(
        feed.select("row_id", *PRODUCT_KEY, *columns), PRODUCT_KEY, ["row_id"]
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_struct = struct(
        *(named(column) for column in df.columns if column not in keys)
    )
    groups = df.groupBy(*keys).agg(
        select_row(value_struct).alias("_row"), count("*").alias("_copies")
    )
    columns = [c if c in keys else col("_row")[c].alias(c) for c in df.columns]
    if count_as:
        columns.append(col("_copies").alias(count_as))
    return groups.select(*columns)

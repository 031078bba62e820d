"""Skew-resistant running totals, row numbers, exact quantiles and as-of joins.

A plain window sends all rows of a key to one task. These operators first range-partition the rows
into evenly sized slices, so a hot key spans many of them. Windows run per key and slice, and a
small broadcast table carries each key's state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfwright.operators.skew import join_on
from shelfwright.workspace import materialize

SLICE_COLUMN = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the non-decreasing partition id as ``_slice``.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(partitioned)


def get_boundary_key_rows(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of the keys at slice boundaries, including every key that spans slices.

    There is at most one boundary key per slice, so the result has at most twice as many
    (key, slice) groups as there are slices.
    """
    if sliced.rdd.getNumPartitions() <= 1:
        return sliced.limit(0)
    if not keys:
        return sliced
    last_keys = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.max(struct(*keys)).alias("_last"))
        .drop(SLICE_COLUMN)
    )
    return sliced.join(broadcast(last_keys), struct(*keys) == col("_last"), "left_semi")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of a non-null ``value`` per key, including the current row."""
    aggregated = _with_running_aggregate(df, keys, order_by, value, F.sum, _merge_sums)
    return aggregated.withColumnRenamed("_running", output_column).drop("_overall")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row."""
    aggregated = _with_running_aggregate(df, keys, order_by, value, F.max, greatest)
    return aggregated.withColumnRenamed("_running", output_column).drop("_overall")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` should have no ties."""
    return with_running_sum(df, [], order_by, lit(1), output_column)


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantile: Fraction,
    output_column: str,
) -> DataFrame:
    """Compute the exact ``quantile`` of ``column`` per key, ignoring nulls.

    Returns the smallest value whose cumulative share of rows is at least ``quantile``.
    """
    histogram = df.where(col(column).isNotNull()).groupBy(*keys, column).count()
    cumulative = _with_running_aggregate(
        histogram, keys, [column], col("count"), F.sum, _merge_sums
    )
    reaches_quantile = (
        col("_running") * quantile.denominator >= col("_overall") * quantile.numerator
    )
    return (
        cumulative.where(reaches_quantile)
        .groupBy(*keys)
        .agg(F.min(column).alias(output_column))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``left_time``.

    Ties on ``right_time`` go to the row with the greatest remaining columns. Null keys never
    match. Both sides are unioned into one timeline, which avoids a many-to-many join.
    """
    value_columns = [
        column for column in right.columns if column not in (*keys, right_time)
    ]

    # Right rows get negative tiebreakers, so they sort before left rows with the same timestamp.
    # Tiebreakers are hashes, so events that share a key and timestamp can be split across slices.
    def build_tiebreaker(columns: Sequence[str]) -> Column:
        return shiftrightunsigned(F.hash(*columns), 1)

    right_events = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        (-1 - build_tiebreaker(right.columns)).alias("_turn"),
        struct(right_time, *value_columns).alias("_fact"),
    )
    left_events = left.withColumns(
        {"_time": col(left_time), "_turn": build_tiebreaker(left.columns)}
    )
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    latest = with_running_max(
        timeline, keys, ["_time", "_turn"], col("_fact"), "_latest"
    )
    return latest.where(col("_turn") >= 0).select(*left.columns, "_latest.*")


def _merge_sums(earlier: Column, own: Column) -> Column:
    return zeroifnull(earlier) + own


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add per-key aggregates of ``value``: cumulative as ``_running`` and total as ``_overall``.

    ``merge`` combines the aggregate of the preceding slices, which may be null, with the running
    aggregate within the current slice.
    """
    sliced = with_range_slices(df, [*keys, *order_by])
    # These two windows process only one row per slice, even if there are no keys.
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_state = (
        get_boundary_key_rows(sliced, keys)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(aggregate(value).alias("_part"))
        .withColumns(
            {
                "_before": aggregate(col("_part")).over(preceding_window),
                "_overall": aggregate(col("_part")).over(key_window),
            }
        )
        .drop("_part")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        join_on(
            sliced,
            broadcast(boundary_state),
            [*keys, SLICE_COLUMN],
            "left",
            nulls_match=True,
        )
        .withColumns(
            {
                "_running": merge(
                    col("_before"), aggregate(value).over(running_window)
                ),
                "_overall": coalesce("_overall", aggregate(value).over(slice_window)),
            }
        )
        .drop(SLICE_COLUMN, "_before")
    )

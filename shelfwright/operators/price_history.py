"""Build an SCD Type 2 price history per sku.

A repricing tool can heavily skew the feed towards one sku, so no window spans all rows of a sku.
Runs of equal prices are computed within range slices of the timeline, then merged across slice
boundaries. A sku's rows in one slice are called a *part*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelfwright.operators.ordered import (
    SLICE_COLUMN,
    get_boundary_key_rows,
    with_range_slices,
)
from shelfwright.operators.prices import filter_priced_skus


def price_history(feed: DataFrame) -> DataFrame:
    """Return one row per sku and run of consecutive equal prices, versioned by ``updated_at``.

    If several rows of a sku share an ``updated_at``, the one with the highest ``row_id`` is used.
    """
    observations = (
        filter_priced_skus(feed)
        .dropna(subset="updated_at")
        .groupBy("sku", "updated_at")
        .agg(max_by("price", "row_id").alias("price"))
    )
    sliced = with_range_slices(observations, ["sku", "updated_at"])
    # Small enough to broadcast: at most two rows per slice.
    boundary_state = _with_following_parts(
        _with_previous_part(
            _summarize_parts(_build_price_runs(get_boundary_key_rows(sliced, ["sku"])))
        )
    )
    runs = _build_price_runs(sliced).join(
        broadcast(boundary_state), ["sku", SLICE_COLUMN], "left"
    )
    is_continuation = (col("run_no") == 1) & col("continues").eqNullSafe(True)
    later_observations = zeroifnull(when(col("valid_to").isNull(), col("overhang")))
    return runs.where(~is_continuation).select(
        "sku",
        (col("run_no") + zeroifnull("runs_before")).alias("version"),
        "price",
        coalesce("previous_price", "price_before").alias("previous_price"),
        "valid_from",
        coalesce("valid_to", "next_change").alias("valid_to"),
        (col("observations") + later_observations).alias("observations"),
    )


def _build_price_runs(observations: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into runs, treating each part independently."""
    part_window = Window.partitionBy("sku", SLICE_COLUMN)
    ordered_window = part_window.orderBy("updated_at")
    run_starts = observations.withColumns(
        {
            "previous_price": lag("price").over(ordered_window),
            "place": row_number().over(ordered_window),
            "end": count("*").over(part_window) + 1,
        }
    ).where(~col("previous_price").eqNullSafe(col("price")))
    return run_starts.select(
        "sku",
        SLICE_COLUMN,
        row_number().over(ordered_window).alias("run_no"),
        "price",
        "previous_price",
        col("updated_at").alias("valid_from"),
        lead("updated_at").over(ordered_window).alias("valid_to"),
        (coalesce(lead("place").over(ordered_window), "end") - col("place")).alias(
            "observations"
        ),
    )


def _summarize_parts(runs: DataFrame) -> DataFrame:
    """Return each part's run and observation counts, first run (``head``) and last price."""
    run = struct("price", "valid_from", "valid_to", "observations")
    return runs.groupBy("sku", SLICE_COLUMN).agg(
        count("*").alias("runs"),
        F.sum("observations").alias("points"),
        min_by(run, "run_no").alias("head"),
        max_by("price", "run_no").alias("last_price"),
    )


def _with_previous_part(parts: DataFrame) -> DataFrame:
    """Add the previous part's last price, and the observation and run offsets of each part.

    ``continues`` is true if the part's first run extends a run from the previous part.
    """
    ordered_window = Window.partitionBy("sku").orderBy(SLICE_COLUMN)
    new_runs = col("runs") - col("continues").cast("int")
    return (
        parts.withColumn("price_before", lag("last_price").over(ordered_window))
        .withColumn(
            "points_before", F.sum("points").over(ordered_window) - col("points")
        )
        .withColumn("continues", col("price_before").eqNullSafe(col("head.price")))
        .withColumn("runs_before", F.sum(new_runs).over(ordered_window) - col("runs"))
    )


def _with_following_parts(parts: DataFrame) -> DataFrame:
    """Add the end time of each part's last run as ``next_change``.

    ``overhang`` counts that run's observations in later parts.
    """
    sku_window = Window.partitionBy("sku")
    following_window = sku_window.orderBy(desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = col("continues")
    # Null if the part only continues an earlier run and has no price change.
    first_change = when(is_continuation, col("head.valid_to")).otherwise(
        col("head.valid_from")
    )
    change_offset = col("points_before") + when(
        is_continuation, col("head.observations")
    ).otherwise(0)
    run_end_offset = coalesce(
        F.min(when(first_change.isNotNull(), change_offset)).over(following_window),
        F.sum("points").over(sku_window),
    )
    return parts.withColumns(
        {
            "next_change": F.min(first_change).over(following_window),
            "overhang": run_end_offset - col("points_before") - col("points"),
        }
    )

"""Approximate feed statistics using fixed-size sketches instead of shuffling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    when,
)

from shelfwright.functions.products import clean_type, is_valid_price
from shelfwright.functions.times import utc_date

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_distinct_skus_per_day(feed: DataFrame) -> DataFrame:
    """Count rows and estimate daily and trailing 7-day distinct SKUs per UTC arrival date."""
    sku = when(col("sku") != "", col("sku"))
    daily = feed.groupBy(utc_date("received_at").alias("day")).agg(
        count("*").alias("rows"), hll_sketch_agg(sku, HLL_PRECISION).alias("sketch")
    )
    # Replicate each daily sketch to the seven trailing windows that include it.
    windows = daily.withColumn(
        "feed_date", explode(sequence("day", date_add("day", 6)))
    )
    is_window_end = col("day") == col("feed_date")
    return (
        windows.groupBy("feed_date")
        .agg(
            F.max(when(is_window_end, col("rows"))).alias("raw_rows"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias("skus_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("skus_week"),
        )
        .dropna(subset="raw_rows")
    )


def estimate_price_quantiles(feed: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of valid prices per product type."""
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        feed.where(is_valid_price(col("price")))
        .groupBy(clean_type("product_type").alias("product_type"))
        .agg(
            count("*").alias("priced_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_skus(feed: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the SKUs that account for at least ``min_support`` of the rows with a non-null SKU.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second pass counts the candidates exactly and puts all other SKUs in one group, which bounds
    the size of the unpartitioned window that computes the total.
    """
    skus = feed.select("sku").dropna()
    frequent_items = skus.freqItems(["sku"], min_support / 2)
    candidates = frequent_items.select(explode("sku_freqItems").alias("candidate"))
    return (
        skus.join(broadcast(candidates), col("sku") == col("candidate"), "left")
        .groupBy(col("candidate").alias("sku"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .where(col("estimated_rows") / col("total_rows") >= min_support)
        .dropna(subset="sku")
    )

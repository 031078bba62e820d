"""Approximate aggregations over the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import sketches
from shelfwright.sources.tables import read_table


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKUs per day and trailing week, for capacity and budget planning."""
    return sketches.estimate_distinct_skus_per_day(
        read_table(spark, data_dir, "product_feed")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product type, for use as bounds in price checks."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "product_feed")
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs, such as placeholders or those from a runaway repricing tool."""
    return sketches.find_heavy_hitter_skus(read_table(spark, data_dir, "product_feed"))


APPROX_HEAVY_SKUS_SQL = """
SELECT sku, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM product_feed
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY estimated_rows * 500 >= total_rows
"""

"""Detect price anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, max_by, when

from shelfwright.functions.listings import PRICE_TOLERANCE
from shelfwright.functions.products import is_valid_price
from shelfwright.operators.dedup import keep_first
from shelfwright.operators.ordered import exact_quantile
from shelfwright.operators.skew import Lookup, lookup_join, materialize_lookup
from shelfwright.workspace import materialize


def filter_priced_skus(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty sku and a valid price."""
    return df.where((col("sku") != "") & is_valid_price(col("price")))


def price_outliers(products: DataFrame, factor: float = 10) -> DataFrame:
    """Return products priced more than ``factor`` times above or below their type's lower median."""
    price = col("price")
    median = col("median_price")
    priced = materialize(products.where(is_valid_price(price)))
    medians = exact_quantile(
        priced, ["product_type"], "price", Fraction(1, 2), "median_price"
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    with_medians = lookup_join(priced, medians, ["product_type"], ["row_id"], "inner")
    return with_medians.withColumn("direction", direction).dropna(subset="direction")


def find_channel_conflicts(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Return skus whose latest valid price differs across the channels they appear in.

    Each channel must provide ``sku``, ``price`` and an ``arrival`` sort key. The result has one
    ``<channel>_price`` column per channel, and the ``spread`` between the lowest and highest price.
    """
    price_columns = [f"{name}_price" for name in channels]
    latest_prices = [
        filter_priced_skus(df)
        .groupBy("sku")
        .agg(max_by("price", "arrival").alias(column))
        for column, df in zip(price_columns, channels.values())
    ]
    return (
        reduce(lambda left, right: left.join(right, "sku", "full"), latest_prices)
        .withColumn("spread", greatest(*price_columns) - least(*price_columns))
        .where(col("spread") > PRICE_TOLERANCE)
    )


def build_price_lookup(stored: DataFrame) -> Lookup:
    """Map each sku to the ``product_id`` and ``stored_price`` of its first validly priced product."""
    prices = filter_priced_skus(stored).select(
        "sku", "product_id", col("price").alias("stored_price")
    )
    return materialize_lookup(keep_first(prices, ["sku"], ["product_id"]))


def find_price_alerts(
    feed: DataFrame,
    price_lookup: Lookup,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Return feed rows priced below ``min_ratio`` or above ``max_ratio`` times the stored price.

    ``price_lookup`` holds each sku's stored price, as returned by ``build_price_lookup``.
    """
    new_price = col("new_price")
    stored_price = col("stored_price")
    incoming = filter_priced_skus(feed).select(
        "row_id", "sku", col("price").alias("new_price")
    )
    direction = when(new_price > stored_price * max_ratio, "up").when(
        new_price < stored_price * min_ratio, "down"
    )
    return (
        lookup_join(incoming, price_lookup, ["sku"], ["row_id"], "inner")
        .select("row_id", "sku", "product_id", stored_price, new_price)
        .withColumns({"ratio": new_price / stored_price, "direction": direction})
        .dropna(subset="direction")
    )

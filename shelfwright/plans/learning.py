"""Queries that train models on the catalog to impute missing feed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.products import stated_type
from shelfwright.models import categories, labels, prices
from shelfwright.operators.dedup import deduplicate_feed
from shelfwright.sources.tables import read_table


def predict_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed product's type, to replace defaults and flag likely mislabeled products."""
    stored_df = read_table(spark, data_dir, "stored_products")
    return labels.predict_types(
        stored_df, _read_products(spark, data_dir, "description")
    )


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each feed product to make untagged listings searchable."""
    stored_df = read_table(spark, data_dir, "stored_products")
    return labels.suggest_tags(
        stored_df, _read_products(spark, data_dir, "description")
    )


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed product's price, for use where cleaning would default it to 0.0."""
    stored_df = read_table(spark, data_dir, "stored_products")
    products_df = _read_products(spark, data_dir, "description", "vendor", "price")
    return prices.estimate_prices(stored_df, products_df)


def discover_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a named category for each feed product that has no product type."""
    uncategorized_df = _read_products(spark, data_dir, "description").where(
        stated_type("product_type").isNull()
    )
    return categories.discover_categories(uncategorized_df.drop("product_type")).drop(
        "description"
    )


def _read_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    feed_df = read_table(spark, data_dir, "product_feed")
    return deduplicate_feed(feed_df, "product_type", "tags", *columns)

"""Queries for the cleaned catalog and the individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs.cleaning import clean_feed
from shelfwright.operators import cleaning, dedup, quality
from shelfwright.plans import sql
from shelfwright.record import CORE, PRODUCT, PRODUCT_KEY
from shelfwright.sources.tables import read_table, table_path
from shelfwright.workspace import new_scratch_path


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's first row, with text trimmed, defaults filled and prices clamped."""
    # Read without the declared schema so that extra columns are preserved in the cleaned table.
    feed_df = spark.read.parquet(table_path(data_dir, "product_feed"))
    clean_result = clean_feed(feed_df, new_scratch_path(spark, "clean"))
    return clean_result.rows.select("row_id", *CORE.names, "features")


CLEAN_PRODUCTS_SQL = f"SELECT * FROM {sql.CLEAN}"


def clean_products_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog, stripping all surrounding whitespace first so padded duplicates merge."""
    feed_df = read_table(spark, data_dir, "product_feed").select("row_id", *CORE.names)
    cleaned_df = cleaning.clean_products(
        feed_df, ["row_id"], strict=True, count_as="copies"
    )
    return cleaned_df.select("row_id", *CORE.names, "features", "copies").drop(
        "description"
    )


CLEAN_PRODUCTS_STRICT_SQL = f"""
WITH stripped AS (
    SELECT row_id, price, description,
           {sql.strip_whitespace("title")} AS title, {sql.strip_whitespace("sku")} AS sku,
           {sql.strip_whitespace("vendor")} AS vendor, {sql.strip_whitespace("tags")} AS tags,
           {sql.strip_whitespace("product_type")} AS product_type
    FROM product_feed)
SELECT row_id, title, sku, {sql.VENDOR} AS vendor, {sql.PRODUCT_TYPE} AS product_type, tags,
       {sql.PRICE} AS price, {sql.FEATURES} AS features,
       count(*) OVER (PARTITION BY title, sku) AS copies
FROM stripped
QUALIFY row_number() OVER (PARTITION BY title, sku ORDER BY row_id) = 1
"""


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary columns of the first five cleaned products."""
    feed_df = quality.project_summary(
        read_table(spark, data_dir, "product_feed"), "row_id", "sku"
    )
    cleaned_df = quality.project_summary(
        cleaning.clean_products(feed_df, ["row_id"]), "row_id"
    )
    return quality.preview(cleaned_df, order_by=["row_id"])


CATALOG_PREVIEW_SQL = f"""
SELECT row_id, title, vendor, product_type, price FROM {sql.CLEAN} ORDER BY row_id LIMIT 5
"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an unordered feed by title and SKU, keeping one arbitrary whole row per key."""
    columns = (*PRODUCT_KEY, "row_id", "vendor", "product_type", "tags", "description")
    return dedup.keep_any(
        read_table(spark, data_dir, "product_feed").select(*columns), PRODUCT_KEY
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed by title and SKU, keeping the first row per key."""
    feed_df = read_table(spark, data_dir, "product_feed").select("row_id", *CORE.names)
    return dedup.keep_first(feed_df, PRODUCT_KEY, ["row_id"])


DEDUP_KEEP_FIRST_SQL = f"""
SELECT row_id, title, sku, vendor, product_type, tags, price, description FROM {sql.DEDUPLICATED_FEED}
"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform stored products to the full product schema, filling missing columns with nulls."""
    stored_df = read_table(spark, data_dir, "stored_products")
    return cleaning.conform_columns(stored_df, PRODUCT)


CONFORM_COLUMNS_SQL = """
SELECT *, NULL::BIGINT AS inventory_quantity, NULL::DOUBLE AS weight,
       NULL::BOOLEAN AS requires_shipping, NULL::BOOLEAN AS taxable, NULL::VARCHAR AS barcode,
       NULL::VARCHAR[] AS images
FROM stored_products
"""


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from each feed row's title, vendor, type and tags, leaving the SKU unchanged."""
    trimmed_df = cleaning.trim_text(read_table(spark, data_dir, "product_feed"))
    return trimmed_df.select("row_id", "sku", *cleaning.TRIMMED_COLUMNS)


TRIM_TEXT_SQL = """
SELECT row_id, sku, trim(title, ' ') AS title, trim(vendor, ' ') AS vendor,
       trim(product_type, ' ') AS product_type, trim(tags, ' ') AS tags
FROM product_feed
"""


def default_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's trimmed vendor, or the default if it is missing."""
    trimmed_df = cleaning.trim_text(read_table(spark, data_dir, "product_feed"))
    return cleaning.default_vendor(trimmed_df).select("row_id", "vendor")


DEFAULT_VENDOR_SQL = f"SELECT row_id, {sql.VENDOR} AS vendor FROM product_feed"


def default_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's trimmed product type, or the default if it is missing."""
    trimmed_df = cleaning.trim_text(read_table(spark, data_dir, "product_feed"))
    return cleaning.default_product_type(trimmed_df).select("row_id", "product_type")


DEFAULT_PRODUCT_TYPE_SQL = (
    f"SELECT row_id, {sql.PRODUCT_TYPE} AS product_type FROM product_feed"
)


def clamp_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's price, replacing null, NaN and negative values with 0.0."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return cleaning.clamp_price(feed_df).select("row_id", "price")


CLAMP_PRICE_SQL = f"SELECT row_id, {sql.PRICE} AS price FROM product_feed"


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's features text for prompts: its description or a default phrase."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return cleaning.derive_features(feed_df).select("row_id", "features")


DERIVE_FEATURES_SQL = f"SELECT row_id, {sql.FEATURES} AS features FROM product_feed"

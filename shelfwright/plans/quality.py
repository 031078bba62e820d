"""Data quality reports for the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import quality
from shelfwright.plans import sql
from shelfwright.record import CORE
from shelfwright.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and missing titles and vendors before and after cleaning, with warnings."""
    return quality.build_quality_report(read_table(spark, data_dir, "product_feed"))


_COUNTS = """count(*) AS total_products,
       count(*) FILTER (coalesce(title, '') = '') AS missing_titles,
       count(*) FILTER (coalesce(vendor, '') = '') AS missing_vendors,
       missing_titles > 0 OR missing_vendors > 0 AS has_warning"""

QUALITY_REPORT_SQL = f"""
SELECT 'raw' AS stage, {_COUNTS} FROM product_feed
UNION ALL
SELECT 'clean' AS stage, {_COUNTS} FROM {sql.CLEAN}
"""


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a missing title or vendor, for suppliers to fix."""
    feed = read_table(spark, data_dir, "product_feed")
    return quality.find_incomplete_products(
        feed.select("row_id", "drop_id", "sku", "title", "vendor")
    )


INCOMPLETE_PRODUCTS_SQL = """
SELECT row_id, drop_id, sku, title, vendor,
       coalesce(title, '') = '' AS missing_title, coalesce(vendor, '') = '' AS missing_vendor
FROM product_feed
WHERE missing_title OR missing_vendor
"""


def filter_missing_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose title is null or empty."""
    feed = read_table(spark, data_dir, "product_feed")
    return quality.filter_missing(feed, "title").select(
        "row_id", "title", "sku", "vendor"
    )


FILTER_MISSING_TITLE_SQL = """
SELECT row_id, title, sku, vendor FROM product_feed WHERE coalesce(title, '') = ''
"""


def filter_missing_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose vendor is null or empty."""
    feed = read_table(spark, data_dir, "product_feed")
    return quality.filter_missing(feed, "vendor").select(
        "row_id", "title", "sku", "vendor"
    )


FILTER_MISSING_VENDOR_SQL = """
SELECT row_id, title, sku, vendor FROM product_feed WHERE coalesce(vendor, '') = ''
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw product feed."""
    return quality.row_count(read_table(spark, data_dir, "product_feed"))


ROW_COUNT_SQL = "SELECT count(*) AS total_products FROM product_feed"


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the title, vendor, type and price of each stored product."""
    return quality.project_summary(
        read_table(spark, data_dir, "stored_products"), "product_id"
    )


PROJECT_SUMMARY_SQL = (
    "SELECT product_id, title, vendor, product_type, price FROM stored_products"
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw feed."""
    feed = read_table(spark, data_dir, "product_feed").select("row_id", *CORE.names)
    return quality.preview(feed, order_by=["row_id"])


PREVIEW_SQL = """
SELECT row_id, title, sku, vendor, product_type, tags, price, description
FROM product_feed ORDER BY row_id LIMIT 5
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule drops or modifies, to expose silently applied defaults."""
    return quality.audit_cleaning_rules(read_table(spark, data_dir, "product_feed"))


CLEANING_AUDIT_SQL = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM product_feed) AS delivered, count(*) AS kept,
           (SELECT count(*) FROM product_feed) - count(*) AS duplicate_dropped,
           count(*) FILTER (title <> trim(title, ' ')) AS title_trimmed,
           count(*) FILTER (vendor <> trim(vendor, ' ')) AS vendor_trimmed,
           count(*) FILTER (product_type <> trim(product_type, ' ')) AS product_type_trimmed,
           count(*) FILTER (tags <> trim(tags, ' ')) AS tags_trimmed,
           count(*) FILTER (coalesce(trim(vendor, ' '), '') = '') AS vendor_defaulted,
           count(*) FILTER (coalesce(trim(product_type, ' '), '') = '') AS product_type_defaulted,
           count(*) FILTER (price IS NULL OR isnan(price) OR price < 0) AS price_zeroed,
           count(*) FILTER (description IS NULL) AS features_defaulted,
           count(features) FILTER (features IS DISTINCT FROM description) AS features_overwritten
    FROM {sql.DEDUPLICATED_FEED})
SELECT rule, rows_affected,
       rows_affected / nullif(if(rule = 'duplicate_dropped', delivered, kept), 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (delivered, kept)) INTO NAME rule VALUE rows_affected)
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with conflicting values, where deduplication determines what is published."""
    return quality.find_duplicate_conflicts(read_table(spark, data_dir, "product_feed"))


DUPLICATE_CONFLICTS_SQL = f"""
SELECT title, sku, count(*) AS copies,
       count(DISTINCT {sql.VENDOR}) AS vendor_values,
       count(DISTINCT {sql.PRODUCT_TYPE}) AS type_values,
       count(DISTINCT {sql.PRICE}) AS price_values,
       count(DISTINCT [description]) AS description_values,
       min({sql.PRICE}) AS min_price, max({sql.PRICE}) AS max_price
FROM product_feed
GROUP BY title, sku
HAVING greatest(vendor_values, type_values, price_values, description_values) > 1
"""


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed quality by vendor: duplicates, missing values, invalid prices and late rows."""
    return quality.build_vendor_scorecard(read_table(spark, data_dir, "product_feed"))


VENDOR_SCORECARD_SQL = f"""
WITH judged AS (
    SELECT {sql.VENDOR} AS vendor, drop_id, [title, sku] AS product,
           coalesce(trim(title, ' '), '') = '' AS no_title,
           coalesce(trim(sku, ' '), '') = '' AS no_sku, {sql.BAD_PRICE} AS bad_price,
           coalesce(epoch_us(received_at) - epoch_us(updated_at) > 86400000000, false) AS late
    FROM product_feed)
SELECT vendor, count(*) AS raw_rows, count(DISTINCT drop_id) AS drops,
       count(DISTINCT product) AS products, count(*) FILTER (no_title) AS missing_titles,
       count(*) FILTER (no_sku) AS missing_skus, count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT (no_title OR no_sku OR bad_price OR late)) / count(*) AS sound_share
FROM judged
GROUP BY vendor
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column in the feed."""
    return quality.profile_columns(read_table(spark, data_dir, "product_feed"))


FEED_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
(WITH top AS (
    SELECT {column} AS value, count(*) AS n FROM product_feed WHERE {column} <> ''
    GROUP BY 1 ORDER BY n DESC, value LIMIT 1)
SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER ({column} = '') AS empty_count,
       count(*) FILTER ({column} <> trim({column}, ' ')) AS padded_count,
       count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
       avg(length({column})) AS mean_length, (SELECT value FROM top) AS top_value,
       coalesce((SELECT n FROM top), 0) AS top_count
FROM product_feed)
""" for column in quality.TEXT_COLUMNS)

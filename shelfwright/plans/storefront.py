"""Audit and reconciliation queries for the live storefront."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs.syncing import sync_listings
from shelfwright.operators import storefront
from shelfwright.plans import sql
from shelfwright.plans.publishing import LISTING_VARIANTS_SQL
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import SandboxStorefront
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path

_PARSED_LISTINGS = f"""(
    SELECT *, if(isfinite(parsed), parsed, NULL) AS listed_price
    FROM (SELECT *, {sql.as_decimal("variants[1].price")} AS parsed FROM store_listings))"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings created by reruns, each with the ID of the listing to keep."""
    return storefront.duplicate_listings(read_table(spark, data_dir, "store_listings"))


DUPLICATE_LISTINGS_SQL = """
SELECT listing_id, first(listing_id) OVER preferred AS keep_listing_id,
       count(*) OVER (PARTITION BY title, vendor) AS copies,
       variants[1].price IS NOT DISTINCT FROM first(variants[1].price) OVER preferred AS same_price
FROM store_listings
WHERE title <> ''
WINDOW preferred AS (
    PARTITION BY title, vendor ORDER BY published IS NOT TRUE, created_at, listing_id)
QUALIFY listing_id <> keep_listing_id
"""


def storefront_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog and storefront to find missing, orphaned and mispriced listings."""
    products = read_table(spark, data_dir, "stored_products")
    return storefront.reconcile(products, read_table(spark, data_dir, "store_listings"))


_IDENTITY = """coalesce(title, 'Untitled Product') AS title,
           coalesce(vendor, 'Default Vendor') AS vendor"""

STOREFRONT_RECONCILIATION_SQL = f"""
WITH products AS (
    FROM (SELECT {_IDENTITY}, product_id, price FROM stored_products)
    QUALIFY product_id = min(product_id) OVER (PARTITION BY title, vendor)),
live AS (SELECT {_IDENTITY}, listing_id, listed_price FROM {_PARSED_LISTINGS} WHERE published)
SELECT title, vendor, product_id, count(listing_id) AS listings,
       count(listing_id) FILTER (
           product_id IS NOT NULL AND (abs(listed_price - price) <= 0.005) IS NOT TRUE
       ) AS wrong_prices,
       CASE WHEN product_id IS NULL THEN 'orphan' WHEN listings = 0 THEN 'missing'
            WHEN wrong_prices > 0 THEN 'price_differs' ELSE 'in_sync' END AS state
FROM products FULL JOIN live USING (title, vendor)
GROUP BY title, vendor, product_id
"""


def sync_storefront(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing listings, correct prices and unpublish duplicates in the sandbox."""
    results = sync_listings(
        read_table(spark, data_dir, "stored_products"),
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "store_listings"),
        Services(storefront=SandboxStorefront()),
        new_scratch_path(spark, "sync"),
    )
    return results.select("product_id", "listing_id", "action", "price_sent", "status")


SYNC_STOREFRONT_SQL = f"""
WITH products AS (
    SELECT *, {sql.SANDBOX_STATUS} AS outcome
    FROM stored_products JOIN ({LISTING_VARIANTS_SQL}) v(product_id, price_sent) USING (product_id)
    QUALIFY product_id = min(product_id) OVER (PARTITION BY title, sku)),
makers AS (
    FROM publish_log WHERE http_status = 201
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY attempt_id) = 1),
owned AS (
    SELECT product_id, listing_id, price, price_sent, listed_price, published,
           row_number() OVER (PARTITION BY product_id, published ORDER BY created_at, listing_id) n
    FROM {_PARSED_LISTINGS} JOIN makers m USING (listing_id)
    JOIN products p ON p.title IS NOT DISTINCT FROM m.title AND p.sku IS NOT DISTINCT FROM m.sku)
SELECT product_id, listing_id, 'unpublish' AS action, NULL AS price_sent, 'updated' AS status
FROM owned WHERE published AND n > 1
UNION ALL
SELECT product_id, listing_id, 'reprice', price_sent, 'updated' FROM owned
WHERE published AND n = 1 AND {sql.VALID_PRICE} AND (abs(listed_price - price) <= 0.005) IS NOT TRUE
UNION ALL
SELECT product_id, NULL, 'create', price_sent, outcome
FROM (SELECT product_id, price_sent, outcome, {_IDENTITY} FROM products)
ANTI JOIN owned USING (product_id) ANTI JOIN store_listings USING (title, vendor)
"""


def listing_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each created listing's price with the feed price as of its publish attempt."""
    return storefront.audit_listing_prices(
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "product_feed"),
        read_table(spark, data_dir, "store_listings"),
    )


LISTING_PRICE_AUDIT_SQL = f"""
WITH supplied AS (
    SELECT sku, received_at, max(row_id) AS feed_row_id, arg_max(price, row_id) AS feed_price
    FROM product_feed WHERE {sql.VALID_PRICE} AND sku IS NOT NULL GROUP BY ALL)
SELECT attempt_id, a.sku, feed_row_id, feed_price, listed_price,
       abs(feed_price - listed_price) <= 0.005 AS agrees
FROM {sql.ATTEMPTS} a
ASOF LEFT JOIN supplied s ON s.sku = a.sku AND s.received_at <= a.attempted_at
LEFT JOIN {_PARSED_LISTINGS} USING (listing_id)
WHERE http_status = 201
"""


def unconfirmed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings created by attempts with no response, whose products appear unpublished."""
    attempts = read_table(spark, data_dir, "publish_log")
    return storefront.find_unconfirmed_listings(
        attempts, read_table(spark, data_dir, "store_listings")
    )


UNCONFIRMED_LISTINGS_SQL = """
SELECT l.listing_id, coalesce(l.title, 'Untitled Product') AS title, created_at, attempted_at,
       attempt_id, run_id, sku
FROM (FROM store_listings ANTI JOIN publish_log USING (listing_id)) l
JOIN publish_log a ON coalesce(a.title, 'Untitled Product') = coalesce(l.title, 'Untitled Product')
WHERE http_status IS NULL
  AND epoch_us(created_at) - epoch_us(attempted_at) BETWEEN -1000000 AND 600000000
QUALIFY row_number() OVER (
    PARTITION BY l.listing_id ORDER BY attempted_at DESC, attempt_id DESC) = 1
"""


def publish_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's stored products by funnel stage: enriched, attempted, created, live."""
    return storefront.publish_funnel(
        read_table(spark, data_dir, "stored_products"),
        read_table(spark, data_dir, "provider_calls"),
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "store_listings"),
    )


PUBLISH_FUNNEL_SQL = f"""
SELECT {sql.VENDOR} AS vendor, count(*) AS products,
       count(*) FILTER (sku IN (SELECT sku FROM provider_calls WHERE http_status = 200))
           AS answered,
       count(*) FILTER (sku IN (SELECT sku FROM publish_log)) AS attempted,
       count(*) FILTER (sku IN (SELECT sku FROM publish_log WHERE http_status = 201)) AS created,
       count(*) FILTER (sku IN (SELECT sku FROM publish_log JOIN store_listings USING (listing_id)
                                WHERE http_status = 201 AND published)) AS live
FROM stored_products
GROUP BY 1
"""

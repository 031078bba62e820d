"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shelfwright.operators.validation import format_violations
from shelfwright.plans import sql
from shelfwright.plans.validation import JSON_CONTRACT_VIOLATIONS_SQL
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import SandboxStorefront
from shelfwright.sources.tables import read_table, stream_table
from shelfwright.streaming import ingest, monitors
from shelfwright.streaming.publishing import build_publish_job
from shelfwright.streaming.unpublished import unpublished_replies
from shelfwright.workspace import new_scratch_path


def stream_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest title, price and inventory for each SKU from the feed stream."""
    feed = stream_table(spark, data_dir, "product_feed")
    return ingest.latest_products(feed, *_output_and_checkpoint_paths(spark)).catch_up()


STREAM_LATEST_PRODUCTS_SQL = f"""
SELECT sku, row_id, updated_at, trim(title, ' ') AS title, {sql.PRICE} AS price, inventory_quantity,
       count(*) OVER (PARTITION BY sku) AS rows_seen
FROM product_feed
WHERE sku <> ''
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate feed quality metrics by change date."""
    feed = stream_table(spark, data_dir, "product_feed")
    return monitors.feed_quality(feed, *_output_and_checkpoint_paths(spark)).catch_up()


STREAM_FEED_QUALITY_SQL = f"""
SELECT {sql.utc("coalesce(updated_at, received_at)")}::DATE AS change_date,
       count(*) AS total_products, count(*) FILTER (coalesce(title, '') = '') AS missing_titles,
       count(*) FILTER (coalesce(vendor, '') = '') AS missing_vendors,
       count(*) FILTER ({sql.BAD_PRICE}) AS bad_prices,
       missing_titles > 0 OR missing_vendors > 0 AS has_warning
FROM product_feed
GROUP BY change_date
"""


def stream_json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON record and return its route (accepted or quarantined) and violations."""
    records = stream_table(spark, data_dir, "product_json")
    routed_records = ingest.validated_records(
        records, *_output_and_checkpoint_paths(spark)
    ).catch_up()
    return routed_records.select(
        "record_id",
        "received_at",
        "route",
        size("violations").alias("violation_count"),
        format_violations("rule").alias("broken_rules"),
    )


STREAM_JSON_VALIDATION_SQL = f"""
SELECT record_id, received_at, if(count(rule) = 0, 'accepted', 'quarantined') AS route,
       count(rule)::INT AS violation_count,
       coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS broken_rules
FROM (SELECT DISTINCT record_id, received_at FROM product_json)
LEFT JOIN ({JSON_CONTRACT_VIOLATIONS_SQL}) USING (record_id)
GROUP BY record_id, received_at
"""


def stream_publish_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new products once, with template descriptions, to a sandbox that validates titles."""
    feed = stream_table(spark, data_dir, "product_feed")
    services = Services(storefront=SandboxStorefront(max_tags_length=None))
    results = build_publish_job(
        feed, services, *_output_and_checkpoint_paths(spark)
    ).catch_up()
    return results.select(
        "title", "sku", col("product_id").alias("row_id"), "body_html", "status"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming prices that deviate sharply from the stored price, before publishing."""
    feed = stream_table(spark, data_dir, "product_feed")
    products = read_table(spark, data_dir, "stored_products")
    return monitors.price_watch(
        feed, products, *_output_and_checkpoint_paths(spark)
    ).catch_up()


STREAM_PRICE_ALERTS_SQL = f"""
WITH known AS (
    SELECT sku, min(product_id) AS product_id, arg_min(price, product_id) AS stored_price
    FROM stored_products WHERE sku <> '' AND {sql.VALID_PRICE} GROUP BY sku)
SELECT row_id, sku, product_id, stored_price, price AS new_price, price / stored_price AS ratio,
       if(price > stored_price, 'up', 'down') AS direction
FROM product_feed JOIN known USING (sku)
WHERE {sql.VALID_PRICE} AND (price > stored_price * 1.5 OR price < stored_price * 0.5)
"""


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider failure rate and latency over 15-minute windows sliding every 5 minutes."""
    calls = stream_table(spark, data_dir, "provider_calls")
    return monitors.provider_health(
        calls, *_output_and_checkpoint_paths(spark)
    ).catch_up()


STREAM_PROVIDER_HEALTH_SQL = f"""
SELECT provider, to_timestamp((epoch_us(called_at) // 300000000 - back) * 300) AS window_start,
       count(*) AS calls, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
       failed_calls / count(*) AS failure_rate, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {sql.CALLS})
GROUP BY provider, window_start
"""


def stream_unpublished_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billed provider responses whose product was not published within ten minutes."""
    calls = stream_table(spark, data_dir, "provider_calls")
    attempts = stream_table(spark, data_dir, "publish_log")
    return unpublished_replies(
        calls, attempts, *_output_and_checkpoint_paths(spark)
    ).catch_up()


STREAM_UNPUBLISHED_REPLIES_SQL = f"""
SELECT call_id, run_id, sku, provider, called_at
FROM {sql.CALLS} c
WHERE http_status = 200 AND NOT EXISTS (
    FROM publish_log p
    WHERE p.http_status = 201 AND p.run_id = c.run_id AND p.sku = c.sku
      AND epoch_us(attempted_at) - epoch_us(called_at) BETWEEN 0 AND 600000000)
"""


def _output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_path(spark, "stream")
    return f"{root}/output", f"{root}/checkpoint"

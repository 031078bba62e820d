"""Dry runs of the publishing workflow and its individual steps.

Provider responses are replayed from the log, and listings go to a sandbox that enforces the
storefront's limits, so these queries simulate a real run without calling external services.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct

from shelfwright.functions.json_text import to_json_with_nulls
from shelfwright.functions.listings import first_price_text, listed, listing_key
from shelfwright.functions.numbers import plain_decimal
from shelfwright.jobs.daily import Locations, run_daily
from shelfwright.jobs.publishing import publish_products, publish_table, read_run
from shelfwright.operators import publishing, tasks
from shelfwright.operators.provider_log import rehearsal_services
from shelfwright.plans import sql
from shelfwright.services.http import OK
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import SandboxStorefront
from shelfwright.sources.parquet import replace_table
from shelfwright.sources.tables import read_table, table_path
from shelfwright.workspace import new_scratch_path

DRY_RUN_TIME = datetime(2025, 3, 17, 2, tzinfo=timezone.utc)


def daily_catalog_run(
    spark: SparkSession, data_dir: str, execution_at: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run the full daily workflow on the feed and return its stage metrics."""
    return run_daily(
        spark,
        read_table(spark, data_dir, "product_feed"),
        Locations.under(new_scratch_path(spark, "daily")),
        rehearsal_services(read_table(spark, data_dir, "provider_calls")),
        execution_at,
    )


DAILY_CATALOG_RUN_SQL = f"""
WITH clean AS {sql.CLEAN},
due AS (FROM clean QUALIFY row_id = min(row_id) OVER (PARTITION BY title, sku)),
sent AS (SELECT description_source, {sql.SANDBOX_STATUS} AS outcome FROM {sql.described("due")})
SELECT 'reports/summary_20250317.json' AS report_key,
       (SELECT count(*) FROM product_feed) AS raw_rows,
       (SELECT count(*) FROM clean) AS total_products,
       (SELECT count(*) FROM clean WHERE coalesce(title, '') = '') AS missing_titles,
       true AS gate_ok,
       count(*) FILTER (description_source = 'primary') AS from_primary,
       count(*) FILTER (description_source = 'secondary') AS from_secondary,
       count(*) FILTER (description_source = 'template') AS from_template,
       count(*) FILTER (outcome = 'created') AS processed_count,
       count(*) FILTER (outcome <> 'created') AS failed_count,
       (SELECT count(*) FROM clean) - count(*) AS skipped_count,
       CASE WHEN failed_count = 0 THEN 'completed' WHEN processed_count = 0 THEN 'failed'
            ELSE 'partial' END AS status
FROM sent
"""


def enrich_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and publish stored products, returning each product's description and status."""
    services = rehearsal_services(read_table(spark, data_dir, "provider_calls"))
    input_path = table_path(data_dir, "stored_products")
    output_dir = new_scratch_path(spark, "publishing")
    result = publish_table(spark, input_path, services, output_dir, run_id=1)
    if result["statusCode"] != OK:
        raise RuntimeError(result["body"])
    run = read_run(spark, output_dir, run_id=1)
    descriptions = run.descriptions.select(
        "product_id", "description_source", "body_html"
    )
    return run.outcomes.join(descriptions, "product_id", "left").select(
        "product_id",
        listed("title"),
        "description_source",
        "body_html",
        "status",
        "error_text",
    )


ENRICH_AND_PUBLISH_SQL = f"""
WITH due AS (
    FROM stored_products QUALIFY product_id = min(product_id) OVER (PARTITION BY title, sku)),
sent AS (
    SELECT product_id, description_source, body_html, {sql.SANDBOX_STATUS} AS outcome
    FROM {sql.described("due")})
SELECT product_id, coalesce(title, 'Untitled Product') AS title, description_source, body_html,
       coalesce(outcome, 'skipped') AS status,
       if(outcome = 'error', 'ValueError: tags are longer than 500 characters', NULL) AS error_text
FROM stored_products LEFT JOIN sent USING (product_id)
"""


def resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume publishing, skipping products that the publish log shows as already created."""
    run = publish_products(
        read_table(spark, data_dir, "stored_products"),
        Services(storefront=SandboxStorefront()),
        new_scratch_path(spark, "publishing"),
        run_id=1,
        history=publishing.publish_log_to_ledger(
            read_table(spark, data_dir, "publish_log")
        ),
    )
    return run.outcomes.select(
        "product_id", "status", "earlier_attempts", "earlier_listing_id"
    )


RESUME_PUBLISH_SQL = f"""
WITH earlier AS (
    SELECT title AS sent_title, sku AS sent_sku, count(*) AS attempts,
           bool_or(http_status = 201) AS created,
           min(listing_id) FILTER (http_status = 201) AS earlier_listing_id
    FROM {sql.ATTEMPTS} GROUP BY ALL)
SELECT product_id,
       CASE WHEN created THEN 'already_published'
            WHEN product_id > min(product_id) OVER (PARTITION BY title, sku) THEN 'skipped'
            ELSE {sql.SANDBOX_STATUS} END AS status,
       coalesce(attempts, 0) AS earlier_attempts, earlier_listing_id
FROM stored_products
LEFT JOIN earlier ON title IS NOT DISTINCT FROM sent_title AND sku IS NOT DISTINCT FROM sent_sku
"""


def sink_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored products without enrichment or deduplication and write the attempts."""
    products = read_table(spark, data_dir, "stored_products").withColumns(
        {"listing_key": listing_key(), "body_html": col("description")}
    )
    attempts = publishing.send_listings(
        products, Services(storefront=SandboxStorefront())
    )
    return replace_table(attempts, new_scratch_path(spark, "attempts")).select(
        "product_id", "status"
    )


SINK_PUBLISH_SQL = (
    f"SELECT product_id, {sql.SANDBOX_STATUS} AS status FROM stored_products"
)


def isolate_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each stored product's listing in the sandbox, capturing exceptions per row."""
    storefront = SandboxStorefront()
    calls = _build_listings(spark, data_dir).select(
        "product_id",
        "title",
        struct("listing", listing_key().alias("key")).alias("call"),
    )
    results = tasks.isolate_row_errors(
        calls,
        "call",
        lambda call: storefront.create(call["listing"], call["key"]),
        "bigint",
    )
    return results.select("product_id", "title", "status", "error_text")


ISOLATE_ROW_ERRORS_SQL = """
SELECT product_id, title, if(length(tags) > 500, 'error', 'ok') AS status,
       if(status = 'error', 'ValueError: tags are longer than 500 characters', NULL) AS error_text
FROM stored_products
"""


def price_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed price as the plain decimal string used in listings."""
    feed = read_table(spark, data_dir, "product_feed")
    return feed.select("row_id", plain_decimal(col("price")).alias("price_text"))


_DIGITS = r"regexp_replace(price::VARCHAR, '^-|\.|e.*', '', 'g')"
_EXPONENT = "try_cast(split_part(price::VARCHAR, 'e', 2) AS INT)"
_PRICE_TEXT = f"""
    CASE WHEN {_EXPONENT} < 0
         THEN if(price < 0, '-0.', '0.') || repeat('0', -{_EXPONENT} - 1) || {_DIGITS}
         WHEN {_EXPONENT} > 0
         THEN if(price < 0, '-', '') || rpad({_DIGITS}, {_EXPONENT} + 1, '0') || '.0'
         WHEN isfinite(price) THEN price::VARCHAR END"""

PRICE_TO_STRING_SQL = f"SELECT row_id, {_PRICE_TEXT} AS price_text FROM product_feed"


def listing_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing fields for each stored product, excluding variants."""
    return (
        _build_listings(spark, data_dir)
        .select("product_id", "listing.*")
        .drop("variants")
    )


LISTING_PAYLOAD_SQL = """
SELECT product_id, coalesce(title, 'Untitled Product') AS title, description AS body_html,
       coalesce(vendor, 'Default Vendor') AS vendor,
       coalesce(product_type, 'General') AS product_type, coalesce(tags, '') AS tags,
       true AS published
FROM stored_products
"""


def listing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored product's listing into one row per variant."""
    return _build_listings(spark, data_dir).select(
        "product_id", inline("listing.variants")
    )


LISTING_VARIANTS_SQL = f"SELECT product_id, {_PRICE_TEXT} AS price FROM stored_products"


def listing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored product's full listing as columns and as a JSON request payload."""
    return (
        _build_listings(spark, data_dir)
        .select(
            "product_id",
            "listing.*",
            first_price_text(col("listing.variants")).alias("variant_price"),
            to_json_with_nulls("listing").alias("listing_json"),
        )
        .drop("variants")
    )


LISTING_PAYLOADS_SQL = f"""
SELECT fields.*, price AS variant_price,
       to_json(struct_pack(title, body_html, vendor, product_type, tags, published,
                           variants := [struct_pack(price)]))::VARCHAR AS listing_json
FROM ({LISTING_PAYLOAD_SQL}) fields JOIN ({LISTING_VARIANTS_SQL}) USING (product_id)
"""


def _build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.with_listing(
        read_table(spark, data_dir, "stored_products"), "description"
    )

"""Queries for product description generation and its intermediate steps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from shelfwright.functions import prompts
from shelfwright.functions.text import words
from shelfwright.jobs.describing import describe_catalog
from shelfwright.jobs.merging import merge_feed
from shelfwright.operators import describing
from shelfwright.operators.provider_log import rehearsal_services
from shelfwright.plans import sql
from shelfwright.services.providers import Provider
from shelfwright.services.settings import SETTINGS_PREFIX, load_services
from shelfwright.sources.parquet import replace_table
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path

FIRST_REFRESH = datetime(2025, 3, 1, tzinfo=timezone.utc)

_PROMPTS = f"""(
    SELECT product_id,
           concat_ws(chr(10), 'Product: ' || coalesce(title, 'Unknown Product'),
                     'Category: ' || coalesce(product_type, 'General'),
                     'Vendor: ' || coalesce(vendor, 'Unknown Vendor'),
                     'Features: ' || coalesce(features, 'N/A')) AS product_info,
           replace('{prompts.PROMPT}', '{{product_info}}', product_info) AS prompt,
           300 AS max_tokens, 0.7::DOUBLE AS temperature,
           to_json({{model: 'default',
                    messages: [{{role: 'system', content: '{prompts.SYSTEM_MESSAGE}'}},
                               {{role: 'user', content: prompt}}],
                    max_tokens: max_tokens, temperature: temperature}})::VARCHAR AS request_json
    FROM stored_products)"""


def chat_requests(
    spark: SparkSession, data_dir: str, model: str = Provider.model
) -> DataFrame:
    """Build each stored product's description request and return it with its components."""
    return read_table(spark, data_dir, "stored_products").select(
        "product_id",
        prompts.product_info().alias("product_info"),
        prompts.prompt().alias("prompt"),
        lit(prompts.MAX_TOKENS).alias("max_tokens"),
        lit(prompts.TEMPERATURE).alias("temperature"),
        prompts.build_chat_request(prompts.prompt(), model).alias("request_json"),
    )


CHAT_REQUESTS_SQL = f"SELECT * FROM {_PROMPTS}"


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each stored product."""
    return chat_requests(spark, data_dir).select("product_id", "prompt")


BUILD_PROMPT_SQL = f"SELECT product_id, prompt FROM {_PROMPTS}"


def chat_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request body sent to a provider for each stored product."""
    return chat_requests(spark, data_dir).select("product_id", "request_json")


CHAT_REQUEST_SQL = f"SELECT product_id, request_json FROM {_PROMPTS}"


def template_descriptions(
    spark: SparkSession, data_dir: str, template: str = prompts.SHORT_TEMPLATE
) -> DataFrame:
    """Render each stored product's fallback description, used when no provider has credentials."""
    stored_df = read_table(spark, data_dir, "stored_products")
    return stored_df.select(
        "product_id", prompts.template_description(template).alias("body_html")
    )


TEMPLATE_DESCRIPTIONS_SQL = (
    f"SELECT product_id, {sql.TEMPLATE} AS body_html FROM stored_products"
)


def template_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the fallback description for each raw feed row."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return feed_df.select("row_id", prompts.template_description().alias("body_html"))


TEMPLATE_DESCRIPTION_SQL = (
    f"SELECT row_id, {sql.TEMPLATE} AS body_html FROM product_feed"
)


def generate_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary provider's raw response per stored product, replayed from the call log."""
    services = rehearsal_services(read_table(spark, data_dir, "provider_calls"))
    stored_df = read_table(spark, data_dir, "stored_products")
    responses_df = describing.call_provider(stored_df, services, "primary")
    return replace_table(responses_df, new_scratch_path(spark, "replies"))


GENERATE_DESCRIPTION_SQL = f"""
SELECT product_id, http_status, body AS reply,
       if(call_id IS NULL, 'no reply is recorded for this product', NULL) AS error_text
FROM stored_products p LEFT JOIN {sql.LATEST_REPLIES} r ON r.sku = p.sku AND provider = 'primary'
"""


def provider_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each stored product using the first provider with a usable logged response."""
    descriptions_df = describe_catalog(
        read_table(spark, data_dir, "stored_products"),
        rehearsal_services(read_table(spark, data_dir, "provider_calls")),
        new_scratch_path(spark, "descriptions"),
    )
    return descriptions_df.select(
        "product_id", "description_source", "body_html", "calls_made"
    )


PROVIDER_FALLBACK_SQL = f"""
SELECT product_id, description_source, body_html,
       if(description_source = 'primary', 1, 2) AS calls_made
FROM {sql.described("stored_products")}
"""


def refresh_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate descriptions, merge the feed, then refresh incrementally to limit provider costs.

    The first run replays responses logged before March 2025, and the second uses the full log.
    """
    stored_df, feed_df, calls_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_products", "product_feed", "provider_calls")
    )
    root = new_scratch_path(spark, "refresh")
    is_before_cutoff = col("called_at") < FIRST_REFRESH
    for updates_df, replay_df in (
        (feed_df.limit(0), calls_df.where(is_before_cutoff)),
        (feed_df, calls_df),
    ):
        products_df = merge_feed(stored_df, updates_df, f"{root}/products").products
        descriptions_df = describe_catalog(
            products_df, rehearsal_services(replay_df), f"{root}/store", ["sku"]
        )
    return descriptions_df.select(
        "sku", "action", "description_source", "body_html", "calls_made"
    )


_CALLS_BEFORE = f"(FROM provider_calls WHERE called_at < TIMESTAMPTZ '{FIRST_REFRESH}')"

REFRESH_DESCRIPTIONS_SQL = f"""
WITH versions AS (
    SELECT sku, false AS is_new, product_id AS id, updated_at, title, vendor, product_type, features
    FROM stored_products
    UNION ALL
    SELECT sku, true, row_id, updated_at, trim(title, ' '), {sql.VENDOR}, {sql.PRODUCT_TYPE},
           {sql.FEATURES}
    FROM product_feed),
ranked AS (
    SELECT *, [coalesce(title, 'Unknown Product'), coalesce(product_type, 'General'),
               coalesce(vendor, 'Unknown Vendor'), coalesce(features, 'N/A')] AS prompt,
           row_number() OVER (
               PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, is_new DESC, id DESC) AS place
    FROM versions WHERE sku <> ''),
stored AS (FROM ranked WHERE NOT is_new QUALIFY place = min(place) OVER (PARTITION BY sku)),
first_run AS {sql.described("stored").replace(sql.CALLS, _CALLS_BEFORE)},
second_run AS {sql.described("(FROM ranked WHERE place = 1)")}
SELECT sku,
       CASE WHEN a.prompt IS NULL THEN 'new' WHEN a.prompt <> b.prompt THEN 'changed'
            WHEN a.description_source = 'template' THEN 'retried' ELSE 'reused' END AS action,
       if(action = 'reused', a.description_source, b.description_source) AS description_source,
       if(action = 'reused', a.body_html, b.body_html) AS body_html,
       if(action = 'reused', 0, if(b.description_source = 'primary', 1, 2)) AS calls_made
FROM second_run b LEFT JOIN first_run a USING (sku)
"""


def live_seo_descriptions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Generate and save descriptions for stored products using the session's configured providers.

    ``store`` defaults to ``spark.shelfwright.descriptions``, or a new scratch directory if unset.
    Without credentials, no provider is called and every product gets the full-length template.
    """
    store = store or spark.conf.get(f"{SETTINGS_PREFIX}.descriptions", None)
    descriptions_df = describe_catalog(
        read_table(spark, data_dir, "stored_products"),
        load_services(spark),
        store or new_scratch_path(spark, "descriptions"),
    )
    word_count = size(words(col("body_html")))
    return descriptions_df.select(
        "product_id",
        "description_source",
        "body_html",
        "calls_made",
        word_count.alias("word_count"),
        word_count.between(prompts.MIN_WORDS, prompts.MAX_WORDS).alias("length_ok"),
    )


def enrichment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one provider request per distinct prompt, in batches of 100."""
    return describing.plan_requests(read_table(spark, data_dir, "stored_products"))


ENRICHMENT_BATCHES_SQL = """
WITH shared AS (
    SELECT product_id, min(product_id) OVER same AS request_product_id,
           count(*) OVER same AS shared_by
    FROM stored_products
    WINDOW same AS (
        PARTITION BY coalesce(title, 'Unknown Product'), coalesce(product_type, 'General'),
                     coalesce(vendor, 'Unknown Vendor'), coalesce(features, 'N/A')))
SELECT *, (dense_rank() OVER w - 1) // 100 + 1 AS batch_no,
       ((dense_rank() OVER w - 1) % 100 + 1)::INT AS batch_position
FROM shared
WINDOW w AS (ORDER BY request_product_id)
"""


def stale_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs whose product data has changed since their last description was generated."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return describing.check_description_freshness(
        feed_df, read_table(spark, data_dir, "provider_calls")
    )


STALE_DESCRIPTIONS_SQL = """
WITH answered AS (
    SELECT sku, max(called_at) AS described_at FROM provider_calls WHERE http_status = 200
    GROUP BY sku),
deliveries AS (
    SELECT sku, described_at, received_at, row_id,
           {id: row_id,
            shown: [trim(title, ' '), trim(vendor, ' '), trim(product_type, ' '), description]} AS r
    FROM product_feed LEFT JOIN answered USING (sku) WHERE sku <> ''),
ends AS (
    SELECT sku, described_at, last(r ORDER BY received_at, row_id) AS newest,
           last(r ORDER BY received_at, row_id) FILTER (received_at <= described_at) AS known
    FROM deliveries GROUP BY ALL)
SELECT sku, described_at, newest.id AS current_row_id, known.id AS described_row_id,
       CASE WHEN described_at IS NULL THEN 'undescribed' WHEN known IS NULL THEN 'unknown'
            WHEN newest.shown IS NOT DISTINCT FROM known.shown THEN 'current'
            ELSE 'stale' END AS state
FROM ends
"""

"""Publish listings and derive each product's outcome from the attempt history."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    max_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from shelfwright.functions.json_text import to_json_with_nulls
from shelfwright.functions.listings import attempt_status, listing, listing_key
from shelfwright.operators.cleaning import conform_columns
from shelfwright.operators.ordered import with_row_number
from shelfwright.operators.skew import Lookup, lookup_join
from shelfwright.operators.tasks import Handler, call_in_batches
from shelfwright.record import PRODUCT
from shelfwright.services import http
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import try_create_listing
from shelfwright.sources.csv import RECORD_ORDER

LISTING_FIELDS = PRODUCT.only(
    ("title", "sku", "vendor", "product_type", "tags", "features")
)

HELD_BACK = "held_back"
FAILED_STATUSES = ("rejected", "error", HELD_BACK)

# Message returned when the publishing stage runs to completion.
SUCCESS_MESSAGE = "Successfully processed %d products"


def prepare_for_publishing(products: DataFrame) -> DataFrame:
    """Select the columns needed for publishing and add ``product_id`` and ``listing_key``."""
    df = conform_columns(products, LISTING_FIELDS)
    columns = list(LISTING_FIELDS.names)
    if "price" in map(str.lower, df.columns):
        df = df.withColumn("price", col("price").try_cast("double"))
        columns.append("price")
    return _with_product_id(df, columns).withColumn("listing_key", listing_key())


def with_listing(products: DataFrame, body_html: str = "body_html") -> DataFrame:
    """Add the ``listing`` payload, using the column named by ``body_html`` as its body."""
    price = col("price").cast("double") if "price" in products.columns else None
    return products.withColumn("listing", listing(col(body_html), price))


def send_listings(products: DataFrame, services: Services) -> DataFrame:
    """Create each product's listing under its ``listing_key`` and return the attempt ``status``.

    Products with ``objections`` are not sent; they are marked ``held_back``, with the objections
    as ``error_text``. The result is lazy and calls the storefront on every evaluation, so write
    it only once.
    """
    storefront = services.storefront
    tasks = services.tasks

    def send_listing(
        listing: str, listing_key: str, objections: str | None = None
    ) -> tuple:
        if objections:
            return None, objections, HELD_BACK
        return try_create_listing(storefront, json.loads(listing), listing_key)

    def create_handler() -> Handler:
        rate_limiter = http.RateLimiter(storefront.requests_per_minute, tasks)
        return lambda batch: [
            send_listing(**kwargs) for kwargs in rate_limiter.paced(batch)
        ]

    input_cols = (
        column for column in ("listing_key", "objections") if column in products.columns
    )
    request = struct(to_json_with_nulls("listing").alias("listing"), *input_cols).alias(
        "call"
    )
    listings = with_listing(services.share_out(products, "listing_key"))
    requests = listings.select("listing_key", "product_id", "title", "sku", request)
    output_schema = "listing_id bigint, error_text string, status string"
    responses = call_in_batches(requests, "call", output_schema, create_handler)
    return responses.withColumn("attempted_at", current_timestamp())


def publish_log_to_ledger(publish_log: DataFrame) -> DataFrame:
    """Deduplicate a log of HTTP attempts and convert it to the ledger schema."""
    attempts = publish_log.select(
        "attempt_id", "title", "sku", "http_status", "listing_id"
    )
    status = attempt_status(col("http_status")).alias("status")
    return attempts.distinct().select(
        listing_key().alias("listing_key"), status, "listing_id"
    )


def summarize_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempt count, creation flag and created listing ID per ``listing_key``."""
    is_created = col("status") == "created"
    return attempts.groupBy("listing_key").agg(
        count("*").alias("earlier_attempts"),
        bool_or(is_created).alias("was_created"),
        F.min(when(is_created, col("listing_id"))).alias("earlier_listing_id"),
    )


def resolve_product_outcomes(
    products: DataFrame, history: Lookup, attempts: DataFrame
) -> DataFrame:
    """Resolve each product's outcome from this run's ``attempts`` and the prior ``history``.

    ``history`` holds the output of ``summarize_attempts``. An unsent product is either
    ``already_published`` or ``skipped`` as a duplicate of another product with the same key.
    """
    product_keys = products.select("listing_key", "product_id", "title", "sku")
    attempt_results = attempts.select(
        "product_id", "status", "listing_id", "error_text"
    )
    unsent_status = when(col("was_created"), "already_published").otherwise("skipped")
    return (
        lookup_join(product_keys, history, ["listing_key"], ["product_id"])
        .join(attempt_results, "product_id", "left")
        .withColumns(
            {
                "status": coalesce("status", unsent_status),
                "earlier_attempts": zeroifnull("earlier_attempts"),
            }
        )
        .drop("listing_key", "was_created")
    )


def outcome_counts() -> list[Column]:
    """Return aggregates that count total, processed and failed products from ``status``."""
    status = col("status")
    return [
        count(status).alias("total_products"),
        count_if(status == "created").alias("processed_count"),
        count_if(status.isin(*FAILED_STATUSES)).alias("failed_count"),
    ]


def with_result(counts: DataFrame, stage_error: Column) -> DataFrame:
    """Add the ``status_code``, ``message`` and JSON ``body`` returned to the caller of a run.

    Only a non-null ``stage_error`` fails the run; individual product failures do not.
    """
    message = format_string(SUCCESS_MESSAGE, "processed_count")
    success = to_json(
        struct(message.alias("message"), "total_products", "processed_count")
    )
    failure = to_json(struct(stage_error.alias("error")))
    return counts.withColumns(
        {
            "status_code": when(stage_error.isNull(), http.OK).otherwise(
                http.SERVER_ERROR
            ),
            "message": coalesce(stage_error, message),
            "body": when(stage_error.isNull(), success).otherwise(failure),
        }
    )


def dead_letters(publish_log: DataFrame) -> DataFrame:
    """Return products that were sent but never created, with the error from the last attempt."""
    status = attempt_status(col("http_status"))
    last_attempt = struct(
        col("run_id").alias("last_run_id"),
        status.alias("last_status"),
        col("error_text").alias("last_error"),
    )
    return (
        publish_log.drop("listing_id")
        .distinct()
        .groupBy("title", "sku")
        .agg(
            bool_or(status == "created").alias("was_created"),
            count("*").alias("attempts"),
            F.min("attempted_at").alias("first_attempt_at"),
            F.max("attempted_at").alias("last_attempt_at"),
            max_by(last_attempt, struct("attempted_at", "attempt_id")).alias("last"),
        )
        .where(~col("was_created"))
        .select(
            "title", "sku", "attempts", "first_attempt_at", "last_attempt_at", "last.*"
        )
    )


def _with_product_id(products: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` plus a ``product_id`` from an existing ID column, or else a row number."""
    for id_col in ("product_id", "row_id"):
        if id_col in products.columns:
            return products.select(
                col(id_col).cast("bigint").alias("product_id"), *columns
            )
    order_by = RECORD_ORDER if set(RECORD_ORDER) <= set(products.columns) else columns
    with_sort_key = products.select(struct(*order_by).alias("place"), *columns)
    return with_row_number(with_sort_key, ["place"], "product_id").select(
        "product_id", *columns
    )

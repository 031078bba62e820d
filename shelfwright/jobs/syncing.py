"""Sync the storefront with the catalog by creating, repricing and unpublishing listings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfwright.functions.columns import digest
from shelfwright.operators.storefront import plan_sync_requests
from shelfwright.operators.tasks import Handler, call_in_batches
from shelfwright.services.http import RateLimiter
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import try_create_listing, try_update_listing
from shelfwright.sources.ledger import portions, process_once


def sync_listings(
    products: DataFrame,
    publish_log: DataFrame,
    listings: DataFrame,
    services: Services,
    state_dir: str,
) -> DataFrame:
    """Send the requests from ``plan_sync_requests`` and return them with their outcomes.

    Each row has a ``status``, ``created_id`` and ``error_text``. Outcomes are committed
    incrementally to ``state_dir/requests``. Reuse the same directory to resume an interrupted run,
    and use a new one for each new ``listings`` export.
    """
    if services.storefront is None:
        raise ValueError("syncing needs a storefront")

    def send_batches(pending: DataFrame) -> list[DataFrame]:
        batches = portions(pending, "request", services.commits_for)
        return [_send_requests(batch, services) for batch in batches]

    request_key = digest("action", "listing_key", col("listing_id").cast("string"))
    requests = plan_sync_requests(products, publish_log, listings).withColumn(
        "request", request_key
    )
    return process_once(requests, "request", send_batches, f"{state_dir}/requests")


def _send_requests(requests: DataFrame, services: Services) -> DataFrame:
    storefront = services.storefront
    tasks = services.tasks

    def send_request(listing_key: str, listing_id: int | None, body: str) -> tuple:
        if listing_id is None:
            return try_create_listing(storefront, json.loads(body), listing_key)
        return try_update_listing(storefront, listing_id, json.loads(body))

    def make_handler() -> Handler:
        rate_limiter = RateLimiter(storefront.requests_per_minute, tasks)
        return lambda batch: [
            send_request(**kwargs) for kwargs in rate_limiter.paced(batch)
        ]

    call_args = struct("listing_key", "listing_id", "body")
    calls = (
        services.share_out(requests, "request")
        .withColumn("call", call_args)
        .drop("body")
    )
    output_schema = "created_id bigint, error_text string, status string"
    return call_in_batches(calls, "call", output_schema, make_handler)

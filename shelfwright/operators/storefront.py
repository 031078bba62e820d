"""Reconcile the live storefront against the catalog and the logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from shelfwright.functions.json_text import to_json_with_nulls
from shelfwright.functions.listings import (
    first_price_text,
    listed,
    listed_price,
    listing,
    listing_key,
    prices_match,
    variants,
)
from shelfwright.functions.numbers import plain_decimal
from shelfwright.functions.products import clean_vendor, is_valid_price
from shelfwright.functions.times import add_duration
from shelfwright.operators.dedup import keep_first
from shelfwright.operators.ordered import as_of_join
from shelfwright.operators.skew import lookup_join
from shelfwright.services.http import CREATED, OK
from shelfwright.workspace import materialize

# Listings have no SKU, so this is the only key that joins them to each other and to products.
LISTING_IDENTITY = ("title", "vendor")


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Map each duplicate titled listing to the one to keep, preferring published, then oldest."""
    titled = listings.where(col("title") != "").withColumn(
        "price", first_price_text(col("variants"))
    )
    sort_key = struct(~col("published").eqNullSafe(True), "created_at", "listing_id")
    groups = (
        titled.groupBy(*LISTING_IDENTITY)
        .agg(
            min_by(struct("listing_id", "price"), sort_key).alias("kept"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        lookup_join(
            titled, groups, LISTING_IDENTITY, ["listing_id"], "inner", nulls_match=True
        )
        .where(col("listing_id") != col("kept.listing_id"))
        .select(
            "listing_id",
            col("kept.listing_id").alias("keep_listing_id"),
            "copies",
            col("price").eqNullSafe(col("kept.price")).alias("same_price"),
        )
    )


def reconcile(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Label each title and vendor as ``in_sync``, ``missing``, ``orphan`` or ``price_differs``."""
    key_cols = [listed(column) for column in LISTING_IDENTITY]
    catalog = keep_first(
        products.select(*key_cols, "product_id", "price"),
        LISTING_IDENTITY,
        ["product_id"],
    )
    published = listings.where("published").select(
        *key_cols, "listing_id", listed_price(col("variants")).alias("listed_price")
    )
    joined = lookup_join(
        published, catalog, LISTING_IDENTITY, ["listing_id"], nulls_match=True
    )
    is_price_match = prices_match(col("listed_price"), col("price")).eqNullSafe(True)
    is_matched = col("listing_id").isNotNull() & col("product_id").isNotNull()
    state = (
        when(col("product_id").isNull(), "orphan")
        .when(col("listings") == 0, "missing")
        .when(col("wrong_prices") > 0, "price_differs")
        .otherwise("in_sync")
    )
    return (
        joined.unionByName(catalog, allowMissingColumns=True)
        .groupBy(*LISTING_IDENTITY)
        .agg(
            F.min("product_id").alias("product_id"),
            count("listing_id").alias("listings"),
            count_if(is_matched & ~is_price_match).alias("wrong_prices"),
        )
        .withColumn("state", state)
    )


def plan_sync_requests(
    products: DataFrame, publish_log: DataFrame, listings: DataFrame
) -> DataFrame:
    """Plan the requests that give the first product per title and SKU one correct, live listing.

    Each listing is linked to the product in its first logged creation; unlinked listings are left
    unchanged. A product's oldest published listing is kept, and gets a ``reprice`` request if the
    product has a valid price that differs from the listed one. Its other published listings get
    ``unpublish`` requests. A product gets a ``create`` request unless a listing is linked to it or
    matches its title and vendor. ``body`` holds the JSON payload.
    """
    created = publish_log.where(col("http_status") == CREATED)
    first_key = min_by(listing_key(), "attempt_id").alias("listing_key")
    listing_keys = created.groupBy("listing_id").agg(first_key).hint("merge")
    listing_details = listings.select(
        "listing_id", "created_at", "published", "variants"
    )
    linked_listings = materialize(listing_details.join(listing_keys, "listing_id"))
    sort_key = when(col("published"), struct("created_at", "listing_id"))
    live_listings = linked_listings.groupBy("listing_key").agg(
        min_by(struct("listing_id", "variants"), sort_key).alias("live"),
        lit(True).alias("owns"),
    )
    keyed_products = products.withColumn("listing_key", listing_key())
    deduplicated = keep_first(keyed_products, ["listing_key"], ["product_id"])
    catalog = materialize(
        deduplicated.join(live_listings.hint("merge"), "listing_key", "left")
    )

    def build_requests(
        df: DataFrame, action: str, listing_id: Column, price: Column, body: Column
    ):
        metadata = {
            "listing_id": listing_id,
            "action": lit(action),
            "price_sent": price,
        }
        columns = {**metadata, "body": to_json_with_nulls(body)}
        return df.withColumns(columns).select("product_id", "listing_key", *columns)

    price = col("price")
    null = lit(None)
    live_id = col("live.listing_id")
    price_text = plain_decimal(price)
    live_variants = col("live.variants")
    identities = (
        listings.select(struct(*LISTING_IDENTITY).alias("name"))
        .distinct()
        .hint("merge")
    )
    matches_identity = col("name") == struct(*map(listed, LISTING_IDENTITY))
    missing = catalog.where(col("owns").isNull()).join(
        identities, matches_identity, "left_anti"
    )
    create_body = listing(col("description"), price)
    create_requests = build_requests(missing, "create", null, price_text, create_body)

    is_price_match = prices_match(listed_price(live_variants), price).eqNullSafe(True)
    mispriced = catalog.where(
        live_id.isNotNull() & is_valid_price(price) & ~is_price_match
    )
    other_variants = coalesce(
        F.filter(live_variants, lambda _, index: index > 0), array()
    )
    reprice_body = struct(concat(variants(price), other_variants).alias("variants"))
    reprice_requests = build_requests(
        mispriced, "reprice", live_id, price_text, reprice_body
    )

    canonical_ids = catalog.select(
        "listing_key", "product_id", live_id.alias("live_id")
    ).dropna()
    matched = lookup_join(
        linked_listings, canonical_ids, ["listing_key"], ["listing_id"], "inner"
    )
    duplicates = matched.where(col("published") & (col("listing_id") != col("live_id")))
    unpublish_body = struct(lit(False).alias("published"))
    unpublish_requests = build_requests(
        duplicates, "unpublish", col("listing_id"), null, unpublish_body
    )
    return create_requests.union(reprice_requests).union(unpublish_requests)


def audit_listing_prices(
    publish_log: DataFrame, feed: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare each created listing's price with the supplier price as of the publish attempt."""
    created = publish_log.where(col("http_status") == CREATED)
    attempts = created.select(
        "attempt_id", "sku", "attempted_at", "listing_id"
    ).distinct()
    listed_prices = listings.select(
        "listing_id", listed_price(col("variants")).alias("listed_price")
    )
    feed_prices = feed.where(is_valid_price(col("price"))).select(
        "sku",
        "received_at",
        col("row_id").alias("feed_row_id"),
        col("price").alias("feed_price"),
    )
    joined = lookup_join(
        attempts, listed_prices, ["listing_id"], ["attempt_id"], census=created
    )
    return as_of_join(
        joined, feed_prices, ["sku"], "attempted_at", "received_at"
    ).select(
        "attempt_id",
        "sku",
        "feed_row_id",
        "feed_price",
        "listed_price",
        prices_match(col("feed_price"), col("listed_price")).alias("agrees"),
    )


def find_unconfirmed_listings(
    publish_log: DataFrame,
    listings: DataFrame,
    tolerance: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Match listings missing from the publish log to the unacknowledged attempts that created them.

    The match is the latest attempt with the same title and no response, if it was sent at most
    ``tolerance`` before the listing was created. Storefront timestamps are truncated to seconds.
    """
    logged_ids = publish_log.select("listing_id").dropna().distinct()
    unlogged_listings = listings.join(logged_ids, "listing_id", "left_anti").select(
        "listing_id",
        listed("title"),
        "created_at",
        add_duration("created_at", timedelta(seconds=1)).alias("sent_by"),
    )
    unacknowledged = publish_log.where(col("http_status").isNull()).select(
        listed("title"), "attempted_at", "attempt_id", "run_id", "sku"
    )
    return (
        as_of_join(
            unlogged_listings, unacknowledged, ["title"], "sent_by", "attempted_at"
        )
        .where(col("created_at") <= add_duration("attempted_at", tolerance))
        .drop("sent_by")
    )


def build_unconfirmed_history(publish_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Convert ``find_unconfirmed_listings`` output to publish history to prevent duplicates."""
    unconfirmed = find_unconfirmed_listings(publish_log, listings).select(
        "attempt_id", "listing_id"
    )
    unacknowledged = publish_log.where(col("http_status").isNull())
    keys = unacknowledged.select(
        "attempt_id", listing_key().alias("listing_key")
    ).distinct()
    status = lit("created").alias("status")
    return unconfirmed.join(keys, "attempt_id").select(
        "listing_key", status, "listing_id"
    )


def publish_funnel(
    products: DataFrame, calls: DataFrame, publish_log: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count each vendor's products per funnel stage: answered, attempted, created and live."""
    published = listings.where("published").select("listing_id", "published")
    was_created = col("http_status") == CREATED
    attempts = lookup_join(
        publish_log, published, ["listing_id"], ["attempt_id"]
    ).select(
        "sku",
        lit(True).alias("attempted"),
        was_created.alias("created"),
        (was_created & col("published")).alias("live"),
    )
    responses = calls.where(col("http_status") == OK).select(
        "sku", lit(True).alias("answered")
    )
    stages = ("answered", "attempted", "created", "live")
    stage_flags = (
        attempts.unionByName(responses, allowMissingColumns=True)
        .groupBy("sku")
        .agg(*(bool_or(stage).alias(stage) for stage in stages))
    )
    return (
        lookup_join(products, stage_flags, ["sku"], ["product_id"])
        .groupBy(clean_vendor("vendor").alias("vendor"))
        .agg(
            count("*").alias("products"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
    )

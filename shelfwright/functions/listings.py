"""Expressions for storefront listing payloads and publish statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, struct, when

from shelfwright.functions.columns import digest
from shelfwright.functions.numbers import is_finite, parse_decimal, plain_decimal
from shelfwright.record import PRODUCT_KEY
from shelfwright.services import http

# Listing defaults for null product values.
LISTING_DEFAULTS = {
    "title": "Untitled Product",
    "vendor": "Default Vendor",
    "product_type": "General",
    "tags": "",
}

# The storefront stores two decimal places, so prices within this tolerance are considered equal.
PRICE_TOLERANCE = 0.005


def listed(column: str) -> Column:
    """Return a product column with nulls replaced by its listing default."""
    return coalesce(column, lit(LISTING_DEFAULTS[column])).alias(column)


def variants(price: Column) -> Column:
    """Build a listing's single-element variants array, with the price as a string."""
    return array(struct(plain_decimal(price).alias("price")))


def listing(body_html: Column, price: Column | None) -> Column:
    """Build a product's listing struct, omitting variants if ``price`` is None."""
    fields = [
        listed("title"),
        body_html.alias("body_html"),
        listed("vendor"),
        listed("product_type"),
        listed("tags"),
        lit(True).alias("published"),
    ]
    if price is not None:
        fields.append(variants(price).alias("variants"))
    return struct(*fields)


def listing_key() -> Column:
    """Return a product's idempotency key, stable across runs for the same title and sku."""
    return digest(*PRODUCT_KEY)


def first_price_text(listing_variants: Column) -> Column:
    """Return the first variant's price string, or null if there is none."""
    return get(listing_variants, 0)["price"]


def listed_price(listing_variants: Column) -> Column:
    """Parse the first variant's price, returning null if it is missing, invalid or non-finite."""
    price = parse_decimal(first_price_text(listing_variants))
    return when(is_finite(price), price)


def prices_match(left: Column, right: Column) -> Column:
    """True if prices are within tolerance; false if either is non-finite; null on null input."""
    return F.abs(left - right) <= PRICE_TOLERANCE


def attempt_status(http_status: Column) -> Column:
    """Map an HTTP status to ``created``, ``rejected`` or ``error``. No response is an error."""
    return (
        when(http_status == http.CREATED, "created")
        .when(http_status == http.UNPROCESSABLE_ENTITY, "rejected")
        .otherwise("error")
    )

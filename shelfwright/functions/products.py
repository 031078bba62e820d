"""Cleaning expressions for product columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan, trim, when

from shelfwright.functions.text import default_if_empty

# Defaults for missing values in the clean catalog.
UNKNOWN_VENDOR = "Unknown Vendor"
DEFAULT_PRODUCT_TYPE = "General"
DEFAULT_FEATURES = "High-quality product with excellent features"


def clean_vendor(vendor: Column | str) -> Column:
    """Trim the vendor, falling back to the default if the result is null or empty."""
    return default_if_empty(trim(vendor), UNKNOWN_VENDOR)


def clean_type(product_type: Column | str) -> Column:
    """Trim the product type, falling back to the default if the result is null or empty."""
    return default_if_empty(trim(product_type), DEFAULT_PRODUCT_TYPE)


def stated_type(product_type: Column | str) -> Column:
    """Return the trimmed product type, or null if it is missing, empty or the default."""
    trimmed = trim(product_type)
    return when(~trimmed.isin("", DEFAULT_PRODUCT_TYPE), trimmed)


def is_missing_or_nonpositive_price(price: Column) -> Column:
    """True for the prices that cleaning replaces: null, NaN, zero and negative. Never null."""
    return price.isNull() | isnan(price) | (price <= 0)


def clean_price(price: Column) -> Column:
    """Replace missing or non-positive prices with 0.0."""
    return when(is_missing_or_nonpositive_price(price), 0.0).otherwise(price)


def is_valid_price(price: Column) -> Column:
    """True for finite, positive prices, which are safe to compare and average."""
    return (price > 0) & (price < math.inf)

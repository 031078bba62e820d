"""Clean raw product rows for the catalog. Deduplication is the only step that drops rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from shelfwright.functions.numbers import parse_decimal
from shelfwright.functions.products import (
    DEFAULT_PRODUCT_TYPE,
    DEFAULT_FEATURES,
    UNKNOWN_VENDOR,
    clean_price,
)
from shelfwright.functions.text import default_if_empty, strip_white_space
from shelfwright.operators.dedup import keep_any, keep_first
from shelfwright.record import CORE, PRODUCT_KEY, RecordContract

TRIMMED_COLUMNS = ("title", "vendor", "product_type", "tags")


def conform_columns(rows: DataFrame, contract: RecordContract = CORE) -> DataFrame:
    """Normalize the case of contract column names, and add missing columns as typed nulls."""
    renames = {
        column: column.lower()
        for column in rows.columns
        if column.lower() in contract.names
    }
    missing_columns = {
        field.name: lit(None).cast(field.spark_type)
        for field in contract
        if field.name not in renames.values()
    }
    return rows.withColumnsRenamed(renames).withColumns(missing_columns)


def trim_text(
    rows: DataFrame,
    columns: Sequence[str] = TRIMMED_COLUMNS,
    all_white_space: bool = False,
) -> DataFrame:
    """Trim spaces, or all Unicode whitespace, from both ends of ``columns``."""
    trim = strip_white_space if all_white_space else F.trim
    return rows.withColumns({column: trim(col(column)) for column in columns})


def default_vendor(rows: DataFrame, default: str = UNKNOWN_VENDOR) -> DataFrame:
    """Replace a null or empty vendor with ``default``."""
    return rows.withColumn("vendor", default_if_empty(col("vendor"), default))


def default_product_type(
    rows: DataFrame, default: str = DEFAULT_PRODUCT_TYPE
) -> DataFrame:
    """Replace a null or empty product type with ``default``."""
    return rows.withColumn(
        "product_type", default_if_empty(col("product_type"), default)
    )


def coerce_price(rows: DataFrame) -> DataFrame:
    """Cast the price to double. Missing or unparseable values become 0.0."""
    price = col("price")
    is_string = isinstance(rows.schema["price"].dataType, StringType)
    numeric_price = parse_decimal(price) if is_string else price.cast("double")
    return rows.withColumn("price", coalesce(numeric_price, lit(0.0)))


def clamp_price(rows: DataFrame) -> DataFrame:
    """Set null, NaN and negative prices to 0.0."""
    return rows.withColumn("price", clean_price(col("price")))


def derive_features(rows: DataFrame, default: str = DEFAULT_FEATURES) -> DataFrame:
    """Set the prompt input ``features`` to the description, or to ``default`` if it is null."""
    return rows.withColumn("features", coalesce("description", lit(default)))


def clean_values(rows: DataFrame) -> DataFrame:
    """Apply all row-level cleaning rules. Supports streaming DataFrames."""
    return (
        rows.transform(conform_columns)
        .transform(trim_text)
        .transform(default_vendor)
        .transform(default_product_type)
        .transform(coerce_price)
        .transform(clamp_price)
        .transform(derive_features)
    )


def clean_products(
    feed: DataFrame,
    order_by: Sequence[str] = (),
    strict: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by title and sku, then clean the values. Extra columns pass through.

    Keeps the first row by ``order_by``, or an arbitrary row if no order is given. Keys are compared
    before trimming, so titles that differ only in padding are both kept. With ``strict``, all
    leading and trailing whitespace is stripped first, including from the sku, so such rows count
    as duplicates. ``count_as`` names an optional column with the number of feed rows per product.
    """
    rows = conform_columns(feed)
    if strict:
        rows = trim_text(rows, ("sku", *TRIMMED_COLUMNS), all_white_space=True)
    if order_by:
        return clean_values(keep_first(rows, PRODUCT_KEY, order_by, count_as))
    return clean_values(keep_any(rows, PRODUCT_KEY, count_as))

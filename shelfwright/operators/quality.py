"""Data quality metrics for supplier feeds and cleaning rules. Input data is never modified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from shelfwright.functions.columns import any_of
from shelfwright.functions.products import (
    clean_price,
    clean_type,
    clean_vendor,
    is_missing_or_nonpositive_price,
)
from shelfwright.functions.text import is_null_or_empty, is_padded
from shelfwright.functions.times import to_micros, micros_between
from shelfwright.operators.cleaning import TRIMMED_COLUMNS
from shelfwright.record import PRODUCT, PRODUCT_KEY, FieldType

SUMMARY_COLUMNS = ("title", "vendor", "product_type", "price")
TEXT_COLUMNS = tuple(field.name for field in PRODUCT if field.kind is FieldType.TEXT)


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or empty."""
    return df.where(is_null_or_empty(col(column)))


def find_incomplete_products(feed: DataFrame) -> DataFrame:
    """Return the rows missing a title or vendor, with a flag for each missing field."""
    flags = {
        f"missing_{column}": is_null_or_empty(col(column))
        for column in ("title", "vendor")
    }
    return feed.where(any_of(flags.values())).withColumns(flags)


def project_summary(products: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the human-readable product summary columns."""
    return products.select(*leading_cols, *SUMMARY_COLUMNS)


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if it is omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def row_count(products: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``total_products``."""
    return products.agg(F.count("*").alias("total_products"))


def quality_counts() -> list[Column]:
    """Return the quality report aggregates, for use with either ``agg`` or ``observe``."""
    return [
        F.count("*").alias("total_products"),
        count_if(is_null_or_empty(col("title"))).alias("missing_titles"),
        count_if(is_null_or_empty(col("vendor"))).alias("missing_vendors"),
    ]


def with_warning(counts: DataFrame) -> DataFrame:
    """Add ``has_warning`` to rows of ``quality_counts``."""
    return counts.withColumn(
        "has_warning", col("missing_titles") + col("missing_vendors") > 0
    )


def quality_report(products: DataFrame) -> DataFrame:
    """Return a single row with the quality counts and ``has_warning`` for a raw or clean table."""
    return with_warning(products.agg(*quality_counts()))


def build_quality_report(feed: DataFrame) -> DataFrame:
    """Compute quality counts for the feed (``raw``) and its products (``clean``) in one pass."""
    products = feed.groupBy(*PRODUCT_KEY).agg(*quality_counts())

    def build_stage_row(
        name: str, total: Column, titles: Column, vendors: Column
    ) -> Column:
        counts = {
            "total_products": total,
            "missing_titles": titles,
            "missing_vendors": vendors,
        }
        metrics = (
            zeroifnull(count).cast("bigint").alias(key) for key, count in counts.items()
        )
        return struct(lit(name).alias("stage"), *metrics)

    raw = build_stage_row(
        "raw",
        F.sum("total_products"),
        F.sum("missing_titles"),
        F.sum("missing_vendors"),
    )
    # Cleaning fills in a default vendor, so none are missing afterwards.
    clean = build_stage_row(
        "clean", F.count("*"), count_if(is_null_or_empty(trim("title"))), lit(0)
    )
    return with_warning(
        products.agg(array(raw, clean).alias("both")).select(inline("both"))
    )


def audit_cleaning_rules(feed: DataFrame) -> DataFrame:
    """Return the count and share of rows affected by each cleaning rule.

    The ``duplicate_dropped`` share is relative to all feed rows; the others are relative to the
    deduplicated rows.
    """
    price = col("price")
    description = col("description")
    features = col("features")
    rules = {
        **{f"{column}_trimmed": is_padded(col(column)) for column in TRIMMED_COLUMNS},
        "vendor_defaulted": is_null_or_empty(trim("vendor")),
        "product_type_defaulted": is_null_or_empty(trim("product_type")),
        "price_zeroed": is_missing_or_nonpositive_price(price) & ~price.eqNullSafe(0.0),
        "features_defaulted": description.isNull(),
        "features_overwritten": features.isNotNull()
        & ~features.eqNullSafe(description),
    }
    # Evaluate the rules map-side so that boolean flags are shuffled instead of text columns.
    deduplicated = feed.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("copies"),
        *(min_by(condition, "row_id").alias(rule) for rule, condition in rules.items()),
    )

    def build_audit_row(rule: str, affected: Column, total: Column) -> Column:
        share = try_divide(affected, total).alias("share")
        return struct(lit(rule).alias("rule"), affected.alias("rows_affected"), share)

    feed_row_count = zeroifnull(F.sum("copies"))
    audit_rows = array(
        build_audit_row(
            "duplicate_dropped", feed_row_count - F.count("*"), feed_row_count
        ),
        *(build_audit_row(rule, count_if(rule), F.count("*")) for rule in rules),
    )
    return deduplicated.agg(audit_rows.alias("lines")).select(inline("lines"))


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Find products whose duplicates conflict after cleaning, so it matters which row is kept."""
    cleaned = feed.select(
        *PRODUCT_KEY,
        clean_vendor("vendor").alias("vendor"),
        clean_type("product_type").alias("product_type"),
        clean_price(col("price")).alias("price"),
        "description",
    )
    distinct_counts = {
        "vendor_values": count_distinct("vendor"),
        "type_values": count_distinct("product_type"),
        "price_values": count_distinct("price"),
        "description_values": count_distinct("description")
        + F.max(col("description").isNull().cast("int")),
    }
    return (
        cleaned.groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("copies"),
            *(count.alias(name) for name, count in distinct_counts.items()),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(greatest(*distinct_counts) > 1)
    )


def build_vendor_scorecard(
    feed: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each vendor's failure count per quality check and share of rows passing all checks."""
    delay = zeroifnull(micros_between("updated_at", "received_at"))
    violations = {
        "missing_titles": is_null_or_empty(trim("title")),
        "missing_skus": is_null_or_empty(trim("sku")),
        "bad_prices": is_missing_or_nonpositive_price(col("price")),
        "late_rows": delay > to_micros(late_after),
    }
    flagged = feed.select(
        clean_vendor("vendor").alias("vendor"),
        "drop_id",
        struct(*PRODUCT_KEY).alias("product"),
        *(condition.alias(name) for name, condition in violations.items()),
    )
    return flagged.groupBy("vendor").agg(
        F.count("*").alias("raw_rows"),
        count_distinct("drop_id").alias("drops"),
        count_distinct("product").alias("products"),
        *(count_if(name).alias(name) for name in violations),
        (count_if(~any_of(map(col, violations))) / F.count("*")).alias("sound_share"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Profile each text column: null, empty, padded and distinct counts, lengths and top value."""
    frequencies = df.unpivot([], list(columns), "column_name", "value")
    frequencies = frequencies.groupBy("column_name", "value").count()
    # Add a zero-count placeholder per column so that an empty table still produces a profile.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(when(value != "", struct((-count).alias("rarity"), value)))
    total_length = F.sum(length(value) * count)
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(is_padded(value)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            try_divide(total_length, count_where(value.isNotNull())).alias(
                "mean_length"
            ),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )

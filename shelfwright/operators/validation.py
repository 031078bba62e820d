"""Validation of typed rows and JSON records against a record contract."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    concat,
    count,
    explode,
    get_json_object,
    inline_outer,
    is_variant_null,
    lit,
    map_keys,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from shelfwright.functions.columns import named
from shelfwright.functions.json_text import json_type, parse_json_object
from shelfwright.functions.rules import (
    TYPE_MISMATCHES_COLUMN,
    Check,
    typed_value_or_null,
    field_checks,
    try_cast_variant,
    try_cast_text,
    violation,
    violations,
)
from shelfwright.operators.skew import lookup_join, repartition_small_scan
from shelfwright.record import PRODUCT, PRODUCT_KEY, Field, FieldType, RecordContract

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def build_column_checks(
    df: DataFrame, contract: RecordContract = PRODUCT
) -> list[Check]:
    """Build the contract's checks for typed or string columns, treating missing columns as null.

    A field listed in the ``misfits`` column violates the ``type`` rule.
    """
    dtypes, checks = dict(df.dtypes), []
    for field in contract:
        value = col(field.name) if field.name in dtypes else lit(None)
        is_string = dtypes.get(field.name) == "string"
        cast_value = (
            try_cast_text(field, value)
            if is_string
            else value.try_cast(field.spark_type)
        )
        has_mismatch = (
            col(TYPE_MISMATCHES_COLUMN)[field.name].isNotNull()
            if TYPE_MISMATCHES_COLUMN in dtypes
            else lit(False)
        )
        typed_value = when(~has_mismatch, typed_value_or_null(field, cast_value))
        checks += field_checks(field, value.isNotNull() | has_mismatch, typed_value)
    return checks


def check_rows(df: DataFrame, contract: RecordContract = PRODUCT) -> DataFrame:
    """Run row-level checks and add the ``violations`` and ``route`` columns."""
    return _with_route(
        df.withColumn("violations", violations(build_column_checks(df, contract)))
    )


def find_row_violations(
    df: DataFrame,
    id_column: str,
    contract: RecordContract = PRODUCT,
    rules: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per ``(id_column, field, rule)`` violation, optionally limited to ``rules``.

    A non-null value in an undeclared column other than ``id_column`` violates the ``unknown`` rule.
    """
    undeclared_columns = (
        column for column in df.columns if column not in (id_column, *contract.names)
    )
    checks = build_column_checks(df, contract)
    checks += [
        Check(column, "unknown", named(column).isNotNull())
        for column in undeclared_columns
    ]
    selected_checks = [
        check for check in checks if rules is None or check.rule in rules
    ]
    return _explode_violations(
        df.withColumn("violations", violations(selected_checks)), id_column
    )


def find_duplicate_skus(products_df: DataFrame) -> DataFrame:
    """Return non-null SKUs shared by multiple products, with the count in ``products_with_sku``."""
    return (
        products_df.dropna(subset="sku")
        .groupBy("sku")
        .agg(count("*").alias("products_with_sku"))
        .where(col("products_with_sku") > 1)
    )


def find_sku_violations(products_df: DataFrame, id_column: str) -> DataFrame:
    """Return one ``unique`` rule violation for each product with a duplicate SKU."""
    duplicates_df = lookup_join(
        products_df, find_duplicate_skus(products_df), ["sku"], [id_column], "inner"
    )
    return duplicates_df.select(
        id_column, lit("sku").alias("field"), lit("unique").alias("rule")
    )


def sku_conflicts(feed_df: DataFrame) -> DataFrame:
    """Return products that share a SKU, with product and distinct title counts for that SKU.

    A single distinct title means the titles differ only in leading or trailing spaces.
    """
    products_df = (
        feed_df.dropna(subset="sku")
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", "sku", trim("title").alias("title"))
    )
    conflicts_df = (
        products_df.groupBy("sku", "title")
        .count()
        .groupBy("sku")
        .agg(
            F.sum("count").alias("products_with_sku"),
            count("*").alias("distinct_titles"),
        )
        .where(col("products_with_sku") > 1)
    )
    return lookup_join(
        products_df, conflicts_df, ["sku"], ["row_id"], "inner", census=feed_df
    )


def check_catalog(
    products_df: DataFrame, id_column: str, contract: RecordContract = PRODUCT
) -> DataFrame:
    """Run row-level and SKU uniqueness checks and add the ``violations`` and ``route`` columns."""
    joined_df = lookup_join(
        products_df, find_duplicate_skus(products_df), ["sku"], [id_column]
    )
    unique_check = Check("sku", "unique", col("products_with_sku").isNotNull())
    all_violations = violations(
        [*build_column_checks(products_df, contract), unique_check]
    )
    return _with_route(
        joined_df.withColumn("violations", all_violations).drop("products_with_sku")
    )


def check_json(records_df: DataFrame, contract: RecordContract = PRODUCT) -> DataFrame:
    """Validate each JSON ``payload`` and add its declared fields, ``violations`` and ``route``.

    Fields that are missing, JSON null or of the wrong type become null. A payload that is not a
    JSON object gets the single violation ``($, json)``. Supports streaming DataFrames.
    """
    members = col("_members")
    parsed_df = records_df.withColumn(
        "_members", parse_json_object(col("payload"))
    ).withColumns(
        {field.name: try_cast_variant(field, members[field.name]) for field in contract}
    )
    checks: list[Check] = []
    for field in contract:
        is_present = members[field.name].isNotNull() & ~is_variant_null(
            members[field.name]
        )
        checks += field_checks(field, is_present, col(field.name))
    unknown_field_violations = transform(
        array_except(map_keys(members), lit(list(contract.names))),
        lambda name: violation(name, "unknown"),
    )
    all_violations = when(members.isNull(), array(violation("$", "json"))).otherwise(
        concat(violations(checks), unknown_field_violations)
    )
    field_columns = (
        _cast_json_value(field, members).alias(field.name) for field in contract
    )
    return _with_route(
        parsed_df.select(
            *records_df.columns, *field_columns, all_violations.alias("violations")
        )
    )


def find_json_violations(
    records_df: DataFrame, contract: RecordContract = PRODUCT
) -> DataFrame:
    """Return one row per distinct ``(record_id, field, rule)`` violation in the JSON records."""
    return _explode_violations(
        check_json(repartition_small_scan(records_df), contract), "record_id"
    ).distinct()


def json_field_census(
    records_df: DataFrame, contract: RecordContract = PRODUCT
) -> DataFrame:
    """Return the record count and first and last seen times per top-level field and JSON type."""
    members_df = records_df.distinct().select(
        "received_at",
        explode(parse_json_object(col("payload"))).alias("field", "value"),
    )
    return members_df.groupBy("field", json_type(col("value")).alias("json_type")).agg(
        col("field").isin(*contract.names).alias("declared"),
        count("*").alias("record_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def format_violations(struct_field: str) -> Column:
    """Format the distinct fields or rules in ``violations`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(col("violations")[struct_field])), ",")


def _explode_violations(validated_df: DataFrame, id_column: str) -> DataFrame:
    # With an inner explode, Spark would first evaluate all checks in a filter to drop empty arrays.
    return validated_df.select(id_column, inline_outer("violations")).dropna(
        subset="rule"
    )


def _cast_json_value(field: Field, members: Column) -> Column:
    """Cast a validated JSON value to its storage type. Validation treats all numbers as doubles."""
    validated_value = col(field.name)
    if field.kind is FieldType.WHOLE_NUMBER:
        return when(validated_value.isNotNull(), members[field.name].try_cast("bigint"))
    if field.kind is FieldType.NUMBER:
        # The variant type drops the sign of zero, so re-parse zeros from the raw payload.
        signed_value = get_json_object("payload", f"$['{field.name}']").try_cast(
            "double"
        )
        return when(validated_value == 0, signed_value).otherwise(validated_value)
    return validated_value


def _with_route(validated_df: DataFrame) -> DataFrame:
    route = when(size("violations") == 0, ACCEPTED).otherwise(QUARANTINED)
    return validated_df.withColumn("route", route)

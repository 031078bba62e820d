"""Profiling of supplier CSV uploads: header layouts, column types and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from shelfwright.functions.columns import all_of
from shelfwright.functions.csv_text import parse_header, lower_all
from shelfwright.functions.numbers import (
    DECIMAL_PATTERN,
    is_bigint_text,
    is_flag_text,
    matches_pattern,
)
from shelfwright.functions.rules import TEXT_TYPE_VALIDATORS
from shelfwright.functions.times import micros_between
from shelfwright.operators.skew import lookup_join
from shelfwright.record import CORE, PRODUCT, RecordContract
from shelfwright.workspace import materialize


def summarize_header_layouts(
    files_df: DataFrame, contract: RecordContract = PRODUCT
) -> DataFrame:
    """Return one row per distinct lowercased header, with its missing and undeclared columns."""
    header_names = col("names")
    layouts_df = (
        files_df.select(
            lower_all(parse_header(col("content"))).alias("names"), "landed_at"
        )
        .groupBy(array_join(header_names, ",").alias("layout"))
        .agg(
            count("*").alias("file_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.min(header_names).alias("names"),
        )
    )
    missing_columns = array_except(lit(list(CORE.names)), header_names)
    undeclared_columns = F.filter(
        header_names, lambda name: ~name.isin(*contract.names)
    )
    required_checks = (
        array_contains(header_names, field.name) for field in contract if field.required
    )
    return layouts_df.withColumns(
        {
            "missing_columns": array_join(missing_columns, ","),
            "undeclared_columns": array_join(undeclared_columns, ","),
            "has_required": all_of(required_checks),
        }
    ).drop("names")


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that matches all non-empty values, per file and column."""
    value = col("value")
    cells_df = records_df.select(
        "*", posexplode("header").alias("place", "column_name")
    ).select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        when(col("record_no") > 0, get("fields", "place")).alias("value"),
    )
    type_checks = {
        "bigint": is_bigint_text(value),
        "double": matches_pattern(value, f"{DECIMAL_PATTERN}|NaN"),
        "boolean": is_flag_text(value),
    }
    candidate_types = (
        when(bool_and(when(value.isNotNull(), check)), name)
        for name, check in type_checks.items()
    )
    return cells_df.groupBy("file_id", "column_no", "column_name").agg(
        count(value).alias("value_count"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    )


def find_type_violations(
    records_df: DataFrame, contract: RecordContract = PRODUCT
) -> DataFrame:
    """Return one row per non-empty value that does not match its column's declared type."""
    typed_fields = [field for field in contract if field.kind in TEXT_TYPE_VALIDATORS]
    field_name = col("field")
    raw_value = col("raw_value")
    cells_df = (
        records_df.where(col("record_no") > 0)
        .select("*", posexplode("names").alias("place", "field"))
        .where(field_name.isin([field.name for field in typed_fields]))
        .withColumn("raw_value", get("fields", "place"))
        .select("file_id", "record_no", field_name, raw_value)
    )
    is_valid = coalesce(
        *(
            when(field_name == field.name, TEXT_TYPE_VALIDATORS[field.kind](raw_value))
            for field in typed_fields
        )
    )
    return cells_df.where(raw_value.isNotNull() & ~is_valid)


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return non-empty duplicate files, each paired with the earliest file with the same content.

    Files are compared by SHA-256 digest, so their content is read once and never shuffled.
    """
    uploads_df = materialize(
        files_df.where(col("content") != "").select(
            "file_id", "path", "landed_at", sha2("content", 256).alias("digest")
        )
    )
    originals_df = (
        uploads_df.groupBy("digest")
        .agg(
            F.min(struct("landed_at", "file_id", "path")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    delay_micros = micros_between("original.landed_at", "landed_at")
    return (
        lookup_join(uploads_df, originals_df, ["digest"], ["file_id"], "inner")
        .where(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            col("original.file_id").alias("original_file_id"),
            floor(delay_micros / 1_000_000).alias("delay_seconds"),
            (col("path") == col("original.path")).alias("same_path"),
        )
    )

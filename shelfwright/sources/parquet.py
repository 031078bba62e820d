"""Overwrite, validate and mirror Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from shelfwright.functions.columns import nulls
from shelfwright.sources.storage import Folder

# Bucket name used in sample configs. A mirror location that still uses it is treated as unset.
PLACEHOLDER_BUCKET = "your-bucket-name"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or does not have the expected row count."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select(*nulls(schema)).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_page: int | None = None,
) -> DataFrame:
    """Overwrite everything at ``path`` with ``df`` and return the written table.

    A page is the smallest unit a filtered scan can skip, and holds up to 20,000 rows by default.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if rows_per_page:
        writer = writer.option("parquet.page.row.count.limit", rows_per_page)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table_verified(df: DataFrame, path: str) -> DataFrame:
    """Run ``replace_table`` and raise if the row counts written and read back differ."""
    observation = Observation()
    table = replace_table(df.observe(observation, count("*").alias("rows")), path)
    require_complete(df.sparkSession, path, observation.get["rows"])
    return table


def check_row_count(spark: SparkSession, path: str, expected_rows: int) -> DataFrame:
    """Return one row comparing ``row_count`` to ``expected_rows``; raise if there is no table."""
    if not Folder(spark, path).exists():
        raise IncompleteTableError(f"there is no table at {path}")
    # With an empty read schema, Spark gets the count from the Parquet footers.
    count_df = (
        spark.read.schema(StructType()).parquet(path).agg(count("*").alias("row_count"))
    )
    expected = lit(expected_rows).cast("bigint")
    return count_df.withColumns(
        {"expected_rows": expected, "ok": col("row_count") == expected}
    )


def require_complete(spark: SparkSession, path: str, expected_rows: int) -> None:
    """Raise unless the table at ``path`` exists and has ``expected_rows`` rows."""
    result = check_row_count(spark, path, expected_rows).first()
    if not result.ok:
        raise IncompleteTableError(
            f"{path} holds {result.row_count} rows, not {expected_rows}"
        )


def is_configured(location: str | None) -> bool:
    """Return False if the location is None, blank or still uses the placeholder bucket."""
    location = (location or "").strip()
    return bool(location) and PLACEHOLDER_BUCKET not in (
        location,
        urlsplit(location).netloc,
    )


def require_non_overlapping_paths(spark: SparkSession, *locations: str | None) -> None:
    """Raise if configured locations overlap, since overwriting a parent deletes nested data."""
    folders = [
        Folder(spark, location) for location in locations if is_configured(location)
    ]
    for left, right in combinations(folders, 2):
        if left.overlaps(right):
            raise ValueError(f"{left.path} and {right.path} must not overlap")


def mirror_table(table: DataFrame, location: str | None) -> DataFrame | None:
    """Overwrite the mirror with a committed table and return it, or None if not configured.

    Pass the table as read back from storage, not its source plan, so both copies are identical.
    """
    return replace_table(table, location) if is_configured(location) else None

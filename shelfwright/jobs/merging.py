"""Merge incoming records into the product table by SKU.

Each feed merge writes a new ``version=N`` directory, and readers use the latest committed version.
The previous version therefore stays readable during a merge and after an interrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from shelfwright.functions.text import is_null_or_empty
from shelfwright.operators.catalog import get_latest_per_sku, union_product_versions
from shelfwright.operators.channels import union_channels, merge_latest_fields
from shelfwright.operators.cleaning import clean_values
from shelfwright.sources.parquet import IncompleteTableError, replace_table
from shelfwright.sources.storage import Folder
from shelfwright.workspace import materialize


@dataclass(frozen=True)
class MergeResult:
    """Output of a merge: one product per SKU, and the rows with no SKU to merge on."""

    products: DataFrame
    without_sku: DataFrame


def merge_feed(existing: DataFrame, feed: DataFrame, output: str) -> MergeResult:
    """Upsert a feed into a new version of the product table, keeping the latest row per SKU.

    Feed rows are cleaned; existing rows are left unchanged. ``existing`` may be the result of
    ``read_current_products`` on the same output path.
    """
    version_path = (
        f"{output}/version={_current_version(existing.sparkSession, output) + 1}"
    )
    versions = union_product_versions(existing.drop("action"), clean_values(feed))
    is_missing_sku = is_null_or_empty(col("sku"))
    without_sku = replace_table(
        versions.where(is_missing_sku), f"{version_path}/without_sku"
    )
    (id_offset,) = versions.agg(
        zeroifnull(F.max("product_id") - F.min("row_id") + 1)
    ).first()
    products = get_latest_per_sku(versions.where(~is_missing_sku), id_offset)
    # Write the products last, because committing them makes this version current.
    return MergeResult(replace_table(products, f"{version_path}/products"), without_sku)


def merge_channels(
    feed: DataFrame, csv_files: DataFrame, json_records: DataFrame, output: str
) -> MergeResult:
    """Merge feed, CSV and JSON records with ``merge_latest_fields``, overwriting ``output/products``.

    Records without a SKU and unparseable payloads overwrite ``output/without_sku``.
    """
    records = materialize(union_channels(feed, csv_files, json_records))
    invalid = records.where(is_null_or_empty(col("sku")))
    without_sku = replace_table(invalid, f"{output}/without_sku")
    return MergeResult(
        replace_table(merge_latest_fields(records), f"{output}/products"), without_sku
    )


def read_current_products(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed version of the product table."""
    version = _current_version(spark, output)
    if not version:
        raise IncompleteTableError(f"no merge has finished in {output}")
    return spark.read.parquet(f"{output}/version={version}/products")


def _current_version(spark: SparkSession, output: str) -> int:
    folder = Folder(spark, output)
    versions_desc = reversed(folder.numbered("version="))
    return next(
        (n for n in versions_desc if folder.is_committed(f"version={n}/products")), 0
    )

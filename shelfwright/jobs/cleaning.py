"""Cleaning job: load a feed table or raw CSV files into the clean table and its mirror."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from shelfwright.operators.cleaning import clean_products
from shelfwright.operators.quality import preview, project_summary, quality_counts
from shelfwright.sources import csv
from shelfwright.sources.parquet import (
    mirror_table,
    replace_table,
    require_non_overlapping_paths,
    require_complete,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanTable:
    """A clean table read back from storage, with the metrics observed during the write."""

    rows: DataFrame
    raw_rows: int
    total_products: int
    missing_titles: int
    missing_vendors: int


def clean_feed(
    feed: DataFrame,
    output: str,
    mirror: str | None = None,
    order_by: Sequence[str] | None = None,
) -> CleanTable:
    """Overwrite the table at ``output`` with the cleaned feed, then verify and mirror it.

    Deduplication keeps the first row by ``order_by``, which defaults to ``row_id`` if present.
    Missing values only log a warning. Raises if the table is incomplete when read back.
    """
    require_non_overlapping_paths(feed.sparkSession, output, mirror)
    if order_by is None:
        order_by = ["row_id"] if "row_id" in feed.columns else []
    # Observe metrics after the shuffle so that task retries are not double-counted.
    metrics = Observation()
    clean_df = clean_products(feed, order_by, count_as="_feed_rows").observe(
        metrics, zeroifnull(F.sum("_feed_rows")).alias("raw_rows"), *quality_counts()
    )
    table = CleanTable(
        replace_table(clean_df.drop("_feed_rows"), output), **metrics.get
    )
    require_complete(feed.sparkSession, output, table.total_products)
    mirror_table(table.rows, mirror)
    _log_sample(table, output)
    return table


def clean_uploads(
    records_df: DataFrame, output: str, mirror: str | None = None
) -> CleanTable:
    """Run ``clean_feed`` on CSV records, keeping the first duplicate by file and record order."""
    return clean_feed(
        csv.extract_typed_products(records_df), output, mirror, csv.RECORD_ORDER
    )


def clean_input(
    spark: SparkSession, raw: DataFrame | str, output: str, mirror: str | None = None
) -> CleanTable:
    """Run ``clean_feed`` on a feed table, a CSV file, or a directory of CSV files in path order."""
    if isinstance(raw, str):
        require_non_overlapping_paths(spark, raw, output, mirror)
        return clean_uploads(csv.read_files(spark, raw), output, mirror)
    return clean_feed(raw, output, mirror)


def _log_sample(table: CleanTable, output: str) -> None:
    log.info(
        "%s holds %d products from %d rows",
        output,
        table.total_products,
        table.raw_rows,
    )
    level = (
        logging.WARNING
        if table.missing_titles or table.missing_vendors
        else logging.INFO
    )
    log.log(
        level,
        "%d lack a title, %d a vendor",
        table.missing_titles,
        table.missing_vendors,
    )
    if log.isEnabledFor(logging.INFO):
        log.info("sample: %s", preview(project_summary(table.rows)).collect())

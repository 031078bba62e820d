"""Jobs that accept valid records and quarantine invalid ones along with their violations.

Records are written to the ``route=accepted`` and ``route=quarantined`` partitions of one output
table. Both are written in a single pass and committed together, so every record lands in exactly
one partition and a rerun overwrites both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwright.operators.cleaning import clean_products
from shelfwright.operators.validation import (
    ACCEPTED,
    QUARANTINED,
    check_catalog,
    check_json,
    check_rows,
)
from shelfwright.record import PRODUCT, RecordContract
from shelfwright.sources import csv
from shelfwright.sources.parquet import replace_table, require_non_overlapping_paths


@dataclass(frozen=True)
class RoutedRecords:
    """Persisted accepted and quarantined records, as one table with a ``route`` column."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(col("route") == ACCEPTED).drop(
            "route", "violations", "payload"
        )

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where(col("route") == QUARANTINED).drop("route")


def route_json(records: DataFrame, contract: RecordContract = PRODUCT) -> DataFrame:
    """Validate and route JSON records, retaining the raw payload only for quarantined rows."""
    quarantined_payload = when(col("route") == QUARANTINED, col("payload"))
    return check_json(records, contract).withColumn("payload", quarantined_payload)


def load_json(
    records: DataFrame, output: str, contract: RecordContract = PRODUCT
) -> RoutedRecords:
    """Load JSON records into a typed table, dropping exact duplicates."""
    return RoutedRecords(
        replace_table(route_json(records.distinct(), contract), output, ["route"])
    )


def load_csv(spark: SparkSession, input_dir: str, output: str) -> RoutedRecords:
    """Clean a directory of plain or compressed CSV files and load them into a typed table.

    Quarantined products retain the raw values that failed type conversion in ``misfits``. An
    unreadable file fails the job.
    """
    require_non_overlapping_paths(spark, input_dir, output)
    clean = clean_products(
        csv.extract_typed_products(csv.read_files(spark, input_dir)), csv.RECORD_ORDER
    )
    return RoutedRecords(replace_table(check_rows(clean), output, ["route"]))


def validate_catalog(
    products: DataFrame, id_column: str, output: str, contract: RecordContract = PRODUCT
) -> RoutedRecords:
    """Validate a clean catalog against the contract, including SKU uniqueness.

    Values are never truncated to fit.
    """
    return RoutedRecords(
        replace_table(check_catalog(products, id_column, contract), output, ["route"])
    )

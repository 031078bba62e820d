"""Schemas and readers for the shop's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfwright.record import CORE, PRODUCT, RecordContract

# Micro-batch size limit, so an interruption while processing a backlog loses at most one batch.
BYTES_PER_BATCH = 256 * 1024**3


def _contract_to_ddl(contract: RecordContract) -> str:
    return ", ".join(f"{field.name} {field.spark_type}" for field in contract)


SCHEMAS = {
    # Raw product rows from suppliers; row_id is the input order.
    "product_feed": (
        "row_id bigint, drop_id bigint, received_at timestamp, updated_at timestamp, "
        + _contract_to_ddl(PRODUCT)
    ),
    # Uploaded CSV files, each with its full content.
    "csv_files": "file_id bigint, path string, landed_at timestamp, content string",
    # Product records delivered as JSON strings. May contain duplicates.
    "product_json": "record_id bigint, received_at timestamp, payload string",
    # The product table: the source for publishing and the target of merges.
    "stored_products": (
        f"product_id bigint, updated_at timestamp, {_contract_to_ddl(CORE)}, features string"
    ),
    # Log of description requests. May contain duplicates.
    "provider_calls": (
        "call_id bigint, run_id bigint, sku string, provider string, called_at timestamp, "
        "latency_ms int, http_status int, body string"
    ),
    # Log of attempts to create a listing. May contain duplicates.
    "publish_log": (
        "attempt_id bigint, run_id bigint, sku string, title string, attempted_at timestamp, "
        "http_status int, listing_id bigint, error_text string"
    ),
    # Snapshot of the current storefront listings.
    "store_listings": (
        "listing_id bigint, created_at timestamp, title string, body_html string, vendor string, "
        "product_type string, tags string, published boolean, variants array<struct<price:string>>"
    ),
    # One row per run of the daily workflow.
    "workflow_runs": (
        "run_id bigint, execution_at timestamp, finished_at timestamp, etl_error string, "
        "publish_error string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader with an explicit schema and a micro-batch size limit."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    return create_stream_reader(spark, SCHEMAS[name]).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return stream_folder(spark, table_path(data_dir, "{" + name + "}"), name)

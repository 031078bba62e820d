"""Combine the three product ingestion channels: feed rows, CSV uploads and JSON records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, trim, when

from shelfwright.functions.columns import evaluate_once
from shelfwright.functions.json_text import parse_json_object
from shelfwright.functions.products import is_valid_price
from shelfwright.functions.rules import try_cast_variant
from shelfwright.functions.text import is_null_or_empty
from shelfwright.operators.cleaning import clean_values, coerce_price
from shelfwright.operators.skew import lookup_join, spread
from shelfwright.record import CORE
from shelfwright.sources import csv

# Tie-break order for records with the same arrival time; later channels take precedence.
CHANNELS = ("csv", "json", "feed")


def union_channels(
    feed: DataFrame, csv_files: DataFrame, json_records: DataFrame
) -> DataFrame:
    """Union all channels into rows with the core fields, ``channel`` and an ``arrival`` sort key.

    JSON records are deduplicated, and values of the wrong type are treated as missing. A JSON
    record that is not an object or has no sku keeps its raw ``payload``.
    """

    def normalize_channel(
        df: DataFrame, channel: str, time_column: str, id_column: str, record_no: Column
    ) -> DataFrame:
        arrival = struct(
            col(time_column).alias("at"),
            lit(CHANNELS.index(channel)).alias("turn"),
            col(id_column).alias("source_id"),
            record_no.cast("bigint").alias("record_no"),
        )
        payload = when(
            is_null_or_empty(col("sku")), col("payload") if channel == "json" else None
        )
        metadata_columns = {
            "channel": lit(channel),
            "arrival": arrival,
            "payload": payload,
        }
        return df.withColumns(metadata_columns).select(*CORE.names, *metadata_columns)

    csv_rows = coerce_price(
        csv.extract_product_rows(csv.parse_file_contents(csv_files))
    )
    timestamped_csv = lookup_join(
        csv_rows, csv_files.select("file_id", "landed_at"), ["file_id"], ["record_no"]
    )
    json_members = evaluate_once(parse_json_object(col("payload")))
    parsed_json = spread(json_records.distinct(), "record_id").withColumn(
        "members", json_members
    )
    json_fields = {f.name: try_cast_variant(f, col("members")[f.name]) for f in CORE}
    channels = (
        normalize_channel(
            timestamped_csv, "csv", "landed_at", "file_id", col("record_no")
        ),
        normalize_channel(
            parsed_json.withColumns(json_fields),
            "json",
            "received_at",
            "record_id",
            lit(0),
        ),
        normalize_channel(feed, "feed", "received_at", "row_id", lit(0)),
    )
    return reduce(DataFrame.union, channels)


def merge_latest_fields(records: DataFrame) -> DataFrame:
    """Merge records into one clean product per sku, using the latest populated value of each field.

    Blank strings and non-positive prices count as missing, so a partial upload never erases
    existing values. Adds ``price_channel`` and the record count as ``deliveries``.
    """

    def get_latest(column: str, required_column: str) -> Column:
        is_populated = (
            is_valid_price(col(required_column))
            if required_column == "price"
            else trim(required_column) != ""
        )
        return max_by(column, when(is_populated, col("arrival")))

    merged = (
        records.where(col("sku") != "")
        .groupBy("sku")
        .agg(
            *(
                get_latest(name, name).alias(name)
                for name in CORE.names
                if name != "sku"
            ),
            get_latest("channel", "price").alias("price_channel"),
            count("*").alias("deliveries"),
        )
    )
    *fields, channel_column, count_column = merged.columns
    return clean_values(merged).select(
        *fields, "features", channel_column, count_column
    )

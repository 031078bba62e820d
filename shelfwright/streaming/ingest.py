"""Streaming ingestion of product feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from shelfwright.functions.products import clean_price
from shelfwright.functions.times import utc_date
from shelfwright.jobs.quarantine import route_json
from shelfwright.operators.cleaning import clean_values, conform_columns
from shelfwright.operators.dedup import keep_any, keep_last
from shelfwright.operators.skew import join_on
from shelfwright.record import PRODUCT_KEY
from shelfwright.sources.parquet import read_or_empty
from shelfwright.sources.storage import Folder
from shelfwright.sources.tables import stream_folder
from shelfwright.streaming.dedup import deduplicate_within_batches
from shelfwright.streaming.job import StreamJob, build_append_job, build_upsert_job
from shelfwright.streaming.uploads import stream_uploaded_products

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Incrementally load new products from unprocessed raw files into the clean table.

    The files must be Parquet with the feed schema, or CSV with a header.
    """
    if file_format == "csv":
        feed = stream_uploaded_products(
            spark, folder, staging=f"{checkpoint}/large_files"
        )
    elif file_format == "parquet":
        feed = stream_folder(spark, folder, "product_feed")
    else:
        raise ValueError(f"raw files must be csv or parquet, not {file_format}")
    return build_ingest_job(feed, output, f"{checkpoint}/products").catch_up()


def build_ingest_job(feed: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Build a job that deduplicates products by untrimmed title and SKU, then cleans and appends.

    ``raw_title`` preserves the original title. Later rows for the same product are dropped.
    """
    deduped = deduplicate_within_batches(
        conform_columns(feed), PRODUCT_KEY
    ).dropDuplicates(list(PRODUCT_KEY))
    cleaned = clean_values(deduped.withColumn("raw_title", col("title")))
    return build_append_job(cleaned, output, checkpoint)


def daily_products(feed: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Build a job that appends each product once per UTC date received, with its price clamped.

    The output is partitioned by ``feed_date`` and is the job's only state. Each batch is
    anti-joined against only the partitions it touches, so other dates are never scanned, rows may
    arrive out of order, and a replayed batch appends only the missing rows.
    """
    spark = feed.sparkSession
    keys = ["feed_date", *PRODUCT_KEY]
    derived_cols = {
        "price": clean_price(col("price")),
        "feed_date": utc_date("received_at"),
    }
    stream = feed.withColumns(derived_cols)

    def append_new_rows(batch: DataFrame, batch_id: int) -> None:
        new_rows = keep_any(batch, keys)
        if partition_paths := _existing_partition_paths(batch, output):
            reader = batch.sparkSession.read.schema(batch.schema).option(
                "basePath", output
            )
            existing_keys = reader.parquet(*partition_paths).select(*keys).hint("merge")
            new_rows = join_on(
                new_rows, existing_keys, keys, "left_anti", nulls_match=True
            )
        new_rows.write.mode("append").partitionBy("feed_date").parquet(output)

    writer = stream.writeStream.foreachBatch(append_new_rows)
    return StreamJob(
        spark, writer, checkpoint, lambda: read_or_empty(spark, output, stream.schema)
    )


def latest_products(feed: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Upsert each SKU's latest title, price and stock. Stale rows only increment ``rows_seen``."""
    updates = feed.where(col("sku") != "").select(
        "sku",
        "row_id",
        "updated_at",
        trim("title").alias("title"),
        clean_price(col("price")).alias("price"),
        "inventory_quantity",
    )
    latest = keep_last(updates, ["sku"], ["updated_at", "row_id"], count_as="rows_seen")
    return build_upsert_job(latest, ["sku"], output, checkpoint)


def validated_records(records: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append each JSON record once, to the ``route=accepted`` or ``route=quarantined`` partition.

    One commit covers both. There is no watermark because duplicates can arrive arbitrarily late.
    """
    deduped = deduplicate_within_batches(records, ["record_id"]).dropDuplicates(
        ["record_id"]
    )
    return build_append_job(
        route_json(deduped), output, checkpoint, partition_by=["route"]
    )


def _existing_partition_paths(batch: DataFrame, output: str) -> list[str]:
    """Return the existing partition paths under ``output`` for the dates in the batch."""
    existing = set(Folder(batch.sparkSession, output).subfolders())
    days = (
        batch.select(col("feed_date").cast("string")).distinct().collect()
        if existing
        else []
    )
    batch_partitions = {f"feed_date={day or NULL_PARTITION}" for (day,) in days}
    return [f"{output}/{name}" for name in existing & batch_partitions]

"""Streaming monitors for feed quality, price anomalies and provider health.

These jobs use no watermark by default: rows can arrive weeks late and must still be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, window

from shelfwright.functions.products import is_missing_or_nonpositive_price
from shelfwright.functions.replies import call_failed
from shelfwright.functions.times import utc_date
from shelfwright.operators.prices import build_price_lookup, find_price_alerts
from shelfwright.operators.quality import quality_counts, with_warning
from shelfwright.operators.skew import prune_lookup
from shelfwright.sources.parquet import empty_table
from shelfwright.streaming.dedup import deduplicate_within_batches
from shelfwright.streaming.job import StreamJob, build_upsert_job
from shelfwright.streaming.tables import AppendTable


def feed_quality(feed: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Track data quality counts per UTC date of ``updated_at``, falling back to ``received_at``."""
    change_date = utc_date(coalesce("updated_at", "received_at")).alias("change_date")
    counts = feed.groupBy(change_date).agg(
        *quality_counts(),
        count_if(is_missing_or_nonpositive_price(col("price"))).alias("bad_prices"),
    )
    return build_upsert_job(with_warning(counts), ["change_date"], output, checkpoint)


def price_watch(
    feed: DataFrame, stored: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Append an alert for each incoming price that deviates sharply from the catalog price."""
    spark = feed.sparkSession
    lookup = build_price_lookup(stored)
    alerts = AppendTable(
        spark, output, find_price_alerts(empty_table(spark, feed.schema), lookup).schema
    )

    # Join per micro-batch rather than on the stream, because only batch joins can be salted.
    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts.write(
            find_price_alerts(batch, prune_lookup(lookup, batch, ["sku"])), batch_id
        )

    writer = feed.select("row_id", "sku", "price").writeStream.foreachBatch(
        write_alerts
    )
    return StreamJob(spark, writer, checkpoint, alerts.read)


def provider_health(
    calls: DataFrame,
    output: str,
    checkpoint: str,
    length: str = "15 minutes",
    step: str = "5 minutes",
    max_delay: str | None = None,
) -> StreamJob:
    """Track each provider's failure rate and maximum latency per sliding window.

    The deduplication state holds every call ID. A ``max_delay`` such as ``"7 days"`` sets a
    watermark that bounds the state, at the cost of dropping rows that arrive later than that.
    """
    projected = calls.select(
        "call_id", "provider", "called_at", "http_status", "latency_ms"
    )
    events = deduplicate_within_batches(projected, ["call_id"])
    if max_delay:
        events = events.withWatermark("called_at", max_delay)
    failed_calls = count_if(call_failed(col("http_status")))
    metrics = {
        "calls": count("*"),
        "failed_calls": failed_calls,
        "failure_rate": failed_calls / count("*"),
        "max_latency_ms": F.max("latency_ms"),
    }
    health = (
        events.dropDuplicates(["call_id", "called_at"])
        .groupBy("provider", window("called_at", length, step))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("provider", col("window.start").alias("window_start"), *metrics)
    )
    return build_upsert_job(health, ["provider", "window_start"], output, checkpoint)

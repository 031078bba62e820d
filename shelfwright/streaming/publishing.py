"""Publish products from a streaming feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwright.jobs.publishing import (
    describe_and_publish,
    read_descriptions,
    read_ledger,
)
from shelfwright.operators.cleaning import clean_values
from shelfwright.operators.publishing import prepare_for_publishing
from shelfwright.services.settings import Services
from shelfwright.streaming.dedup import deduplicate_within_batches
from shelfwright.streaming.job import StreamJob


def build_publish_job(
    feed: DataFrame, services: Services, folder: str, checkpoint: str
) -> StreamJob:
    """Build a job that cleans, describes and publishes products, once per cleaned title and SKU.

    Keys are kept in the streaming state, so rejected products are not resent either. Each
    micro-batch is one run in ``folder``, which must be exclusive to this job; a replayed batch
    resumes its run. The output is the ledger joined with the descriptions.
    """
    spark = feed.sparkSession
    products = deduplicate_within_batches(
        prepare_for_publishing(clean_values(feed)), ["listing_key"]
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        describe_and_publish(batch, services, folder, run_id=batch_id)

    def read_output() -> DataFrame:
        descriptions = read_descriptions(spark, folder).drop("product_id", "prompt_key")
        return read_ledger(spark, folder).join(descriptions, ["listing_key", "run_id"])

    writer = products.dropDuplicates(["listing_key"]).writeStream.foreachBatch(
        publish_batch
    )
    return StreamJob(spark, writer, checkpoint, read_output)

"""Summarize runs of the daily workflow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from shelfwright.functions.listings import attempt_status
from shelfwright.functions.times import iso_text, report_key
from shelfwright.operators.dedup import keep_last
from shelfwright.operators.publishing import outcome_counts

WORKFLOW_NAME = "daily_catalog_run"


def deduplicate_attempts(publish_log: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``status`` of each distinct logged attempt."""
    attempts = publish_log.select("attempt_id", "run_id", "http_status").distinct()
    return attempts.select("run_id", attempt_status(col("http_status")).alias("status"))


def with_attempt_counts(runs: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Add the counts of sent, created and failed products to each run."""
    counts = deduplicate_attempts(publish_log).groupBy("run_id").agg(*outcome_counts())
    return runs.join(counts, "run_id", "left").fillna(0, counts.columns[1:])


def get_latest_run_per_date(runs: DataFrame) -> DataFrame:
    """Return the latest run for each UTC date, so that a rerun supersedes earlier runs."""
    keyed_runs = runs.withColumn("report_key", report_key("execution_at"))
    return keep_last(keyed_runs, ["report_key"], ["execution_at", "run_id"]).drop(
        "report_key"
    )


def upload_status() -> Column:
    """Return ``completed`` if nothing failed, ``failed`` if nothing succeeded, else ``partial``."""
    return (
        when(col("failed_count") == 0, "completed")
        .when(col("processed_count") == 0, "failed")
        .otherwise("partial")
    )


def build_run_summaries(runs: DataFrame) -> DataFrame:
    """Build a summary document for each run from its timestamps, stage errors and counts."""
    etl_failed = col("etl_error").isNotNull()
    processing_failed = etl_failed | col("publish_error").isNotNull()
    etl = when(etl_failed, "failed").otherwise("completed")
    processing = when(processing_failed, "failed").otherwise("completed")
    has_attempts = col("processed_count") + col("failed_count") > 0
    upload = when(has_attempts, upload_status()).otherwise(processing)
    run_status = (
        when(etl_failed | (upload == "failed"), "failed")
        .when(~processing_failed & (upload == "completed"), "completed")
        .otherwise("partial")
    )
    stages = struct(
        etl.alias("etl"), processing.alias("processing"), upload.alias("upload")
    )
    return runs.select(
        report_key("execution_at").alias("report_key"),
        "run_id",
        iso_text("execution_at").alias("execution_date"),
        lit(WORKFLOW_NAME).alias("pipeline"),
        run_status.alias("status"),
        stages.alias("components"),
        iso_text("finished_at").alias("timestamp"),
    )

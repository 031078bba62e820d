"""Queries that summarize past runs of the daily workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfwright.functions.json_text import to_json_with_nulls
from shelfwright.functions.times import iso_text, report_key
from shelfwright.operators import publishing, runs
from shelfwright.plans import sql
from shelfwright.sources.reports import read_reports, write_reports
from shelfwright.sources.tables import read_table
from shelfwright.workspace import new_scratch_path

_RUNS_WITH_COUNTS = f"""(
    SELECT r.*, count(attempt_id) AS total_products,
           count(*) FILTER (http_status = 201) AS processed_count,
           count(attempt_id) FILTER (http_status IS DISTINCT FROM 201) AS failed_count
    FROM workflow_runs r LEFT JOIN {sql.ATTEMPTS} USING (run_id) GROUP BY ALL)"""


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for the latest run per date and read back its stage statuses."""
    return _write_and_read_reports(spark, data_dir).select(
        "report_key",
        "run_id",
        "execution_date",
        col("timestamp").alias("report_timestamp"),
        *(
            col("components")[s].alias(f"{s}_status")
            for s in ("etl", "processing", "upload")
        ),
        "status",
    )


RUN_REPORTS_SQL = f"""
SELECT {sql.report_key("execution_at")} AS report_key, run_id,
       {sql.iso_text("execution_at")} AS execution_date,
       {sql.iso_text("finished_at")} AS report_timestamp,
       if(etl_error IS NULL, 'completed', 'failed') AS etl_status,
       if(etl_error IS NULL AND publish_error IS NULL, 'completed', 'failed') AS processing_status,
       CASE WHEN total_products = 0 THEN processing_status WHEN failed_count = 0 THEN 'completed'
            WHEN processed_count = 0 THEN 'failed' ELSE 'partial' END AS upload_status,
       CASE WHEN 'failed' IN (etl_status, upload_status) THEN 'failed'
            WHEN processing_status = 'completed' AND upload_status = 'completed' THEN 'completed'
            ELSE 'partial' END AS status
FROM {_RUNS_WITH_COUNTS}
QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY execution_at DESC, run_id DESC) = 1
"""


def sink_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for the latest run per date and return the reports as JSON strings."""
    reports = _write_and_read_reports(spark, data_dir)
    document = struct("execution_date", "pipeline", "status", "components", "timestamp")
    return reports.select("report_key", to_json_with_nulls(document).alias("document"))


SINK_RUN_REPORT_SQL = f"""
SELECT report_key,
       to_json({{execution_date: execution_date, pipeline: 'daily_catalog_run', status: status,
                components: {{etl: etl_status, processing: processing_status,
                             upload: upload_status}},
                "timestamp": report_timestamp}})::VARCHAR AS document
FROM ({RUN_REPORTS_SQL})
"""


def format_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publish attempt's ISO 8601 timestamp and the report key for its date."""
    return read_table(spark, data_dir, "publish_log").select(
        "attempt_id",
        iso_text("attempted_at").alias("iso"),
        report_key("attempted_at").alias("report_key"),
    )


FORMAT_RUN_DATE_SQL = f"""
SELECT attempt_id, {sql.iso_text("attempted_at")} AS iso,
       {sql.report_key("attempted_at")} AS report_key
FROM publish_log
"""


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt counts and response for each run that reached the publishing stage."""
    runs_with_counts = runs.with_attempt_counts(
        read_table(spark, data_dir, "workflow_runs").where(col("etl_error").isNull()),
        read_table(spark, data_dir, "publish_log"),
    )
    results = publishing.with_result(runs_with_counts, col("publish_error"))
    return results.drop("execution_at", "finished_at", "etl_error", "publish_error")


# In DuckDB 2.0, IS NULL matches every row of a Parquet column whose non-null values are all equal.
PUBLISH_RESULTS_SQL = f"""
SELECT run_id, total_products, processed_count, failed_count,
       if(publish_error IS NULL, 200, 500) AS status_code,
       coalesce(publish_error, 'Successfully processed ' || processed_count || ' products')
           AS message,
       if(publish_error IS NULL,
          json_object('message', message, 'total_products', total_products,
                      'processed_count', processed_count),
          json_object('error', publish_error))::VARCHAR AS body
FROM {_RUNS_WITH_COUNTS}
ANTI JOIN (FROM workflow_runs WHERE etl_error IS NOT NULL) USING (run_id)
"""


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status code and JSON body of each run's publishing stage."""
    return publish_results(spark, data_dir).select("run_id", "status_code", "body")


RESULT_JSON_SQL = f"SELECT run_id, status_code, body FROM ({PUBLISH_RESULTS_SQL})"


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed publish attempts across all runs."""
    attempts = runs.deduplicate_attempts(read_table(spark, data_dir, "publish_log"))
    return attempts.agg(*publishing.outcome_counts())


PUBLISH_SUMMARY_SQL = f"""
SELECT count(*) AS total_products, count(*) FILTER (http_status = 201) AS processed_count,
       total_products - processed_count AS failed_count
FROM {sql.ATTEMPTS}
"""


def publish_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose publish attempts all failed, with the latest error for triage."""
    return publishing.dead_letters(read_table(spark, data_dir, "publish_log"))


PUBLISH_DEAD_LETTERS_SQL = f"""
SELECT title, sku, count(*) OVER product AS attempts,
       min(attempted_at) OVER product AS first_attempt_at, attempted_at AS last_attempt_at,
       run_id AS last_run_id, if(http_status = 422, 'rejected', 'error') AS last_status,
       error_text AS last_error
FROM {sql.ATTEMPTS}
WINDOW product AS (PARTITION BY title, sku)
QUALIFY count(*) FILTER (http_status = 201) OVER product = 0
    AND row_number() OVER (product ORDER BY attempted_at DESC, attempt_id DESC) = 1
"""


def _write_and_read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_runs = runs.get_latest_run_per_date(
        read_table(spark, data_dir, "workflow_runs")
    )
    runs_with_counts = runs.with_attempt_counts(
        latest_runs, read_table(spark, data_dir, "publish_log")
    )
    root = new_scratch_path(spark, "summaries")
    write_reports(runs.build_run_summaries(runs_with_counts), root)
    return read_reports(spark, root)

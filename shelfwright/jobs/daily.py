"""Daily pipeline as a single Spark application: clean, validate, describe, publish, report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from shelfwright.functions.times import report_key
from shelfwright.jobs.cleaning import CleanTable, clean_input
from shelfwright.jobs.publishing import PublishRun, publish_products, read_ledger
from shelfwright.operators.publishing import outcome_counts
from shelfwright.operators.runs import build_run_summaries, upload_status
from shelfwright.services.errors import error_text
from shelfwright.services.settings import Services
from shelfwright.sources.reports import write_reports


@dataclass(frozen=True)
class Locations:
    """Pipeline output paths. Summaries are written to ``reports/`` under ``report_root``."""

    clean_table: str
    publishing: str
    report_root: str
    mirror: str | None = None

    @classmethod
    def under(cls, root: str, mirror: str | None = None) -> Locations:
        """Return the default directory layout under ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/clean", f"{root}/publishing", root, mirror)


def run_daily(
    spark: SparkSession,
    raw: DataFrame | str,
    paths: Locations,
    services: Services,
    execution_at: datetime,
) -> DataFrame:
    """Run all stages on a feed DataFrame or CSV directory and return one row of run metrics.

    Nothing is published unless the clean table passes its read-back completeness check. If a stage
    fails, the daily summary is still written before the error is re-raised. To resume, rerun with
    the same ``execution_at``. A naive ``execution_at`` is treated as UTC.
    """
    execution_at = to_utc(execution_at)
    stage = "etl"
    try:
        clean = clean_input(spark, raw, paths.clean_table, paths.mirror)
        stage = "publish"
        run = publish_products(
            clean.rows, services, paths.publishing, run_id_for(execution_at)
        )
    except Exception as error:
        _write_summary(spark, paths, execution_at, errors={stage: error_text(error)})
        raise
    _write_summary(spark, paths, execution_at, errors={})
    return _build_run_metrics(clean, run, services, execution_at)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def run_id_for(execution_at: datetime) -> int:
    """Return the run ID: the UTC execution time as a ``YYYYMMDDHHMMSS`` integer."""
    return int(f"{to_utc(execution_at):%Y%m%d%H%M%S}")


def _write_summary(
    spark: SparkSession,
    paths: Locations,
    execution_at: datetime,
    errors: dict[str, str],
) -> None:
    run_id = run_id_for(execution_at)
    attempts = read_ledger(spark, paths.publishing).where(col("run_id") == run_id)
    run = attempts.agg(*outcome_counts()).withColumns(
        {
            "run_id": lit(run_id),
            "execution_at": lit(execution_at),
            "finished_at": current_timestamp(),
            "etl_error": lit(errors.get("etl")).cast("string"),
            "publish_error": lit(errors.get("publish")).cast("string"),
        }
    )
    write_reports(build_run_summaries(run), paths.report_root)


def _build_run_metrics(
    clean: CleanTable, run: PublishRun, services: Services, execution_at: datetime
) -> DataFrame:
    sources = [*(provider.name for provider in services.providers), "template"]
    by_source = {f"from_{s}": count_if(col("description_source") == s) for s in sources}
    source_counts = run.descriptions.agg(
        *(count.alias(name) for name, count in by_source.items())
    )
    outcome_columns = {
        name: lit(count).cast("bigint") for name, count in run.counts.items()
    }
    counts = source_counts.withColumns(outcome_columns)
    total = col("total_products")
    return counts.select(
        report_key(lit(execution_at)).alias("report_key"),
        lit(clean.raw_rows).cast("bigint").alias("raw_rows"),
        total,
        lit(clean.missing_titles).cast("bigint").alias("missing_titles"),
        (total == clean.total_products).alias("gate_ok"),
        *by_source,
        "processed_count",
        "failed_count",
        (total - col("processed_count") - col("failed_count")).alias("skipped_count"),
        upload_status().alias("status"),
    )

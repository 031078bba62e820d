"""Publishing job: generate product descriptions, create listings, and record every outcome.

All job state is stored under one directory, which must stay the same across runs::

    descriptions/run_id=N   each product's description, persisted before anything is sent
    ledger/run_id=N         one row per listing sent; append-only
    outcomes/run_id=N       one row per product in the run, sent or not
    dead_letters/run_id=N   products that were rejected, held back or failed with an error

Restarting with the same ``run_id`` processes only the remaining work. A new run skips listings
created by other runs and retries failed products, reusing cached descriptions if the prompt is
unchanged. Results are committed in bounded batches. If a run is interrupted, requests from the
in-flight batch are retried with the same idempotency keys.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shelfwright.functions.columns import digest
from shelfwright.functions.copy_rules import CopyRules
from shelfwright.functions.prompts import product_info
from shelfwright.jobs.describing import describe_new_products
from shelfwright.operators.copy_checks import review_copy
from shelfwright.operators.dedup import keep_first, keep_last
from shelfwright.operators.describing import DESCRIPTION_RESULT_SCHEMA, TEMPLATE_SOURCE
from shelfwright.operators.publishing import (
    FAILED_STATUSES,
    HELD_BACK,
    outcome_counts,
    resolve_product_outcomes,
    prepare_for_publishing,
    send_listings,
    summarize_attempts,
    with_result,
)
from shelfwright.operators.skew import (
    Lookup,
    lookup_join,
    materialize_lookup,
    prune_lookup,
)
from shelfwright.services.errors import error_text
from shelfwright.services.http import SERVER_ERROR
from shelfwright.services.settings import Services
from shelfwright.sources.ledger import portions, process_once
from shelfwright.sources.parquet import read_or_empty, replace_table
from shelfwright.sources.storage import Folder

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "listing_key string, product_id bigint, title string, sku string, listing_id bigint, "
    "error_text string, status string, attempted_at timestamp"
)
DESCRIPTION_SCHEMA = f"listing_key string, product_id bigint, prompt_key string, {DESCRIPTION_RESULT_SCHEMA}"
OUTCOME_SCHEMA = (
    "product_id bigint, title string, sku string, earlier_attempts bigint, "
    "earlier_listing_id bigint, status string, listing_id bigint, error_text string"
)


@dataclass(frozen=True)
class PublishRun:
    """Persisted output tables of one run. Reading them triggers no service calls.

    ``counts`` holds the ``outcome_counts`` observed while writing ``outcomes``. It is None for a
    run loaded from storage.
    """

    descriptions: DataFrame
    outcomes: DataFrame
    dead_letters: DataFrame
    counts: dict[str, int] | None = None

    def result(self) -> dict:
        """Return the ``statusCode`` and JSON ``body`` for a completed run."""
        no_error = lit(None).cast("string")
        summary = with_result(self.outcomes.agg(*outcome_counts()), no_error).first()
        return {"statusCode": summary.status_code, "body": summary.body}


def publish_table(
    spark: SparkSession,
    table_path: str,
    services: Services,
    state_dir: str,
    run_id: int,
    history: DataFrame | None = None,
) -> dict:
    """Publish a Parquet product table. Return status 200 with counts, or 500 with the error."""
    try:
        products = spark.read.parquet(table_path)
        return publish_products(products, services, state_dir, run_id, history).result()
    except Exception as error:
        log.exception("publishing run %d failed", run_id)
        return {
            "statusCode": SERVER_ERROR,
            "body": json.dumps({"error": error_text(error)}),
        }


def publish_products(
    products: DataFrame,
    services: Services,
    state_dir: str,
    run_id: int,
    history: DataFrame | None = None,
) -> PublishRun:
    """Publish the first product per title and SKU, skipping listings created by other runs.

    ``history`` holds attempts that predate ``state_dir``, in the format returned by
    ``publish_log_to_ledger`` and ``build_unconfirmed_history``.
    """
    prepared = prepare_for_publishing(products)
    previous_attempts = read_ledger(products.sparkSession, state_dir).where(
        col("run_id") != run_id
    )
    if history is not None:
        previous_attempts = previous_attempts.unionByName(
            history, allowMissingColumns=True
        )
    attempt_lookup = materialize_lookup(summarize_attempts(previous_attempts))
    to_publish = keep_first(prepared, ["listing_key"], ["product_id"]).join(
        attempt_lookup.table.where("was_created"), "listing_key", "left_anti"
    )
    cached = _read_cached_descriptions(products.sparkSession, state_dir, run_id)
    descriptions, attempts = describe_and_publish(
        to_publish, services, state_dir, run_id, cached, prepared
    )
    # Observe the counts after the shuffle so that retried tasks are not double-counted.
    metrics = Observation()
    observed = resolve_product_outcomes(prepared, attempt_lookup, attempts).observe(
        metrics, *outcome_counts()
    )
    outcomes = replace_table(observed, _run_path(state_dir, "outcomes", run_id))
    failed = outcomes.where(col("status").isin(*FAILED_STATUSES))
    dead_letters = replace_table(failed, _run_path(state_dir, "dead_letters", run_id))
    return PublishRun(descriptions, outcomes, dead_letters, metrics.get)


def describe_and_publish(
    products: DataFrame,
    services: Services,
    state_dir: str,
    run_id: int,
    cached_descriptions: DataFrame | None = None,
    skew_reference: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Describe and publish products, returning the persisted descriptions and ledger tables.

    ``products`` must come from ``prepare_for_publishing`` and have unique listing keys. A product
    whose ``prompt_key`` is in ``cached_descriptions`` reuses that entry without a provider call.
    If ``products`` is expensive to compute, pass its source table as ``skew_reference``.
    """
    if services.storefront is None:
        raise ValueError("publishing needs a storefront")

    def reuse_cached(pending: DataFrame) -> list[DataFrame]:
        lookup = prune_lookup(
            Lookup(cached_descriptions, is_small=False), pending, ["prompt_key"]
        )
        return [lookup_join(pending, lookup, ["prompt_key"], ["product_id"], "inner")]

    def send_batches(pending: DataFrame) -> list[DataFrame]:
        if services.review:
            pending = _review_descriptions(pending, services.review)
        batches = portions(pending, "listing_key", services.commits_for)
        return [send_listings(batch, services) for batch in batches]

    path = _run_path(state_dir, "descriptions", run_id)
    products = products.withColumn("prompt_key", digest("listing_key", product_info()))
    if cached_descriptions is not None:
        process_once(products, "listing_key", reuse_cached, path)
    descriptions = describe_new_products(
        products, "listing_key", services, path, skew_reference
    )
    ledger_path = _run_path(state_dir, "ledger", run_id)
    return descriptions, process_once(
        descriptions, "listing_key", send_batches, ledger_path
    )


def read_run(spark: SparkSession, state_dir: str, run_id: int) -> PublishRun:
    """Read the output tables of a completed run."""

    def read_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(_run_path(state_dir, name, run_id))

    return PublishRun(
        read_table("descriptions", DESCRIPTION_SCHEMA),
        read_table("outcomes", OUTCOME_SCHEMA),
        read_table("dead_letters", OUTCOME_SCHEMA),
    )


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the publish attempts from all runs, including their ``run_id``."""
    return _read_all_runs(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)


def read_descriptions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the descriptions from all runs, including their ``run_id``."""
    return _read_all_runs(spark, f"{state_dir}/descriptions", DESCRIPTION_SCHEMA)


def _read_cached_descriptions(
    spark: SparkSession, state_dir: str, run_id: int
) -> DataFrame | None:
    """Return the latest provider description per ``prompt_key``, ignoring those held back.

    Return None if no other run has written descriptions.
    """
    if not set(Folder(spark, f"{state_dir}/descriptions").numbered("run_id=")) - {
        run_id
    }:
        return None
    held_back = read_ledger(spark, state_dir).where(col("status") == HELD_BACK)
    descriptions = (
        read_descriptions(spark, state_dir)
        .where(col("description_source") != TEMPLATE_SOURCE)
        .join(held_back, ["listing_key", "run_id"], "left_anti")
        .drop("listing_key", "product_id")
        .withColumns(
            {"calls_made": lit(0), "provider_errors": lit(None).cast("string")}
        )
    )
    return keep_last(descriptions, ["prompt_key"], ["run_id"]).drop("run_id")


def _review_descriptions(descriptions: DataFrame, rules: CopyRules) -> DataFrame:
    """Add copy rule violations as ``objections``. The shop's own template is exempt."""
    failed_review = col("held_back") & (col("description_source") != TEMPLATE_SOURCE)
    violations = when(failed_review, col("reasons")).alias("objections")
    return review_copy(descriptions, "body_html", rules).select(
        *descriptions.columns, violations
    )


def _read_all_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_or_empty(spark, path, StructType.fromDDL(f"{schema}, run_id bigint"))


def _run_path(state_dir: str, table: str, run_id: int) -> str:
    return f"{state_dir}/{table}/run_id={run_id}"

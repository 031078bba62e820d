"""Generate product descriptions incrementally, reusing stored results to avoid repeat API costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfwright.functions.columns import digest
from shelfwright.functions.prompts import product_info
from shelfwright.operators.dedup import keep_last
from shelfwright.operators.describing import (
    DESCRIPTION_RESULT_SCHEMA,
    TEMPLATE_SOURCE,
    generate_descriptions,
    with_context,
)
from shelfwright.operators.publishing import prepare_for_publishing
from shelfwright.services.settings import Services
from shelfwright.sources.ledger import portions, process_once
from shelfwright.sources.storage import Folder
from shelfwright.workspace import materialize

STORE_SCHEMA = f"subject string, prompt string, {DESCRIPTION_RESULT_SCHEMA}, run bigint"


def describe_catalog(
    products: DataFrame,
    services: Services,
    store_path: str,
    key_columns: Sequence[str] = ("product_id", "sku"),
) -> DataFrame:
    """Update the description store at ``store_path`` and return each product with its description.

    ``key_columns`` must uniquely identify a product and be stable across runs. A product's
    ``action`` is ``new``, ``changed`` if its prompt differs from the last one stored, or ``retried``
    if it only has a template description and a provider has credentials. All other products are
    ``reused`` without an API call.

    The store is append-only: each run adds a partition with its responses and their prompts.
    Rerun to resume after an interruption.
    """
    spark = products.sparkSession
    product_key = digest(*(col(column).cast("string") for column in key_columns))
    df = prepare_for_publishing(products).drop("listing_key", "tags", "price")
    df = df.withColumns(
        {"subject": product_key, "prompt": product_info(), "action": lit("new")}
    )
    previous_runs = Folder(spark, store_path).numbered("run=")
    path = f"{store_path}/run={max(previous_runs, default=0) + 1}"
    if not previous_runs:
        return describe_new_products(df, "subject", services, path).drop(
            "subject", "prompt"
        )

    stored = (
        spark.read.schema(STORE_SCHEMA)
        .parquet(store_path)
        .withColumnRenamed("prompt", "answered")
    )
    is_template = col("description_source") == TEMPLATE_SOURCE
    action = (
        when(col("answered").isNull(), "new")
        .when(col("answered") != col("prompt"), "changed")
        .when(is_template & lit(bool(services.usable_providers())), "retried")
        .otherwise("reused")
    )
    latest = keep_last(stored, ["subject"], ["run"]).hint("merge")
    joined = materialize(
        df.join(latest, "subject", "left").withColumn("action", action)
    )
    is_reused = col("action") == "reused"
    pending = joined.where(~is_reused).select(*df.columns)
    generated = describe_new_products(pending, "subject", services, path)
    reused = (
        joined.where(is_reused)
        .withColumn("calls_made", lit(0))
        .select(*generated.columns)
    )
    return generated.union(reused).drop("subject", "prompt")


def describe_new_products(
    products: DataFrame,
    key: str,
    services: Services,
    path: str,
    skew_reference: DataFrame | None = None,
) -> DataFrame:
    """Generate descriptions for products whose ``key`` is not yet in the table at ``path``.

    Results are committed incrementally. ``skew_reference`` is a cheaper DataFrame with the same
    hot SKUs, used for skew detection. It only affects performance.
    """

    def describe(pending: DataFrame) -> list[DataFrame]:
        if not services.usable_providers():
            return [generate_descriptions(pending, services)]
        batches = portions(
            with_context(pending, services, skew_reference), key, services.commits_for
        )
        return [generate_descriptions(batch, services) for batch in batches]

    return process_once(products, key, describe, path)

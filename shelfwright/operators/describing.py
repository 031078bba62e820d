"""Generate product descriptions with text providers, falling back to a template.

DataFrames of provider responses are lazy and call the providers again on every evaluation. Jobs
therefore write the result once and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfwright.functions.columns import digest, nulls
from shelfwright.functions.prompts import (
    build_chat_request,
    prompt,
    prompt_values,
    template_description,
)
from shelfwright.functions.text import strip_white_space
from shelfwright.operators.ordered import with_row_number
from shelfwright.operators.skew import lookup_join
from shelfwright.operators.tasks import Handler, call_in_batches
from shelfwright.services.http import OK, RateLimiter
from shelfwright.services.providers import (
    Provider,
    Request,
    request_batch,
    request_with_fallback,
)
from shelfwright.services.settings import Services
from shelfwright.workspace import materialize

TEMPLATE_SOURCE = "template"
DESCRIPTION_RESULT_SCHEMA = "description_source string, body_html string, calls_made int, provider_errors string"


def call_provider(
    products: DataFrame, services: Services, provider_name: str
) -> DataFrame:
    """Return one provider's raw ``http_status``, ``reply`` and ``error_text`` per ``product_id``."""
    provider = {provider.name: provider for provider in services.providers}[
        provider_name
    ]
    num_tasks = services.tasks

    def create_handler() -> Handler:
        rate_limiter = RateLimiter(provider.requests_per_minute, num_tasks)
        return lambda batch: request_batch(
            provider, rate_limiter, [_build_requests(row)[0] for row in batch]
        )

    output_schema = "http_status int, reply string, error_text string"
    requests = _with_requests(products, [provider], services).select(
        "product_id", "requests"
    )
    return call_in_batches(
        requests, "requests", output_schema, create_handler, services.batch_size
    )


def generate_descriptions(products: DataFrame, services: Services) -> DataFrame:
    """Add ``description_source``, ``body_html`` and ``calls_made`` to each product.

    Providers are tried in order until one returns a usable response for the product. If none
    does, the source is ``template``. ``provider_errors`` records why calls failed.
    """
    providers = services.usable_providers()
    num_tasks = services.tasks

    def create_handler() -> Handler:
        rate_limiters = [
            RateLimiter(provider.requests_per_minute, num_tasks)
            for provider in providers
        ]
        return lambda batch: request_with_fallback(
            providers, rate_limiters, [_build_requests(row) for row in batch]
        )

    if providers:
        requests = _with_requests(products, providers, services)
        responses = call_in_batches(
            requests,
            "requests",
            DESCRIPTION_RESULT_SCHEMA,
            create_handler,
            services.batch_size,
        )
    else:
        responses = products.select(
            "*", *nulls(StructType.fromDDL(DESCRIPTION_RESULT_SCHEMA))
        )
    fallback = template_description(services.template)
    return responses.withColumns(
        {
            "description_source": coalesce("description_source", lit(TEMPLATE_SOURCE)),
            "body_html": coalesce(strip_white_space(col("body_html")), fallback),
            "calls_made": zeroifnull("calls_made"),
        }
    )


def with_context(
    products: DataFrame, services: Services, hot_key_source: DataFrame | None = None
) -> DataFrame:
    """Add the ``context`` for each product's sku.

    Description generation calls this automatically if the column is missing. If given,
    ``hot_key_source`` is used to detect skewed skus, so ``products`` is evaluated only once.
    """
    if services.context is None:
        return products.withColumn("context", lit(None).cast("string"))
    return lookup_join(
        products, services.context, ["sku"], ["product_id"], census=hot_key_source
    )


def plan_requests(
    products: DataFrame, batch_size: int = Services.batch_size
) -> DataFrame:
    """Map products with the same prompt to one request, and assign each request a batch position.

    A request is identified by its lowest ``product_id``, and batches are filled in that order.
    """
    prompts = materialize(
        products.select("product_id", digest(*prompt_values()).alias("prompt"))
    )
    requests = prompts.groupBy("prompt").agg(
        F.min("product_id").alias("request_product_id"), count("*").alias("shared_by")
    )
    numbered = with_row_number(requests, ["request_product_id"], "number")
    request_index = col("number") - 1
    return lookup_join(prompts, numbered, ["prompt"], ["product_id"]).select(
        "product_id",
        "request_product_id",
        "shared_by",
        (floor(request_index / batch_size) + 1).alias("batch_no"),
        (request_index % batch_size + 1).cast("int").alias("batch_position"),
    )


def check_description_freshness(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Check whether each sku's prompt values changed since its last successful provider call.

    ``state`` is ``undescribed`` if no call succeeded, ``unknown`` if the feed has no row as of
    that call, and otherwise ``current`` or ``stale``.
    """
    last_successful_calls = (
        calls.where((col("http_status") == OK) & (col("sku") != ""))
        .groupBy("sku")
        .agg(F.max("called_at").alias("described_at"))
    )
    trimmed = (
        trim(column).alias(column) for column in ("title", "vendor", "product_type")
    )
    versions = feed.where(col("sku") != "").select(
        "sku", "received_at", "row_id", struct(*trimmed, "description").alias("values")
    )
    row = struct("row_id", "values")
    arrival = struct("received_at", "row_id")
    arrival_as_of_call = when(col("received_at") <= col("described_at"), arrival)
    state = (
        when(col("described_at").isNull(), "undescribed")
        .when(col("described").isNull(), "unknown")
        .when(col("described.values") == col("current.values"), "current")
        .otherwise("stale")
    )
    return (
        lookup_join(versions, last_successful_calls, ["sku"], ["row_id"])
        .groupBy("sku", "described_at")
        .agg(
            max_by(row, arrival).alias("current"),
            max_by(row, arrival_as_of_call).alias("described"),
        )
        .select(
            "sku",
            "described_at",
            col("current.row_id").alias("current_row_id"),
            col("described.row_id").alias("described_row_id"),
            state.alias("state"),
        )
    )


def _with_requests(
    products: DataFrame, providers: list[Provider], services: Services
) -> DataFrame:
    """Distribute products across the calling tasks and add a request body for each provider."""
    enriched = (
        products if "context" in products.columns else with_context(products, services)
    )
    bodies = array(
        *(build_chat_request(prompt(), provider.model) for provider in providers)
    )
    requests = struct(bodies.alias("bodies"), "context")
    repartitioned = services.share_out(enriched, "product_id")
    return repartitioned.withColumn("requests", requests).drop("context")


def _build_requests(inputs: dict) -> list[Request]:
    return [Request(body, inputs["context"]) for body in inputs["bodies"]]

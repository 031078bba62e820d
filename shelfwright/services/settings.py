"""Configuration for a job's external services and their rate limits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.copy_rules import CopyRules
from shelfwright.functions.prompts import (
    LONG_TEMPLATE,
    MAX_WORDS,
    MIN_WORDS,
    SHORT_TEMPLATE,
)
from shelfwright.services.providers import ChatProvider, Provider
from shelfwright.services.storefronts import HttpStorefront, Storefront

PROVIDER_ORDER = ("primary", "secondary")
SETTINGS_PREFIX = "spark.shelfwright"

# By default an interruption loses at most a third of a step's calls, a million calls, or five
# minutes of calls at the strictest rate limit, whichever is least; the minimum is one batch.
MIN_COMMITS = 3
ROWS_PER_COMMIT = 1_000_000
MINUTES_PER_COMMIT = 5
# Backoff delays, in seconds, for successive retries when a live service returns HTTP 429.
LIVE_RETRY_DELAYS = (1, 4, 16)
# Maps storefront protocol config keys to HttpStorefront attributes.
STOREFRONT_SETTINGS = {
    "tokenHeader": "token_header",
    "tokenPrefix": "token_prefix",
    "wrapper": "wrapper",
    "idPath": "id_path",
    "updateUrl": "update_url",
}


@dataclass(frozen=True)
class Services:
    """The external services used by a job.

    Attributes:
        providers: tried in order until one returns a usable description.
        storefront: the client that creates listings; required only for publishing.
        template: the fallback description used when no provider succeeds.
        context: one row per ``sku`` whose ``context`` is passed to providers with each request.
        batch_size: the maximum number of products per provider batch.
        tasks: the number of tasks sharing the calls and rate limits. If unset, there is no shuffle.
        commits: the number of commits used to write results. An interruption loses at most one.
            If unset, it is derived from the row count and the rate limits.
        review: if set, generated text that violates these rules is withheld from publishing.
    """

    providers: Sequence[Provider] = ()
    storefront: Storefront | None = None
    template: str = SHORT_TEMPLATE
    context: DataFrame | None = None
    batch_size: int = 100
    tasks: int | None = None
    commits: int | None = None
    review: CopyRules | None = None

    def __post_init__(self) -> None:
        if not self.tasks and self._rate_limits():
            raise ValueError(
                "a rate limit is shared out among tasks, so it needs their number"
            )

    def usable_providers(self) -> list[Provider]:
        """Return the providers that have credentials."""
        return [provider for provider in self.providers if provider.has_credentials()]

    def commits_for(self, row_count: int) -> int:
        """Return the number of commits used to write the results for ``row_count`` rows."""
        rate_limit_caps = (MINUTES_PER_COMMIT * limit for limit in self._rate_limits())
        commit_size = min(
            math.ceil(row_count / MIN_COMMITS), ROWS_PER_COMMIT, *rate_limit_caps
        )
        return self.commits or math.ceil(row_count / max(commit_size, self.batch_size))

    def share_out(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` into ``tasks`` partitions, if ``tasks`` is set."""
        return df.repartition(self.tasks, key) if self.tasks else df

    def _rate_limits(self) -> list[float]:
        clients = filter(None, [*self.providers, self.storefront])
        return [
            client.requests_per_minute
            for client in clients
            if client.requests_per_minute
        ]


def load_services(spark: SparkSession) -> Services:
    """Build the live services from the session's ``spark.shelfwright.*`` settings.

    Each of ``primary``, ``secondary`` and ``storefront`` has a ``url``, a ``token`` and optionally
    ``requestsPerMinute``; a provider also has a ``model``. Spark redacts tokens in its logs.
    Descriptions from live providers must be within the word range that the prompt specifies.
    """

    def get_conf(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", default)

    def get_endpoint_options(service: str) -> dict:
        return {
            "url": get_conf(f"{service}.url"),
            "token": get_conf(f"{service}.token"),
            "requests_per_minute": float(get_conf(f"{service}.requestsPerMinute", "0"))
            or None,
            "pauses": LIVE_RETRY_DELAYS,
        }

    def build_provider(name: str) -> Provider:
        model = get_conf(f"{name}.model", Provider.model)
        word_range = range(MIN_WORDS, MAX_WORDS + 1)
        return ChatProvider(
            name, model=model, word_range=word_range, **get_endpoint_options(name)
        )

    store_options = get_endpoint_options("storefront") | {
        attribute: get_conf(f"storefront.{name}", getattr(HttpStorefront, attribute))
        for name, attribute in STOREFRONT_SETTINGS.items()
    }
    return Services(
        providers=[build_provider(name) for name in PROVIDER_ORDER],
        storefront=(
            HttpStorefront(**store_options)
            if store_options["url"] and store_options["token"]
            else None
        ),
        template=get_conf("template", LONG_TEMPLATE),
        tasks=int(get_conf("tasks", "0")) or spark.sparkContext.defaultParallelism,
        commits=int(get_conf("commits", "0")) or None,
        review=CopyRules() if get_conf("review", "false").lower() == "true" else None,
    )

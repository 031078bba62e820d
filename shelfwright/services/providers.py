"""Text generation providers and their fallback chain."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from shelfwright.services.errors import try_call, replace_lone_surrogates
from shelfwright.services.http import (
    OK,
    RateLimiter,
    Transport,
    send_with_backoff,
    post_json,
)


class Request(NamedTuple):
    """The JSON chat request for one product, with the job's context for its SKU."""

    body: str
    context: Any = None


class Reply(NamedTuple):
    """A provider's raw response, or the error message if none was received."""

    http_status: int | None = None
    body: str | None = None
    error_text: str | None = None

    def content(self) -> str | None:
        """Return the first choice's message content, or None if the reply is unusable."""
        if self.http_status != OK:
            return None
        try:
            payload = json.loads(self.body, parse_constant=_reject_json_constant)
            content = payload["choices"][0]["message"]["content"]
        except (ValueError, TypeError, LookupError, RecursionError):
            return None
        return replace_lone_surrogates(content) if isinstance(content, str) else None

    def fault(self) -> str:
        """Return the failure reason for a reply with no ``content``."""
        return self.error_text or f"no text in a reply with status {self.http_status}"


NOT_RECORDED_REPLY = Reply(error_text="no reply is recorded for this product")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class Provider(ABC):
    """Base class for services that generate product descriptions.

    Each task gets its own copy, so subclasses must be picklable and should open connections
    lazily. ``requests_per_minute`` is the job-wide rate limit. If ``word_range`` is set, a
    description whose word count is outside that range counts as a failed call.
    """

    name: str
    model: str = "default"
    requests_per_minute: float | None = None
    word_range: range | None = None

    def has_credentials(self) -> bool:
        """Return whether credentials are configured. Providers without them are never called."""
        return True

    @abstractmethod
    def complete(self, request: Request) -> Reply:
        """Run one completion request. An exception fails the call for that product only."""

    def complete_batch(self, requests: Iterable[Request]) -> list[Reply]:
        """Return one reply per request, in order. Override for batched or concurrent calls."""
        return [self.complete_safely(request) for request in requests]

    def complete_safely(self, request: Request) -> Reply:
        """Call ``complete``, converting any exception to a reply with only ``error_text`` set."""
        reply, error = try_call(self.complete, request)
        return reply or Reply(error_text=error)


@dataclass(frozen=True)
class ChatProvider(Provider):
    """A chat completion client using bearer auth. See ``send_with_backoff`` for ``pauses``."""

    name: str
    url: str | None
    model: str = "default"
    token: str | None = field(default=None, repr=False)
    requests_per_minute: float | None = None
    connections_per_task: int = 4
    word_range: range | None = None
    pauses: Sequence[float] = ()
    transport: Transport = field(default=post_json, repr=False)

    def has_credentials(self) -> bool:
        return bool(self.url and self.token)

    def complete(self, request: Request) -> Reply:
        headers = {"Authorization": f"Bearer {self.token}"}
        send = partial(self.transport, self.url, headers, request.body)
        return Reply(*send_with_backoff(send, self.pauses))

    def complete_batch(self, requests: Iterable[Request]) -> list[Reply]:
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            return list(pool.map(self.complete_safely, requests))


@dataclass(frozen=True)
class RecordedProvider(Provider):
    """Replays the named provider's latest logged reply, for dry runs with no API cost.

    The request's context must map provider names to their logged replies for the product.
    """

    name: str

    def complete(self, request: Request) -> Reply:
        recorded = (request.context or {}).get(self.name)
        return Reply(**recorded) if recorded else NOT_RECORDED_REPLY


class DescriptionResult(NamedTuple):
    """A product's description and the provider that generated it; both None if none succeeded."""

    description_source: str | None
    content: str | None
    calls_made: int
    provider_errors: str | None

    def after(self, provider: Provider, reply: Reply) -> DescriptionResult:
        """Return the result updated with the outcome of one more provider call."""
        if (content := reply.content()) is None:
            error = reply.fault()
        elif provider.word_range and len(content.split()) not in provider.word_range:
            error = f"a text of {len(content.split())} words"
        else:
            return DescriptionResult(
                provider.name, content, self.calls_made + 1, self.provider_errors
            )
        prior_errors = f"{self.provider_errors}; " if self.provider_errors else ""
        return DescriptionResult(
            None, None, self.calls_made + 1, f"{prior_errors}{provider.name}: {error}"
        )


def request_batch(
    provider: Provider, limiter: RateLimiter, requests: Sequence[Request]
) -> list[Reply]:
    """Send a rate-limited batch and return one reply per request, even if the whole batch fails."""
    replies, error = try_call(provider.complete_batch, limiter.paced(requests))
    return [Reply(error_text=error)] * len(requests) if error else replies


def request_with_fallback(
    providers: Sequence[Provider],
    limiters: Sequence[RateLimiter],
    batch: Sequence[Sequence[Request]],
) -> list[DescriptionResult]:
    """Try providers in order, falling back to the next for products still without a description.

    ``batch`` holds, for each product, one request per provider. Each provider is tried at most once.
    """
    results = [DescriptionResult(None, None, 0, None)] * len(batch)
    for provider_idx, (provider, limiter) in enumerate(zip(providers, limiters)):
        pending_indices = [
            i for i, result in enumerate(results) if result.content is None
        ]
        if not pending_indices:
            break
        replies = request_batch(
            provider, limiter, [batch[i][provider_idx] for i in pending_indices]
        )
        for i, reply in zip(pending_indices, replies, strict=True):
            results[i] = results[i].after(provider, reply)
    return results

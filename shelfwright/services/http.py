"""Minimal HTTP helpers for the service clients."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

OK = 200
CREATED = 201
UNPROCESSABLE_ENTITY = 422
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500

TIMEOUT_SECONDS = 60

# (url, headers, request body) -> (status code, response body)
Transport = Callable[[str, Mapping[str, str], str], tuple[int, str]]

T = TypeVar("T")


def post_json(url: str, headers: Mapping[str, str], body: str) -> tuple[int, str]:
    """Send a JSON POST request. HTTP error statuses are returned; only transport failures raise."""
    return _send("POST", url, headers, body)


def put_json(url: str, headers: Mapping[str, str], body: str) -> tuple[int, str]:
    """Send a JSON PUT request, with the same error handling as ``post_json``."""
    return _send("PUT", url, headers, body)


def send_with_backoff(
    send: Callable[[], tuple[int, str]], delays: Sequence[float]
) -> tuple[int, str]:
    """Send a request, retrying on HTTP 429 once after each of ``delays`` (in seconds)."""
    status, body = send()
    for delay in delays:
        if status != TOO_MANY_REQUESTS:
            break
        time.sleep(delay)
        status, body = send()
    return status, body


def _send(
    method: str, url: str, headers: Mapping[str, str], body: str
) -> tuple[int, str]:
    content_type = {"Content-Type": "application/json"}
    request = urllib.request.Request(url, body.encode(), content_type, method=method)
    for name, value in headers.items():
        # Credentials must not be forwarded to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


class RateLimiter:
    """Throttles one task's calls to its share of a rate limit split across ``tasks`` tasks."""

    def __init__(
        self, requests_per_minute: float | None, tasks: int | None = 1
    ) -> None:
        self._interval = (
            60 * tasks / requests_per_minute if requests_per_minute else 0.0
        )
        self._next_call = time.monotonic()

    def paced(self, requests: Iterable[T]) -> Iterator[T]:
        """Yield each request, sleeping as needed to stay within the rate limit."""
        for request in requests:
            if self._interval:
                time.sleep(max(0.0, self._next_call - time.monotonic()))
                self._next_call = time.monotonic() + self._interval
            yield request

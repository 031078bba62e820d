"""Storefront clients."""

from __future__ import annotations

import json
import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from shelfwright.services.errors import try_call
from shelfwright.services.http import (
    CREATED,
    OK,
    UNPROCESSABLE_ENTITY,
    Transport,
    send_with_backoff,
    post_json,
    put_json,
)

# The result of a request: (new listing ID, error message, status).
Outcome = tuple[int | None, str | None, str]


class Storefront(ABC):
    """Base class for clients that create listings. Only syncing requires ``update``.

    Each task gets its own copy, so subclasses must be picklable and should open connections
    lazily. ``requests_per_minute`` is the job-wide rate limit.
    """

    requests_per_minute: float | None = None

    @abstractmethod
    def create(self, listing: dict[str, Any], idempotency_key: str) -> int | None:
        """Create a listing and return its ID, or None if it is rejected. Raise on error.

        Spark retries tasks after executor loss, so this must be idempotent: a repeated key must
        return the existing listing's ID instead of creating a duplicate.
        """

    def update(self, listing_id: int, changes: dict[str, Any]) -> bool:
        """Update the given fields of a listing. Return False if rejected; raise on error."""
        raise NotImplementedError("this storefront cannot change listings")


@dataclass(frozen=True)
class HttpStorefront(Storefront):
    """A client for a JSON listings API that returns HTTP 422 for rejected listings.

    Attributes:
        url: the POST endpoint for new listings; returns 201 on success.
        token_header: the auth header, whose value is ``token_prefix`` followed by the token.
        wrapper: if set, the request payload is nested under this top-level key.
        id_path: the dot-separated path to the new listing's ID in the response.
        update_url: the PUT URL template, with ``{url}`` and ``{id}``; returns 200 on success.
        pauses: retry delays in seconds; see ``send_with_backoff``.
    """

    url: str
    token: str = field(repr=False)
    requests_per_minute: float | None = None
    token_header: str = "Authorization"
    token_prefix: str = "Bearer "
    wrapper: str | None = None
    id_path: str = "id"
    update_url: str = "{url}/{id}"
    pauses: Sequence[float] = ()
    transport: Transport = field(default=post_json, repr=False)
    update_transport: Transport = field(default=put_json, repr=False)

    def create(self, listing: dict[str, Any], idempotency_key: str) -> int | None:
        headers = {"Idempotency-Key": idempotency_key}
        if (
            body := self._call(self.transport, self.url, headers, listing, CREATED)
        ) is None:
            return None
        return int(reduce(operator.getitem, self.id_path.split("."), json.loads(body)))

    def update(self, listing_id: int, changes: dict[str, Any]) -> bool:
        url = self.update_url.format(url=self.url, id=listing_id)
        return self._call(self.update_transport, url, {}, changes, OK) is not None

    def _call(
        self,
        transport: Transport,
        url: str,
        headers: dict[str, str],
        payload: dict,
        expected_status: int,
    ) -> str | None:
        """Send an authenticated request and return the response body, or None if rejected."""
        headers = {self.token_header: self.token_prefix + self.token, **headers}
        request_body = json.dumps({self.wrapper: payload} if self.wrapper else payload)
        status, body = send_with_backoff(
            lambda: transport(url, headers, request_body), self.pauses
        )
        if status not in (expected_status, UNPROCESSABLE_ENTITY):
            raise RuntimeError(f"the storefront answered {status}: {body}")
        return body if status == expected_status else None


@dataclass(frozen=True)
class SandboxStorefront(Storefront):
    """A dry-run client that enforces the storefront's limits without persisting anything."""

    max_title_length: int = 255
    max_tags_length: int | None = 500

    def create(self, listing: dict[str, Any], idempotency_key: str) -> int | None:
        if (
            self.max_tags_length is not None
            and len(listing["tags"]) > self.max_tags_length
        ):
            raise ValueError(f"tags are longer than {self.max_tags_length} characters")
        if not 0 < len(listing["title"]) <= self.max_title_length:
            return None
        return int(idempotency_key, 16) % 2**63

    def update(self, listing_id: int, changes: dict[str, Any]) -> bool:
        return True


def try_create_listing(
    storefront: Storefront, listing: dict[str, Any], idempotency_key: str
) -> Outcome:
    """Create a listing. The status is ``created``, ``rejected`` or ``error``."""
    listing_id, error = try_call(storefront.create, listing, idempotency_key)
    return (
        listing_id,
        error,
        "error" if error else "rejected" if listing_id is None else "created",
    )


def try_update_listing(
    storefront: Storefront, listing_id: int, changes: dict[str, Any]
) -> Outcome:
    """Update a listing. The status is ``updated``, ``rejected`` or ``error``."""
    accepted, error = try_call(storefront.update, listing_id, changes)
    return None, error, "error" if error else "updated" if accepted else "rejected"

"""Stand-ins for outside services. They run inside tasks, so they note their calls in files."""

from __future__ import annotations

import json
import re
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from shelfwright.services.providers import ChatProvider, Provider, Reply
from shelfwright.services.storefronts import SandboxStorefront, Storefront

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SharedLog:
    """A list that many processes can add to."""

    folder: Path

    def add(self, entry) -> None:
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entry))

    def entries(self) -> list:
        # A task that is killed while it writes can leave an empty file.
        return [
            json.loads(text)
            for path in self.folder.glob("*")
            if (text := path.read_text())
        ]


def make_reply_body(content) -> str:
    """A made-up chat completion with the given content."""
    return json.dumps({"choices": [{"message": {"content": content}}]})


def make_stub_provider(name: str, status: int, content: str, **options) -> ChatProvider:
    """A provider that gives every product the same reply. Its address and token are made up."""
    url = "https://llm.example"
    answer = (status, make_reply_body(content))
    return ChatProvider(name, url, token="t0k", transport=lambda *_: answer, **options)


def extract_requested_title(request_body: str) -> str:
    return re.search(
        "Product: (.*)", json.loads(request_body)["messages"][1]["content"]
    )[1]


@dataclass(frozen=True)
class ScriptedProvider(Provider):
    """Describes a product whose title holds this provider's name, and raises on the others."""

    name: str
    journal: SharedLog
    credentials: bool = True

    def has_credentials(self):
        return self.credentials

    def complete_batch(self, requests):
        batch = list(requests)
        self.journal.add([extract_requested_title(request.body) for request in batch])
        return super().complete_batch(batch)

    def complete(self, request):
        if self.name not in extract_requested_title(request.body):
            raise TimeoutError("no answer")
        return Reply(200, make_reply_body(f" by {self.name}\n"))

    def asked(self) -> list[str]:
        return sorted(title for batch in self.journal.entries() for title in batch)


@dataclass(frozen=True)
class SpyStorefront(Storefront):
    """The sandbox, with a journal. Its task dies on the title ``fatal``, like a lost executor."""

    journal: SharedLog
    fatal: str | None = None

    def create(self, listing, idempotency_key):
        if listing["title"] == self.fatal:
            raise SystemExit("executor lost")
        self.journal.add({"key": idempotency_key, **listing})
        return SandboxStorefront().create(listing, idempotency_key)

    def keys(self) -> set[str]:
        return {entry["key"] for entry in self.journal.entries()}

    def sent(self) -> list[str]:
        return sorted(entry["title"] for entry in self.journal.entries())


class InterruptedStorefront(SpyStorefront):
    """The first attempt at its task dies just after the third listing was created."""

    def create(self, listing, idempotency_key):
        listing_id = super().create(listing, idempotency_key)
        if TaskContext.get().attemptNumber() == 0 and len(self.sent()) == 3:
            raise SystemExit("executor lost")
        return listing_id


class FailAfterLimitStorefront(SpyStorefront):
    """Every task dies once 180 listings have been created."""

    def create(self, listing, idempotency_key):
        if len(list(self.journal.folder.glob("*"))) >= 180:
            raise SystemExit("executor lost")
        return super().create(listing, idempotency_key)

"""Tests for provider requests and response validation. Tokens, URLs and descriptions are fake."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request

import pytest
from shelfwright.functions.prompts import LONG_TEMPLATE
from shelfwright.jobs.describing import describe_catalog
from shelfwright.plans.descriptions import live_seo_descriptions
from shelfwright.services.http import RateLimiter, post_json
from shelfwright.services.providers import (
    ChatProvider,
    Provider,
    Reply,
    Request,
    request_with_fallback,
)
from shelfwright.services.settings import Services, load_services
from tests.fakes import (
    SharedLog,
    ScriptedProvider,
    extract_requested_title,
    make_reply_body,
    make_stub_provider,
)
from tests.support import collect_dicts, settings, table, collect_sorted_tuples


def make_products_with_titles(spark, *titles):
    return table(spark, "stored_products", [{"title": title} for title in titles])


def test_fallback_provider_is_called_only_when_earlier_providers_fail(spark, tmp_path):
    primary, unauthenticated, secondary = (
        ScriptedProvider(name, SharedLog(tmp_path / name), credentials=name != "locked")
        for name in ("first", "locked", "second")
    )
    products = make_products_with_titles(
        spark, "first second", "second locked", "locked"
    )
    descriptions = describe_catalog(
        products, Services([primary, unauthenticated, secondary]), str(tmp_path / "out")
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            descriptions, "product_id", "description_source", "body_html", "calls_made"
        ) == [
            (1, "first", "by first", 1),
            (2, "second", "by second", 2),
            (
                3,
                "template",
                "Meet the locked from our trusted vendor. Get yours now.",
                2,
            ),
        ]
    assert primary.asked() == ["first second", "locked", "second locked"]
    assert unauthenticated.asked() == []
    assert secondary.asked() == ["locked", "second locked"]


def test_requests_are_batched_and_not_repeated_across_runs(spark, tmp_path):
    provider = ScriptedProvider("item", SharedLog(tmp_path / "calls"))
    titles = [f"item {i:03}" for i in range(260)]
    services = Services([provider], tasks=1, commits=1)
    for count in (250, 260):
        products = make_products_with_titles(spark, *titles[:count])
        descriptions = describe_catalog(products, services, str(tmp_path / "out"))
        assert descriptions.count() == count
    assert sorted(map(len, provider.journal.entries())) == [10, 50, 100, 100]
    assert provider.asked() == titles


def test_stored_description_is_not_reused_for_changed_product(spark, tmp_path):
    for title in ("Mug", "Jug"):
        descriptions = describe_catalog(
            make_products_with_titles(spark, title), Services(), str(tmp_path / "o")
        )
        assert [title in row.body_html for row in descriptions.collect()] == [True]


def test_first_successful_response_replaces_template_and_is_reused(spark, tmp_path):
    products = make_products_with_titles(spark, "Mug")
    results = []
    for status, text in [(429, "slow down"), (200, "First."), (200, "Second.")]:
        services = Services(
            [make_stub_provider("live", status, text)], template="Stock."
        )
        descriptions = describe_catalog(products, services, str(tmp_path))
        results += collect_sorted_tuples(
            descriptions, "action", "description_source", "body_html", "calls_made"
        )
    assert results == [
        ("new", "template", "Stock.", 1),
        ("retried", "live", "First.", 1),
        ("reused", "live", "First.", 0),
    ]


def test_rate_limited_request_is_retried_after_each_backoff():
    statuses = iter([429, 429, 200, 429, 429, 429, 500])
    provider = ChatProvider(
        "live", "", pauses=(0, 0), transport=lambda *_: (next(statuses), "")
    )
    assert [provider.complete(Request("{}")).http_status for _ in range(3)] == [
        200,
        429,
        500,
    ]


def test_out_of_range_word_count_falls_back_to_next_provider():
    texts = {"mute": "", "wordy": "word " * 201, "right": "word " * 150}
    providers = [
        make_stub_provider(name, 200, texts[name], word_range=range(150, 201))
        for name in texts
    ]
    (result,) = request_with_fallback(
        providers, [RateLimiter(None)] * 3, [[Request("{}")] * 3]
    )
    errors = "mute: a text of 0 words; wordy: a text of 201 words"
    assert result == ("right", texts["right"], 3, errors)


def test_batch_failure_falls_back_to_next_provider():
    class FailingProvider(Provider):
        name = "down"

        def complete(self, request):
            raise AssertionError("only whole batches are taken")

        def complete_batch(self, requests):
            raise ConnectionError("down")

    fallback = ChatProvider(
        "up", "https://up.example", transport=lambda *_: (200, make_reply_body(""))
    )
    (result,) = request_with_fallback(
        [FailingProvider(), fallback], [RateLimiter(None)] * 2, [[Request("{}")] * 2]
    )
    assert result == ("up", "", 2, "down: ConnectionError: down")


def test_lone_surrogate_in_response_is_replaced():
    assert Reply(200, make_reply_body(f"a{chr(0xD800)}b")).content() == "a?b"


def test_provider_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    call_log = SharedLog(tmp_path / "calls")

    def transport(url, headers, body):
        call_log.add(
            [time.time(), url, headers["Authorization"], json.loads(body)["model"]]
        )
        return (
            (429, "slow down")
            if extract_requested_title(body) == "0"
            else (200, make_reply_body("Copy."))
        )

    provider = ChatProvider(
        "live", "https://llm.example", "m", "t0k", 1200, transport=transport
    )
    products = make_products_with_titles(spark, *map(str, range(44)))
    descriptions = describe_catalog(
        products, Services([provider], tasks=4), str(tmp_path / "out")
    )
    source_counts = descriptions.groupBy("description_source").count()
    assert collect_sorted_tuples(source_counts) == [("live", 43), ("template", 1)]
    errors = descriptions.select("provider_errors").dropna()
    assert collect_sorted_tuples(errors) == [
        ("live: no text in a reply with status 429",)
    ]
    calls = sorted(call_log.entries())
    assert {tuple(call[1:]) for call in calls} == {
        ("https://llm.example", "Bearer t0k", "m")
    }
    # After each task's first request, the remaining 40 take two seconds at 20 requests per second.
    assert calls[-1][0] - calls[0][0] > 1.9


def test_post_json_returns_http_errors_and_omits_credentials_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert "Authorization" in request.unredirected_hdrs and request.data == b"{}"
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert post_json("https://llm.example", {"Authorization": "x"}, "{}") == (
        429,
        "slow down",
    )


def test_services_are_loaded_from_spark_conf(spark):
    conf = {
        "spark.shelfwright.primary.url": "https://one.example",
        "spark.shelfwright.secondary.url": "https://two.example",
        "spark.shelfwright.secondary.token": "t0k",
        "spark.shelfwright.secondary.requestsPerMinute": "600",
    }
    with settings(spark, conf):
        services = load_services(spark)
    assert [
        (p.name, p.has_credentials(), p.requests_per_minute) for p in services.providers
    ] == [
        ("primary", False, None),
        ("secondary", True, 600),
    ]
    assert all(p.pauses and p.word_range == range(150, 201) for p in services.providers)
    assert services.storefront is None and "t0k" not in repr(services)


def test_all_products_use_full_length_template_without_credentials(
    spark, awkward, tmp_path
):
    rows = collect_dicts(live_seo_descriptions(spark, awkward, store=str(tmp_path)))
    assert len(rows) == spark.read.parquet(str(tmp_path)).count() == 200
    assert {
        (r["description_source"], r["calls_made"], r["length_ok"]) for r in rows
    } == {("template", 0, True)}


GOOD_DESCRIPTION = LONG_TEMPLATE.format(
    title="Oak Bowl 20", vendor="Acme", product_type="kitchen"
)

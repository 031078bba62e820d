"""Tests for syncing the storefront through a configured client. URLs and tokens are fake."""

from __future__ import annotations

import json
from dataclasses import replace

from shelfwright.jobs.syncing import sync_listings
from shelfwright.services.settings import load_services
from tests.fakes import SharedLog
from tests.support import at, settings, table, collect_sorted_tuples

STOREFRONT_CONFIG = {
    "url": "https://shop.example/items",
    "token": "t0k",
    "tokenHeader": "X-Token",
    "tokenPrefix": "",
    "wrapper": "item",
    "idPath": "item.number",
}


def test_sync_sends_each_request_once_and_isolates_failures(spark, tmp_path):
    request_log = SharedLog(tmp_path / "requests")

    def transport(url, headers, body):
        item = json.loads(body)["item"]
        request_log.add(
            [url.removeprefix(STOREFRONT_CONFIG["url"]), headers["X-Token"], item]
        )
        status = {None: 200, "Jug": 201, "Pan": 422, "Pot": 503}[item.get("title")]
        return status, '{"item": {"number": 77}}'

    with settings(
        spark,
        {f"spark.shelfwright.storefront.{k}": v for k, v in STOREFRONT_CONFIG.items()},
    ):
        services = load_services(spark)
    client = replace(
        services.storefront, transport=transport, update_transport=transport
    )
    titles = ("Mug", "Mug", "Jug", "Pan", "Pot", "By hand")
    published_listing = {
        "published": True,
        "variants": [{"price": "1.00"}, {"price": "2.00"}],
    }
    listings = [published_listing | {"created_at": at(days=day)} for day in (1, 0)]
    listings.append(
        {"title": "By hand", "vendor": "Default Vendor", "created_at": at()}
    )
    publish_log = [
        {"title": "Mug", "http_status": 201, "listing_id": listing_id}
        for listing_id in (1, 2)
    ]
    input_dfs = (
        table(
            spark,
            "stored_products",
            [{"title": title, "price": 4.5} for title in titles],
        ),
        table(spark, "publish_log", publish_log),
        table(spark, "store_listings", listings),
    )
    for _ in range(2):
        outcomes_df = sync_listings(
            *input_dfs, replace(services, storefront=client), str(tmp_path / "out")
        )
        assert collect_sorted_tuples(
            outcomes_df, "product_id", "listing_id", "action", "status", "created_id"
        ) == [
            (1, 1, "unpublish", "updated", None),
            (1, 2, "reprice", "updated", None),
            (3, None, "create", "created", 77),
            (4, None, "create", "rejected", None),
            (5, None, "create", "error", None),
        ]
    assert [token for _, token, _ in request_log.entries()] == ["t0k"] * 5
    assert {path: item for path, _, item in request_log.entries() if path} == {
        "/1": {"published": False},
        "/2": {"variants": [{"price": "4.5"}, {"price": "2.00"}]},
    }

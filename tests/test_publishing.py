"""Tests for publishing, failure recovery and the daily workflow. Tokens and URLs are fake."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest
from shelfwright.jobs import cleaning
from shelfwright.jobs.daily import Locations, run_daily, run_id_for
from shelfwright.jobs.publishing import (
    publish_products,
    publish_table,
    read_ledger,
    read_run,
)
from shelfwright.operators.publishing import outcome_counts
from shelfwright.operators.storefront import build_unconfirmed_history
from shelfwright.services.settings import Services
from shelfwright.services.storefronts import HttpStorefront
from shelfwright.sources.ledger import portions
from shelfwright.sources.parquet import IncompleteTableError, replace_table
from tests.fakes import (
    InterruptedStorefront,
    SharedLog,
    ScriptedProvider,
    FailAfterLimitStorefront,
    SpyStorefront,
)
from tests.support import at, collect_dicts, table, collect_sorted_tuples


@pytest.fixture
def storefront(tmp_path):
    return SpyStorefront(SharedLog(tmp_path / "listings"))


@pytest.fixture
def products(spark):
    rows = [
        {"title": "Mug", "price": 45.5},
        {"title": "Mug"},
        {"title": ""},
        {"tags": "t" * 501},
    ]
    return table(spark, "stored_products", rows)


def report(root, date):
    return json.loads((root / "reports" / f"summary_{date}.json").read_text())


def test_each_key_is_sent_once_and_failures_are_isolated(
    products, storefront, tmp_path
):
    run = publish_products(
        products, Services(storefront=storefront), str(tmp_path / "out"), 1
    )
    assert collect_sorted_tuples(run.outcomes, "product_id", "status") == [
        (1, "created"),
        (2, "skipped"),
        (3, "rejected"),
        (4, "error"),
    ]
    assert collect_sorted_tuples(run.dead_letters, "product_id", "title") == [
        (3, ""),
        (4, None),
    ]
    assert json.loads(run.result()["body"]) == {
        "message": "Successfully processed 1 products",
        "total_products": 4,
        "processed_count": 1,
    }
    assert storefront.sent() == ["", "Mug", "Untitled Product"]
    (mug,) = (
        entry for entry in storefront.journal.entries() if entry["title"] == "Mug"
    )
    assert (mug["variants"], mug["published"], "sku" in mug) == (
        [{"price": "45.5"}],
        True,
        False,
    )


def test_next_run_retries_only_failed_products(products, storefront, tmp_path):
    services = Services(storefront=storefront)
    for run_id in (1, 2):
        run = publish_products(products, services, str(tmp_path / "out"), run_id)
    assert collect_sorted_tuples(
        run.outcomes, "product_id", "status", "earlier_attempts"
    ) == [
        (1, "already_published", 1),
        (2, "already_published", 1),
        (3, "rejected", 1),
        (4, "error", 1),
    ]
    assert storefront.sent() == ["", "", "Mug", "Untitled Product", "Untitled Product"]


def test_interrupted_run_resumes_from_ledger(spark, storefront, tmp_path):
    titles = [f"item {number:02}" for number in range(30)]
    products_df = table(
        spark, "stored_products", [{"title": title} for title in titles]
    )
    provider = ScriptedProvider("item", SharedLog(tmp_path / "calls"))
    services = Services([provider], storefront, tasks=2, commits=3)
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="executor lost"):
        failing_services = replace(
            services, storefront=replace(storefront, fatal="item 00")
        )
        publish_products(products_df, failing_services, output_dir, 1)
    committed_titles = [
        title
        for (title,) in collect_sorted_tuples(read_ledger(spark, output_dir), "title")
    ]
    assert 0 < len(committed_titles) < len(titles)

    run = publish_products(products_df, services, output_dir, 1)
    assert collect_sorted_tuples(run.outcomes, "title", "status") == [
        (title, "created") for title in titles
    ]
    assert collect_sorted_tuples(read_ledger(spark, output_dir), "title") == [
        (title,) for title in titles
    ]
    assert provider.asked() == titles
    assert all(storefront.sent().count(title) == 1 for title in committed_titles)
    assert len(storefront.keys()) == len(titles)


def test_late_failure_loses_only_one_batch_with_default_settings(spark, tmp_path):
    request_log = SharedLog(tmp_path / "listings")
    output_dir = str(tmp_path / "out")
    products_df = table(
        spark, "stored_products", [{"title": f"item {n}"} for n in range(200)]
    )
    with pytest.raises(Exception, match="executor lost"):
        publish_products(
            products_df,
            Services(storefront=FailAfterLimitStorefront(request_log)),
            output_dir,
            1,
        )
    committed_count = read_ledger(spark, output_dir).count()
    sent_count = len(request_log.entries())
    publish_products(
        products_df, Services(storefront=SpyStorefront(request_log)), output_dir, 1
    )
    assert (
        committed_count >= 80
        and len(request_log.entries()) - sent_count == 200 - committed_count
    )


def test_commit_batches_are_bounded_by_fraction_row_count_and_duration():
    assert [
        Services().commits_for(row_count) for row_count in (100, 101, 50_000, 10**8)
    ] == [1, 2, 3, 100]
    rate_limited = Services(
        storefront=HttpStorefront("https://shop.example", "t0k", 120), tasks=2
    )
    assert rate_limited.commits_for(60_000) == 100


def test_rejected_product_description_is_regenerated_only_if_prompt_changes(
    spark, storefront, tmp_path
):
    provider = ScriptedProvider("item", SharedLog(tmp_path / "calls"))
    services = Services([provider], storefront)
    calls = []
    for run_id, features in enumerate(["round", "round", "square"]):
        rejected_product = {
            "title": "item" * 99,
            "features": features,
            "price": 1.0 + run_id,
        }
        products_df = table(spark, "stored_products", [rejected_product])
        run = publish_products(products_df, services, str(tmp_path / "out"), run_id)
        calls += collect_sorted_tuples(run.descriptions, "body_html", "calls_made")
    assert calls == [("by item", 1), ("by item", 0), ("by item", 1)]
    assert (len(provider.asked()), len(storefront.sent())) == (2, 3)


def test_listing_from_unconfirmed_attempt_is_not_recreated(spark, storefront, tmp_path):
    attempts = [{"title": title, "attempted_at": at()} for title in ("Mug", "Jug")]
    listings_df = table(
        spark, "store_listings", [{"title": "Mug", "created_at": at(seconds=5)}]
    )
    history_df = build_unconfirmed_history(
        table(spark, "publish_log", attempts), listings_df
    )
    products_df = table(spark, "stored_products", attempts)
    publish_products(
        products_df,
        Services(storefront=storefront),
        str(tmp_path / "out"),
        1,
        history_df,
    )
    assert storefront.sent() == ["Jug"]


def test_retried_task_reuses_idempotency_keys_and_is_recorded_once(spark, tmp_path):
    storefront = InterruptedStorefront(SharedLog(tmp_path / "listings"))
    output_dir = str(tmp_path / "o")
    products_df = table(
        spark, "stored_products", [{"title": title} for title in "abcde"]
    )
    publish_products(
        products_df, Services(storefront=storefront, tasks=1), output_dir, 1
    )
    assert (len(storefront.sent()), len(storefront.keys())) == (3 + 5, 5)
    assert collect_sorted_tuples(read_ledger(spark, output_dir), "title") == [
        (title,) for title in "abcde"
    ]


def test_table_without_ids_or_prices_creates_listings_without_variants(
    spark, storefront, tmp_path
):
    path = str(tmp_path / "table")
    spark.createDataFrame([("Mug",), ("Jug",)], ["title"]).write.parquet(path)
    result = publish_table(
        spark, path, Services(storefront=storefront), str(tmp_path / "out"), 1
    )
    assert (result["statusCode"], json.loads(result["body"])["processed_count"]) == (
        200,
        2,
    )
    assert not any("variants" in entry for entry in storefront.journal.entries())


def test_failed_stage_returns_500_with_error_message(spark, storefront, tmp_path):
    services = Services(storefront=storefront)
    result = publish_table(
        spark, str(tmp_path / "nowhere"), services, str(tmp_path / "out"), 1
    )
    assert (
        result["statusCode"] == 500 and "nowhere" in json.loads(result["body"])["error"]
    )


def test_http_storefront_distinguishes_created_rejected_and_error_responses():
    def transport(url, headers, body):
        assert headers["Idempotency-Key"] == "key"
        return json.loads(body)["answer"], '{"id": 12}'

    client = HttpStorefront("https://shop.example", "t0k", transport=transport)
    assert client.create({"answer": 201}, "key") == 12
    assert client.create({"answer": 422}, "key") is None
    with pytest.raises(RuntimeError, match="503"):
        client.create({"answer": 503}, "key")


def test_failure_is_reported_and_rerun_overwrites_only_its_date(
    spark, storefront, tmp_path
):
    raw_path = tmp_path / "raw.csv"
    output_paths = Locations.under(str(tmp_path))
    services = Services(storefront=storefront)
    raw_path.write_text("title,sku\nMug,M\n Mug,M\n")
    run_daily(spark, str(raw_path), output_paths, services, datetime(2025, 3, 1, 2))
    first_report = report(tmp_path, "20250301")
    assert first_report["execution_date"] == "2025-03-01T02:00:00"
    assert first_report["status"] == "completed"

    raw_path.write_text("title,sku\nMug,M\nJug,J\nJug,J\n ,E\n")
    with pytest.raises(Exception, match="executor lost"):
        failing_services = Services(storefront=replace(storefront, fatal="Jug"))
        run_daily(spark, str(raw_path), output_paths, failing_services, at(days=1))
    stages = report(tmp_path, "20250302")["components"]
    assert stages == {"etl": "completed", "processing": "failed", "upload": "failed"}

    for _ in range(2):
        (metrics,) = collect_dicts(
            run_daily(spark, str(raw_path), output_paths, services, at(days=1))
        )
        assert metrics == {
            "report_key": "reports/summary_20250302.json",
            "raw_rows": 4,
            "total_products": 3,
            "missing_titles": 1,
            "gate_ok": True,
            "from_template": 2,
            "processed_count": 1,
            "failed_count": 1,
            "skipped_count": 1,
            "status": "partial",
        }
    assert report(tmp_path, "20250302")["status"] == "partial"
    assert report(tmp_path, "20250301") == first_report
    assert [title for title in storefront.sent() if title] == ["Jug", "Mug"]


def test_commit_batches_have_low_read_amplification(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr("string(id) AS key")
    keys, scanned_count = [], 0
    for batch_df in portions(df, "key", lambda count: 5):
        keys += batch_df.collect()
        scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_count += scan.metrics().apply("numOutputRows").value()
    assert len(keys) == len(set(keys)) == 30_000
    assert scanned_count < 1.2 * 30_000


EDGE_CASE_FEED = [
    *[
        {"title": None, "sku": None},
        {"title": "", "sku": "E"},
        {"title": "Mug", "sku": None},
    ]
    * 2,
    {"title": " Mug", "sku": None},
    *({"row_id": 50, "title": title, "sku": "J"} for title in ("Jug", "Jug", "Cup")),
]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_FEED], ids=["no rows", "nulls and repeated ids"]
)
def test_daily_metrics_match_outcomes_without_scanning_them(
    spark, storefront, tmp_path, rows
):
    feed_df = table(spark, "product_feed", rows)
    output_paths = Locations.under(str(tmp_path))
    metrics_df = run_daily(
        spark, feed_df, output_paths, Services(storefront=storefront), at()
    )
    outcomes_df = read_run(spark, output_paths.publishing, run_id_for(at())).outcomes
    counts_df = outcomes_df.agg(*outcome_counts())
    assert collect_dicts(metrics_df.select(counts_df.columns)) == collect_dicts(
        counts_df
    )
    assert not set(metrics_df.inputFiles()) & set(outcomes_df.inputFiles())


def test_nothing_is_published_if_quality_gate_fails(
    spark, storefront, tmp_path, monkeypatch
):
    def write_with_extra_row(rows, path):
        written_df = replace_table(rows, path)
        written_df.limit(1).write.mode("append").parquet(path)
        return written_df

    monkeypatch.setattr(cleaning, "replace_table", write_with_extra_row)
    feed_df = table(spark, "product_feed", [{"title": "Mug"}])
    output_paths = Locations.under(str(tmp_path))
    with pytest.raises(IncompleteTableError):
        run_daily(spark, feed_df, output_paths, Services(storefront=storefront), at())
    assert storefront.sent() == []
    assert set(report(tmp_path, "20250301")["components"].values()) == {"failed"}

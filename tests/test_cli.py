"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from shelfwright.cli import main
from tests.support import make_arrow_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "upload.csv").write_text(
        "title,sku,price\nMug,M,4.50\nMug,M,5\nJug,J,\n"
    )
    return tmp_path / "raw"


def test_cleaned_table_can_be_described_and_published(run, raw, tmp_path):
    run("clean", raw, tmp_path / "clean")
    assert "template" in run("describe", tmp_path / "clean", tmp_path / "copy")
    stdout = run(
        "publish", tmp_path / "clean", tmp_path / "sent", "--run-id", 1, "--sandbox"
    )
    assert json.loads(json.loads(stdout)["body"])["processed_count"] == 2


def test_publish_fails_without_storefront(run, awkward, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        run("publish", f"{awkward}/stored_products.parquet", tmp_path, "--run-id", 1)


def test_daily_run_prints_metrics(run, raw, tmp_path):
    stdout = run(
        "daily", raw, tmp_path, "--execution-at", "2025-03-17T02:00", "--sandbox"
    )
    metrics = json.loads(stdout)
    assert (metrics["raw_rows"], metrics["status"]) == (3, "completed")
    assert (tmp_path / "sandbox" / metrics["report_key"]).is_file()


def test_ingest_load_json_and_merge_print_summaries(run, raw, awkward, tmp_path):
    assert "holds 2 products" in run(
        "ingest", raw, tmp_path / "table", tmp_path / "checkpoint"
    )
    assert "quarantined" in run(
        "load-json", f"{awkward}/product_json.parquet", tmp_path / "json"
    )
    table_paths = (
        f"{awkward}/{name}.parquet" for name in ("stored_products", "product_feed")
    )
    assert "updated" in run("merge", *table_paths, tmp_path / "merged")


def test_load_csv_consolidate_and_sync_print_summaries(run, raw, awkward, tmp_path):
    def get_table_paths(*names):
        return (f"{awkward}/{name}.parquet" for name in names)

    assert "accepted" in run("load-csv", raw, tmp_path / "typed")
    channel_paths = get_table_paths("product_feed", "csv_files", "product_json")
    assert "feed" in run("consolidate", *channel_paths, tmp_path / "all")
    stored, log, listings = get_table_paths(
        "stored_products", "publish_log", "store_listings"
    )
    assert "created" in run(
        "sync", stored, log, listings, tmp_path / "synced", "--sandbox"
    )
    history_args = ("--log", log, "--listings", listings)
    stdout = run(
        "publish", stored, tmp_path / "sent", "--run-id", 1, "--sandbox", *history_args
    )
    assert json.loads(stdout)["statusCode"] == 200


def test_streaming_jobs_stop_after_processing_available_data(run, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(
        make_arrow_table("product_feed", [{"sku": "M", "price": 9.0}]),
        landing / "1.parquet",
    )
    pq.write_table(
        make_arrow_table("stored_products", [{"sku": "M", "price": 1.0}]),
        tmp_path / "stored",
    )
    outputs = (tmp_path / "alerts", tmp_path / "alerts-checkpoint")
    assert "1 rows" in run(
        "stream", "price_watch", landing, tmp_path / "stored", *outputs
    )
    outputs = (tmp_path / "sent", tmp_path / "sent-checkpoint")
    assert "1 rows" in run("publish-new", landing, *outputs, "--sandbox")
    assert [[path.name for path in directory.iterdir()] for directory in outputs] == [
        ["sandbox"]
    ] * 2


def test_query_can_be_run_by_name(spark, run, awkward, tmp_path):
    assert "500" in run("query", "row_count", awkward)
    run("query", "quality_report", awkward, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2

"""Streaming jobs must produce the same table regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import html
import uuid
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfwright.operators import skew
from shelfwright.operators.cleaning import clean_products
from shelfwright.plans import streams
from shelfwright.services.settings import Services
from shelfwright.sources import csv
from shelfwright.sources.tables import stream_folder
from shelfwright.streaming import ingest, monitors, tables
from shelfwright.streaming.dedup import deduplicate_within_batches
from shelfwright.streaming.publishing import build_publish_job
from shelfwright.streaming.unpublished import unpublished_replies
from tests.fakes import SharedLog, SpyStorefront
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    collect_dicts,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
)


class StreamJobHarness:
    """Manage the landing, output and checkpoint directories of a streaming job."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.paths = (str(root / "output"), str(root / "checkpoint"))

    def folder(self, name):
        (self.root / name).mkdir(exist_ok=True)
        return str(self.root / name)

    def stream(self, name):
        return stream_folder(self.spark, self.folder(name), name)

    def land(self, name, rows):
        pq.write_table(
            make_arrow_table(name, rows),
            f"{self.folder(name)}/{uuid.uuid4().hex}.parquet",
        )

    def lose_last_commit(self):
        """Delete the latest commit to simulate a crash between a batch's writes and its commit."""
        (commits_dir,) = (self.root / "checkpoint").rglob("commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_in_parts(self, run_job, rows_by_table, num_parts=3):
        """Land the rows in parts, running the job after each. Simulate a crash in the second run."""
        for part in range(num_parts):
            for name, rows in rows_by_table.items():
                self.land(
                    name,
                    rows[
                        part
                        * len(rows)
                        // num_parts : (part + 1)
                        * len(rows)
                        // num_parts
                    ],
                )
            result_df = run_job()
            if part == 1:
                self.lose_last_commit()
        return result_df


@pytest.fixture
def site(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


@pytest.fixture
def feed(awkward):
    return read_stored_rows(awkward, "product_feed")


def trim_spaces(text):
    return text and text.strip(" ")


def clamp_price(price):
    return price if price and price > 0 else 0.0


@pytest.mark.parametrize(
    ("job", "inputs", "statement"),
    [
        (ingest.latest_products, ["product_feed"], streams.STREAM_LATEST_PRODUCTS_SQL),
        (monitors.feed_quality, ["product_feed"], streams.STREAM_FEED_QUALITY_SQL),
        (
            monitors.provider_health,
            ["provider_calls"],
            streams.STREAM_PROVIDER_HEALTH_SQL,
        ),
        (
            ingest.validated_records,
            ["product_json"],
            f"SELECT record_id, route FROM ({streams.STREAM_JSON_VALIDATION_SQL})",
        ),
        (
            unpublished_replies,
            ["provider_calls", "publish_log"],
            streams.STREAM_UNPUBLISHED_REPLIES_SQL,
        ),
    ],
    ids=[
        "latest products",
        "feed quality",
        "provider health",
        "json",
        "unpublished replies",
    ],
)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    site, awkward, job, inputs, statement
):
    result_df = site.run_in_parts(
        lambda: job(*map(site.stream, inputs), *site.paths).catch_up(),
        {name: read_stored_rows(awkward, name) for name in inputs},
    )
    expected = run_sql(statement, awkward)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def test_provider_health_drops_late_calls_only_beyond_max_delay(site):
    job = monitors.provider_health(
        site.stream("provider_calls"), *site.paths, max_delay="2 days"
    )
    for days in ([10], [10, 9, 1]):
        calls = [
            {"call_id": day, "provider": "primary", "called_at": at(days=day)}
            for day in days
        ]
        site.land("provider_calls", calls)
        windows = collect_sorted_tuples(job.catch_up(), "window_start", "calls")
    assert windows == [
        (at(days=day, minutes=offset), 1) for day in (9, 10) for offset in (-10, -5, 0)
    ]


def test_price_alerts_are_emitted_exactly_once(spark, site, awkward, feed):
    catalog_df = spark.read.parquet(f"{awkward}/stored_products.parquet")
    job = monitors.price_watch(site.stream("product_feed"), catalog_df, *site.paths)
    alerts_df = site.run_in_parts(job.catch_up, {"product_feed": feed})
    assert_same_rows(
        alerts_df.toArrow(), run_sql(streams.STREAM_PRICE_ALERTS_SQL, awkward)
    )


def test_ingest_keeps_one_source_row_per_key(spark, site, feed):
    def run_ingest():
        return ingest.ingest_new_files(spark, site.folder("product_feed"), *site.paths)

    clean_rows = collect_dicts(site.run_in_parts(run_ingest, {"product_feed": feed}))
    key_counts = Counter((row["raw_title"], row["sku"]) for row in clean_rows)
    assert key_counts == Counter({(row["title"], row["sku"]) for row in feed})
    feed_by_id = {row["row_id"]: row for row in feed}
    for row in clean_rows:
        raw = feed_by_id[row["row_id"]]
        assert (row["raw_title"], row["title"]) == (
            raw["title"],
            trim_spaces(raw["title"]),
        )
        assert row["vendor"] == (trim_spaces(raw["vendor"]) or "Unknown Vendor")
        assert row["price"] == clamp_price(raw["price"])
    assert run_ingest().count() == len(clean_rows)


def test_csv_files_of_any_size_are_ingested_without_updating_existing_keys(
    spark, site, monkeypatch
):
    # Lower the whole-file read limit so that the second upload exceeds it.
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 30)
    landing_dir = Path(site.folder("raw"))
    assert (
        ingest.ingest_new_files(spark, str(landing_dir), *site.paths, "csv").count()
        == 0
    )
    uploads = [
        "title,sku,price,a\nMug,M,5,1",
        "sku,Title,weight,size\nM,Mug,1,S\nJ,Jug,2,XL",
    ]
    for index, text in enumerate(uploads):
        (landing_dir / f"upload [{index}].csv").write_text(text)
        clean_df = ingest.ingest_new_files(spark, str(landing_dir), *site.paths, "csv")
    assert collect_sorted_tuples(clean_df, "title", "price", "weight") == [
        ("Jug", 0.0, 2.0),
        ("Mug", 5.0, None),
    ]
    assert collect_sorted_tuples(clean_df, "sku", "other_fields") == [
        ("J", [("size", "XL")]),
        ("M", [("a", "1")]),
    ]
    batch_df = clean_products(
        csv.extract_typed_products(csv.read_files(spark, str(landing_dir)))
    )
    assert clean_df.drop("raw_title").dtypes == batch_df.dtypes


def test_products_are_deduplicated_per_day_regardless_of_arrival_order(
    site, feed, monkeypatch
):
    # Force one file per micro-batch.
    monkeypatch.setattr("shelfwright.sources.tables.BYTES_PER_BATCH", 1)
    feed.append(feed[0] | {"row_id": 0, "received_at": at(days=-20)})
    for start in (0, 100):
        site.land("product_feed", feed[start : start + 100])
    job = ingest.daily_products(site.stream("product_feed"), *site.paths)
    deduplicated_rows = collect_dicts(
        site.run_in_parts(job.catch_up, {"product_feed": feed[200:]})
    )
    keys = {
        row["row_id"]: (row["received_at"].date(), row["title"], row["sku"])
        for row in feed
    }
    prices = {row["row_id"]: clamp_price(row["price"]) for row in feed}
    assert Counter(keys[row["row_id"]] for row in deduplicated_rows) == Counter(
        set(keys.values())
    )
    for row in deduplicated_rows:
        assert (row["feed_date"], row["title"], row["sku"]) == keys[row["row_id"]]
        assert row["price"] == prices[row["row_id"]]


def test_daily_deduplication_prunes_old_partitions_and_uses_no_state_store(site):
    site.land(
        "product_feed", [{"sku": "A", "received_at": at(days=day)} for day in range(10)]
    )
    job = ingest.daily_products(site.stream("product_feed"), *site.paths)
    job.catch_up()
    # Corrupt the first day's partition so that any attempt to reread it fails.
    for path in site.root.glob("output/feed_date=2025-03-01/*.parquet"):
        path.write_bytes(b"no longer Parquet")
    site.land("product_feed", [{"sku": sku, "received_at": at(days=9)} for sku in "AB"])
    assert collect_sorted_tuples(
        job.catch_up().where("feed_date = '2025-03-10'"), "sku"
    ) == [("A",), ("B",)]
    assert not list(site.root.glob("checkpoint/state"))


def test_restarted_stream_does_not_republish_products(site, feed):
    storefront = SpyStorefront(SharedLog(site.root / "listings"))
    services = Services(storefront=storefront)
    job = build_publish_job(site.stream("product_feed"), services, *site.paths)
    ledger_df = site.run_in_parts(job.catch_up, {"product_feed": feed})
    keys = {(trim_spaces(row["title"]), row["sku"]) for row in feed}
    assert Counter(collect_sorted_tuples(ledger_df, "title", "sku")) == Counter(keys)
    assert len(storefront.sent()) == len(keys)


def test_stream_publishes_cleaned_products_with_template_descriptions(
    spark, awkward, feed
):
    feed_by_id = {row["row_id"]: row for row in feed}
    for outcome in collect_dicts(streams.stream_publish_new_products(spark, awkward)):
        raw = feed_by_id[outcome["row_id"]]
        title = trim_spaces(raw["title"])
        vendor = trim_spaces(raw["vendor"]) or "Unknown Vendor"
        description = f"Meet the {'product' if title is None else title} from {vendor}. Get yours now."
        assert (outcome["title"], outcome["sku"]) == (title, raw["sku"])
        assert outcome["body_html"] == html.escape(description, quote=False)
        is_valid_title = title is None or 0 < len(title) < 256
        assert outcome["status"] == ("created" if is_valid_title else "rejected")


def test_upsert_table_is_compacted_only_when_deltas_exceed_snapshot_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WEIGH_EVERY", 1)
    sizes = [3000, 1, 2, 4000, 1]
    batches = [
        spark.range(size).selectExpr("id", f"{n} AS value")
        for n, size in enumerate(sizes)
    ]
    table = tables.UpsertTable(
        spark, str(tmp_path), batches[0].schema, ["id"], "id < 3500"
    )
    assert collect_sorted_tuples(table.read()) == []
    for batch_id, changes_df in enumerate(batches):
        table.upsert(changes_df.coalesce(1), batch_id)
    (snapshot_dir,) = (tmp_path / "snapshots").iterdir()
    assert snapshot_dir.name == "batch_id=3"
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (3, 3499),
        (4, 1),
    ]
    for uncommitted_dir in (
        snapshot_dir,
        tmp_path / "batch_id=3",
        tmp_path / "batch_id=4",
    ):
        (uncommitted_dir / "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 2998),
        (2, 2),
    ]


def test_small_batch_does_not_shuffle_large_catalog(spark, site, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "salted_join", Mock(wraps=skew.salted_join))
    catalog_df = spark.range(5000).selectExpr(
        "id AS product_id", "string(id) AS sku", "10D AS price"
    )
    job = monitors.price_watch(site.stream("product_feed"), catalog_df, *site.paths)
    skew.salted_join.reset_mock()
    site.land(
        "product_feed", [{"sku": "7", "price": 99.0}, {"sku": "8", "price": 10.0}]
    )
    assert collect_sorted_tuples(job.catch_up(), "sku", "direction") == [("7", "up")]
    skew.salted_join.assert_not_called()


def test_late_publish_event_joins_only_calls_in_its_time_range(site, monkeypatch):
    call = {"run_id": 1, "sku": "A", "http_status": 200}
    site.land(
        "provider_calls", [call | {"called_at": at(days=day)} for day in range(30)]
    )
    job = unpublished_replies(
        *map(site.stream, ("provider_calls", "publish_log")), *site.paths
    )
    assert job.catch_up().count() == 30
    join_spy = Mock(wraps=skew.salted_join)
    monkeypatch.setattr("shelfwright.streaming.unpublished.salted_join", join_spy)
    site.land(
        "publish_log",
        [call | {"http_status": 201, "attempted_at": at(days=3, minutes=10)}],
    )
    assert job.catch_up().count() == 29
    assert join_spy.call_args.args[0].count() == 1


def test_deduplication_keeps_one_row_per_hot_key_per_batch(spark):
    df = spark.range(0, 9000, numPartitions=2)
    deduplicated_df = deduplicate_within_batches(
        df.selectExpr("id", "array('hot', '', NULL)[id % 3] AS key"), ["key"]
    )
    assert collect_sorted_tuples(deduplicated_df.groupBy("key").count()) == [
        (None, 2),
        ("", 2),
        ("hot", 2),
    ]

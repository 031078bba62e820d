"""Tests for merging incoming records into the product table."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfwright.jobs.merging import read_current_products, merge_channels, merge_feed
from shelfwright.sources.parquet import IncompleteTableError
from tests.support import at, table, collect_sorted_tuples


@pytest.fixture
def stored(spark):
    skus = ("fixed", "late", "tied", None)
    rows = [{"sku": sku, "price": -1.0, "updated_at": at()} for sku in skus]
    return table(spark, "stored_products", rows)


@pytest.fixture
def feed(spark):
    updated_at_by_sku = {
        "fixed": at(days=1),
        "late": at(days=-1),
        "tied": at(),
        "new": None,
        "": at(),
    }
    rows = [
        {"sku": sku, "price": 2.0, "updated_at": ts}
        for sku, ts in updated_at_by_sku.items()
    ]
    return table(spark, "product_feed", rows)


def test_merge_upserts_rows_and_ignores_stale_updates(stored, feed, tmp_path):
    merged = merge_feed(stored, feed, str(tmp_path))
    assert collect_sorted_tuples(
        merged.products, "sku", "action", "product_id", "price"
    ) == [
        ("fixed", "updated", 1, 2.0),
        ("late", "kept", 2, -1.0),
        ("new", "inserted", 8, 2.0),
        ("tied", "updated", 3, 2.0),
    ]
    assert collect_sorted_tuples(merged.without_sku, "product_id", "row_id") == [
        (None, 5),
        (4, None),
    ]


def test_merge_is_idempotent(spark, stored, feed, tmp_path):
    first_run_df = merge_feed(stored, feed, str(tmp_path)).products
    second_run_df = merge_feed(
        read_current_products(spark, str(tmp_path)), feed, str(tmp_path)
    ).products
    assert collect_sorted_tuples(second_run_df.drop("action")) == collect_sorted_tuples(
        first_run_df.drop("action")
    )


def test_failed_merge_preserves_previous_table_until_rerun(
    spark, stored, feed, tmp_path
):
    output = str(tmp_path)
    with pytest.raises(IncompleteTableError):
        read_current_products(spark, output)
    previous_rows = collect_sorted_tuples(
        merge_feed(stored, feed.limit(0), output).products
    )
    failing_expr = when(col("sku") == "new", raise_error("executor lost")).otherwise(
        col("title")
    )
    with pytest.raises(Exception, match="executor lost"):
        merge_feed(
            stored, feed.repartition(2).withColumn("title", failing_expr), output
        )
    assert collect_sorted_tuples(read_current_products(spark, output)) == previous_rows
    merge_feed(read_current_products(spark, output), feed, output)
    assert read_current_products(spark, output).count() == 4


def test_merge_channels_takes_latest_valid_value_per_field(spark, tmp_path):
    feed_row = {
        "received_at": at(),
        "sku": "M",
        "title": " Mug ",
        "vendor": "Old",
        "price": 3.0,
    }
    csv_upload = {
        "landed_at": at(days=1),
        "content": "sku,title,vendor,price\nM, ,Csv,4\n,Lost,,",
    }
    payloads = ['{"sku": "M", "title": 7, "vendor": "Json", "price": 0}', '{"sku": "M"']
    json_rows = [
        {"received_at": at(days=1), "payload": payload} for payload in payloads
    ]
    json_df = table(spark, "product_json", json_rows)
    merged = merge_channels(
        table(spark, "product_feed", [feed_row]),
        table(spark, "csv_files", [csv_upload]),
        json_df.union(json_df),
        str(tmp_path),
    )
    columns = (
        "title",
        "vendor",
        "product_type",
        "price",
        "price_channel",
        "deliveries",
    )
    assert collect_sorted_tuples(merged.products, *columns) == [
        ("Mug", "Json", "General", 4.0, "csv", 3)
    ]
    assert collect_sorted_tuples(merged.without_sku, "channel", "title", "payload") == [
        ("csv", "Lost", None),
        ("json", None, payloads[1]),
    ]

"""Tests that force the code paths for large, skewed tables to run on small inputs."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from shelfwright.operators import ordered, skew
from shelfwright.plans import get_all_plans, get_reference_sql
from shelfwright.plans.prices import PRICE_HISTORY_SQL, price_history
from tests.support import (
    assert_matches_sql,
    at,
    settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Lower the hot-key threshold and disable broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_listings",
        "enrichment_batches",
        "listing_price_audit",
        "price_history",
        "price_outliers",
        "product_identity_groups",
        "provider_fallback",
        "publish_funnel",
        "resent_csv_files",
        "resume_publish",
        "sku_conflicts",
        "stale_descriptions",
        "storefront_reconciliation",
        "validate_clean_catalog",
        "vendor_name_groups",
    ],
)
def test_salting_and_range_slicing_preserve_results(spark, awkward, name):
    plan = get_all_plans()[name]
    assert_matches_sql(plan(spark, awkward), get_reference_sql(plan), awkward)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(3000).selectExpr(
        "id", f"if(id < 2000, {hot_key}, string(id)) AS key"
    )
    joined_df = skew.lookup_join(
        df, df.groupBy("key").count(), ["key"], ["id"], nulls_match=True
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 600
    assert sum(row[2] for row in partition_stats) == 2000 * 2000 + 1000


def test_limited_salt_budget_is_allocated_to_most_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "TOTAL_SALTS", 10)
    df = spark.range(1000).selectExpr("if(id < 500, -1, id % 50) AS key")
    assert collect_sorted_tuples(skew._find_hot_keys(df, ["key"], 3), "_salts") == [
        (5,)
    ]


def test_hot_key_spans_multiple_range_slices(spark):
    df = spark.range(4000).selectExpr("id", "if(id < 3500, 'hot', string(id)) AS key")
    slice_counts = (
        ordered.with_range_slices(df, ["key", "id"])
        .groupBy("key", ordered.SLICE_COLUMN)
        .count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 1000


def test_running_sums_and_quantiles_are_correct_across_slice_boundaries(spark):
    rng = Random(5)
    keys = rng.choices(["hot", "cold", None], [8, 1, 3], k=300)
    rows = [(key, position, rng.randrange(40)) for position, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    sums = collect_sorted_tuples(
        ordered.with_running_sum(df, ["key"], ["place"], col("value"), "sum")
    )
    quantiles = dict(
        collect_sorted_tuples(
            ordered.exact_quantile(df, ["key"], "value", Fraction(2, 3), "q")
        )
    )
    for key in set(keys):
        group_values = [row[2] for row in rows if row[0] == key]
        assert [row[3] for row in sums if row[0] == key] == list(
            accumulate(group_values)
        )
        assert (
            quantiles[key] == sorted(group_values)[(2 * len(group_values) + 2) // 3 - 1]
        )


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.1, 0.9])
def test_price_runs_are_merged_across_slice_boundaries(spark, tmp_path, change_rate):
    rng = Random(6)
    change_counts = accumulate(rng.random() < change_rate for _ in range(400))
    feed = [
        {
            "sku": rng.choice("AAAAAABBC"),
            "updated_at": at(minutes=minute),
            "price": 1.0 + n % 2,
        }
        for minute, n in enumerate(change_counts)
    ]
    data_dir = write_tables(tmp_path, {"product_feed": feed})
    assert_matches_sql(price_history(spark, data_dir), PRICE_HISTORY_SQL, data_dir)

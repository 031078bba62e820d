"""Check the physical plan properties that the queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from shelfwright.operators import skew
from shelfwright.plans import get_all_plans
from tests.support import settings


@pytest.fixture
def plan_of(spark, sample, capsys, monkeypatch):
    """Return a function that explains a query as if at scale: many splits, no broadcast lookups."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)

    def explain(name):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            get_all_plans()[name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("chat_requests", 0),
        ("listing_payloads", 0),
        ("feed_contract_violations", 0),
        ("clean_products_strict", 1),
        ("catalog_changes", 1),
        ("json_contract_violations", 1),
        ("quality_report", 2),
    ],
)
def test_query_runs_in_jvm_without_extra_shuffles(plan_of, name, shuffles):
    operators = extract_plan_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("quality_report", {"title", "sku", "vendor"}),
        ("sku_conflicts", {"row_id", "title", "sku"}),
        ("top_tags_by_type", {"row_id", "title", "sku", "product_type", "tags"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = " ".join(re.findall("ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_repartitioned_rows_are_not_coalesced(spark):
    keys_df = spark.range(100).selectExpr("id % 50 AS key").distinct()
    assert skew.spread(keys_df, "key").rdd.getNumPartitions() >= 8


def test_upload_contents_are_scanned_once(plan_of):
    assert extract_plan_operators(plan_of("scan_csv_files")).count("Scan") == 1


def test_filters_are_pushed_down(plan_of):
    assert "PushedFilters: [Or(IsNull(title),EqualTo(title,))]" in plan_of(
        "filter_missing_title"
    )


def test_deduplication_partially_aggregates_before_shuffle(plan_of):
    operators = extract_plan_operators(plan_of("dedup_keep_first"))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize("name", ["top_tags_by_type", "review_sample"])
def test_top_n_applies_window_group_limit_before_shuffle(plan_of, name):
    operators = extract_plan_operators(plan_of(name))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize(
    "name",
    ["json_contract_violations", "json_field_census"],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1

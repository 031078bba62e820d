"""Tests that compare grouping and near-duplicate detection with brute-force results."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwright.operators import similarity as matching
from shelfwright.operators.components import connected_components
from shelfwright.operators.identity import group_skus_by_barcode
from shelfwright.operators.similarity import find_similar_titles
from shelfwright.plans.matching import VENDOR_NAME_GROUPS_SQL, vendor_name_groups
from tests.support import assert_matches_sql, table, collect_sorted_tuples, write_tables


def test_chains_stars_and_rings_each_form_one_component(spark):
    topologies = ("chain", "star", "ring")
    chain, star, ring = (
        [f"{topology}{n:02}" for n in range(40)] for topology in topologies
    )
    edges = [
        *pairwise(chain),
        *((star[0], neighbor) for neighbor in star),
        *pairwise([*ring, ring[0]]),
    ]
    components = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(components):
        members[component].append(node)
    assert sorted(members.values()) == [chain, ring, star]


def test_placeholder_skus_and_all_zero_barcodes_do_not_link_groups(spark):
    sku_barcodes = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("N/A", "2"),
        ("N/A", "3"),
    ]
    sku_barcodes += [("x", "3"), ("x", "000"), ("y", "000"), ("y", "01")]
    sku_barcodes += [("", "1"), (None, "1"), ("z", None)]
    feed = table(
        spark,
        "product_feed",
        [{"sku": sku, "barcode": barcode} for sku, barcode in sku_barcodes],
    )
    assert collect_sorted_tuples(group_skus_by_barcode(feed)) == [
        ("N/A", "N/A", 1),
        *((sku, "a", 3) for sku in "abc"),
        *((sku, sku, 1) for sku in "xyz"),
    ]


def test_vendor_name_typos_are_matched_at_any_length(spark, tmp_path):
    rng = Random(7)
    names = []
    for length in (7, 8, 9, 63, 64, 65, 300) * 4:
        name = "".join(rng.choices("abc1", k=length))
        for _ in range(5):
            position = rng.choice([0, len(name) - 1, rng.randrange(len(name))])
            typo = rng.choice(["", "x", "X-", "xy"])
            name = name[:position] + typo + name[position + rng.randrange(2) :]
            names += [name] * rng.randrange(1, 3)
    data_dir = write_tables(
        tmp_path, {"product_feed": [{"vendor": name} for name in names]}
    )
    assert_matches_sql(
        vendor_name_groups(spark, data_dir), VENDOR_NAME_GROUPS_SQL, data_dir
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5), Fraction(9, 10)])
def test_similar_titles_match_brute_force_jaccard_at_every_length(spark, threshold):
    rng = Random(8)
    vocabulary = [f"w{i}" for i in range(45)]
    titles = set()
    for length in range(1, 33):
        token_pool = rng.sample(vocabulary, length + 2)
        for _ in range(9):
            titles.add(" ".join(rng.sample(token_pool, length + rng.randrange(3))))
    expected = []
    for a, b in combinations(sorted(titles), 2):
        tokens_a = set(a.split())
        tokens_b = set(b.split())
        if (
            similarity := Fraction(len(tokens_a & tokens_b), len(tokens_a | tokens_b))
        ) >= threshold:
            expected.append(("Acme", a, b, float(similarity)))
    rows = [{"vendor": "Acme", "title": title} for title in titles]
    rows += [
        {"vendor": vendor, "title": min(titles).upper()}
        for vendor in ("acme", "", None)
    ]
    assert (
        collect_sorted_tuples(
            find_similar_titles(table(spark, "product_feed", rows), threshold)
        )
        == expected
    )


def test_pairs_from_large_title_cluster_are_distributed_across_partitions(spark):
    titles = (f"one two three four five six seven eight model{i}" for i in range(600))
    rows = [{"vendor": "A", "title": title} for title in titles]
    pairs = find_similar_titles(table(spark, "product_feed", rows))
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            pairs.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 600 * 599 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_candidate_pairs_are_pruned_for_long_titles_with_small_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "_with_common", Mock(wraps=matching._with_common))
    rng = Random(9)
    vocabulary = [f"w{i}" for i in range(60)]
    titles = [" ".join(rng.sample(vocabulary, 16)) for _ in range(1000)]
    rows = [
        {"vendor": "A", "title": title} for title in (*titles, f"{titles[0]} x y z")
    ]
    assert collect_sorted_tuples(
        find_similar_titles(table(spark, "product_feed", rows)), "similarity"
    ) == [(16 / 19,)]
    (candidates,) = matching._with_common.call_args.args
    assert candidates.count() < 1000 * 999 / 2 / 50

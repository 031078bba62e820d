"""Tests that compare approximate aggregates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from shelfwright.operators.catalog import sample_per_type
from shelfwright.plans.catalog import review_sample
from shelfwright.plans.estimates import approx_distinct_skus, approx_price_quantiles
from tests.support import (
    collect_dicts,
    read_first_product_rows,
    read_stored_rows,
    collect_sorted_tuples,
)


def type_of(row):
    return (row["product_type"] or "").strip(" ") or "General"


def test_approx_distinct_skus_are_within_five_percent(spark, data_dir):
    skus_by_day = defaultdict(list)
    for row in read_stored_rows(data_dir, "product_feed"):
        skus_by_day[row["received_at"].date()].append(row["sku"])
    estimates = collect_sorted_tuples(approx_distinct_skus(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(skus_by_day[day])) for day in sorted(skus_by_day)
    ]
    for day, _, daily_estimate, weekly_estimate in estimates:
        for estimate, window_days in ((daily_estimate, 1), (weekly_estimate, 7)):
            exact = len(
                {
                    sku
                    for offset in range(window_days)
                    for sku in skus_by_day[day - timedelta(offset)]
                    if sku
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir
):
    prices = defaultdict(list)
    for row in read_stored_rows(data_dir, "product_feed"):
        if 0 < (row["price"] or 0) < math.inf:
            prices[type_of(row)].append(row["price"])
    estimates = collect_sorted_tuples(approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (product_type, len(prices[product_type])) for product_type in sorted(prices)
    ]
    for product_type, count, *quantiles in estimates:
        sorted_prices = sorted(prices[product_type])
        for probability, estimate in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert estimate in sorted_prices
            assert (
                bisect_left(sorted_prices, estimate)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(sorted_prices, estimate)
                >= (probability - 0.005) * count - 1
            )


def test_review_sample_has_up_to_five_distinct_products_per_type(spark, data_dir):
    products = read_first_product_rows(data_dir)
    type_counts = Counter(map(type_of, products.values()))
    sample = collect_dicts(review_sample(spark, data_dir))
    assert sorted(
        (row["product_type"], row["slot"], row["type_products"]) for row in sample
    ) == [
        (product_type, slot + 1, count)
        for product_type, count in sorted(type_counts.items())
        for slot in range(min(count, 5))
    ]
    assert len({row["row_id"] for row in sample}) == len(sample)
    for row in sample:
        product = products[row["row_id"]]
        assert (row["product_type"], row["sku"]) == (type_of(product), product["sku"])


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    products = spark.range(20_000).selectExpr(
        "id AS row_id", "id div 20 AS product_type"
    )
    sample = collect_sorted_tuples(sample_per_type(products, seed=1), "row_id")
    assert (
        collect_sorted_tuples(
            sample_per_type(products.repartition(5), seed=1), "row_id"
        )
        == sample
    )
    assert collect_sorted_tuples(sample_per_type(products, seed=2), "row_id") != sample
    # Each of the 20 positions within a type is sampled 250 times on average (standard deviation 14).
    position_counts = Counter(row_id % 20 for (row_id,) in sample)
    assert all(195 < position_counts[position] < 305 for position in range(20))

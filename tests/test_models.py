"""Evaluate the models on feed products that are not in the stored catalog."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, format_string, translate, trim, when

from shelfwright.models import categories, labels, prices
from shelfwright.operators.dedup import deduplicate_feed
from shelfwright.plans import learning
from shelfwright.sources.tables import read_table
from tests.support import (
    collect_dicts,
    read_first_product_rows,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)

TEXT_COLUMNS = ("title", "tags", "description")


@pytest.fixture(scope="module")
def stored(sample):
    return read_stored_rows(sample, "stored_products")


@pytest.fixture(scope="module")
def unseen(sample, stored):
    known_skus = {row["sku"] for row in stored} | {None}
    return {
        row_id: row
        for row_id, row in read_first_product_rows(sample).items()
        if row["sku"] not in known_skus
    }


def tags_of(row):
    return {tag.strip(" ").lower() for tag in (row["tags"] or "").split(",")} - {""}


def test_type_predictions_outperform_majority_class_baseline(
    spark, sample, stored, unseen
):
    predictions = collect_dicts(learning.predict_product_type(spark, sample))
    holdout = [
        row for row in predictions if row["stated_type"] and row["row_id"] in unseen
    ]
    ((majority_type, _),) = Counter(row["product_type"] for row in stored).most_common(
        1
    )

    def accuracy(rows):
        return mean(row["predicted_type"] == row["stated_type"] for row in rows)

    assert (
        accuracy(holdout)
        > mean(row["stated_type"] == majority_type for row in holdout) + 0.6
    )
    by_confidence = sorted(holdout, key=lambda row: row["confidence"])
    assert accuracy(by_confidence[:100]) + 0.1 < accuracy(by_confidence[100:])


def test_tag_suggestions_outperform_most_frequent_tags_baseline(
    spark, sample, stored, unseen
):
    suggested_tags = defaultdict(set)
    for row_id, tag in collect_sorted_tuples(
        learning.suggest_tags(spark, sample), "row_id", "tag"
    ):
        suggested_tags[row_id].add(tag)
    tag_counts = Counter(tag for row in stored for tag in tags_of(row))
    top_tags = {tag for tag, _ in tag_counts.most_common(3)}
    true_tags = {row_id: tags_of(row) for row_id, row in unseen.items() if tags_of(row)}
    hit_rate = mean(
        bool(tags & suggested_tags[row_id]) for row_id, tags in true_tags.items()
    )
    assert hit_rate > mean(bool(tags & top_tags) for tags in true_tags.values()) + 0.35


def test_price_estimates_outperform_median_baseline(spark, sample, stored, unseen):
    estimates = collect_sorted_tuples(learning.estimate_prices(spark, sample))
    holdout = [
        (stated, estimate)
        for row_id, stated, estimate in estimates
        if stated and row_id in unseen
    ]
    median_price = median(
        row["price"] for row in stored if 0 < (row["price"] or 0) < math.inf
    )
    model_error = median(
        abs(math.log(estimate / stated)) for stated, estimate in holdout
    )
    assert model_error < 0.55 * median(
        abs(math.log(median_price / stated)) for stated, _ in holdout
    )


def test_every_edge_case_product_gets_predictions(spark, awkward):
    row_ids = sorted(read_first_product_rows(awkward))
    catalog = read_stored_rows(awkward, "stored_products")
    types = collect_sorted_tuples(learning.predict_product_type(spark, awkward))
    assert [row[0] for row in types] == row_ids
    assert all(
        row[2] in ("Cookware", "cookware", "Audio") and 0 <= row[3] <= 1
        for row in types
    )
    tags = collect_sorted_tuples(learning.suggest_tags(spark, awkward))
    assert [row[:2] for row in tags] == [
        (row_id, rank) for row_id in row_ids for rank in (1, 2, 3)
    ]
    assert {row[2] for row in tags} <= set().union(*map(tags_of, catalog))
    estimates = collect_sorted_tuples(learning.estimate_prices(spark, awkward))
    assert [row[0] for row in estimates if 0 < row[2] < math.inf] == row_ids


@pytest.mark.parametrize(
    ("example", "expected"),
    [
        ({"product_type": "General", "tags": " , ", "price": 0.0}, (None, [], None)),
        (
            {"product_type": " Audio", "tags": "Bass", "price": 1.0},
            ("Audio", [("bass",)], 1.0),
        ),
    ],
    ids=["nothing to learn from", "one example"],
)
def test_predictions_come_from_catalog_without_target_leakage(spark, example, expected):
    catalog_df = table(spark, "stored_products", [example])
    products_df = table(
        spark, "product_feed", [{"product_type": "Own", "tags": "own", "price": 50.0}]
    )
    assert expected == (
        labels.predict_types(catalog_df, products_df).first().predicted_type,
        collect_sorted_tuples(labels.suggest_tags(catalog_df, products_df), "tag"),
        prices.estimate_prices(catalog_df, products_df).first().estimated_price,
    )


def test_discovered_categories_align_with_held_out_product_types(spark, sample):
    feed_df = read_table(spark, sample, "product_feed")
    products_df = deduplicate_feed(feed_df, "tags", "description", "product_type")
    categorized_df = categories.discover_categories(
        products_df.where(trim("product_type") != "")
    )
    types_by_category = defaultdict(list)
    for row in collect_dicts(categorized_df.dropna(subset="category_id")):
        category = (row["category_id"], row["category_name"], row["category_size"])
        types_by_category[category].append(row["product_type"].strip())
    assert all(
        name and size == len(types)
        for (_, name, size), types in types_by_category.items()
    )
    majority_count = sum(
        Counter(types).most_common(1)[0][1] for types in types_by_category.values()
    )
    assert majority_count / categorized_df.count() > 0.6


def test_only_untyped_products_are_categorized(spark, awkward):
    types = {
        row_id: row["product_type"] or ""
        for row_id, row in read_first_product_rows(awkward).items()
    }
    untyped_ids = [
        row_id for row_id, name in types.items() if name.strip() in ("", "General")
    ]
    categorized_df = learning.discover_product_categories(spark, awkward)
    assert collect_sorted_tuples(categorized_df, "row_id") == [
        (row_id,) for row_id in sorted(untyped_ids)
    ]


def test_every_product_with_text_is_categorized_despite_large_vocabulary(spark):
    term = translate(
        format_string("%05d", col("id") % 20_000), "0123456789", "abcdefghij"
    )
    text_exprs = {
        name: when(col("id") % 3 == n, term) for n, name in enumerate(TEXT_COLUMNS)
    }
    categorized_df = categories.discover_categories(
        spark.range(-1, 40_000).withColumns(text_exprs), count=4
    )
    assert collect_sorted_tuples(
        categorized_df.where("category_name IS NULL"), "id"
    ) == [(-1,)]
    assert categorized_df.count() == 40_001


def test_price_estimate_for_rare_expensive_type_is_robust_to_outlier(spark):
    mugs = [{"title": "Plain mug", "product_type": "Mugs", "price": 10.0}] * 3000
    piano = {"title": "Grand piano", "product_type": "Pianos", "price": 9000.0}
    catalog_df = table(
        spark, "stored_products", [*mugs, *[piano] * 30, piano | {"price": 9e9}]
    )
    estimate = prices.estimate_prices(
        catalog_df, table(spark, "product_feed", [piano])
    ).first()
    assert 4500 < estimate.estimated_price < 12_000

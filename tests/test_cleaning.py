"""Tests for the cleaning rules and the job that writes the clean table."""

from __future__ import annotations

import logging
import math

import pytest
from pyspark.errors import AnalysisException

from shelfwright.jobs.cleaning import clean_feed, clean_input
from shelfwright.operators.cleaning import clean_products
from shelfwright.operators.dedup import keep_any
from shelfwright.operators.quality import quality_report
from shelfwright.plans.cleaning import dedup_by_key
from shelfwright.record import CORE, PRODUCT_KEY
from shelfwright.sources import parquet
from tests.support import collect_dicts, read_stored_rows, table, collect_sorted_tuples


def test_clean_feed_logs_quality_issues_without_failing(spark, tmp_path, caplog):
    kettle = {"title": " Kettle ", "sku": "K", "vendor": "Acme", "product_type": "Pots"}
    feed = table(
        spark,
        "product_feed",
        [
            kettle | {"price": 9.5, "description": "", "barcode": "007"},
            kettle | {"price": 1.0},
            {
                "title": "",
                "sku": "L",
                "vendor": " ",
                "price": -2.0,
                "features": "overwritten",
            },
        ],
    )
    with caplog.at_level(logging.INFO, "shelfwright"):
        result = clean_feed(feed, str(tmp_path / "clean"))
    assert collect_sorted_tuples(
        result.rows, "title", "vendor", "product_type", "price", "barcode"
    ) == [
        ("", "Unknown Vendor", "General", 0.0, None),
        ("Kettle", "Acme", "Pots", 9.5, "007"),
    ]
    features = dict(collect_sorted_tuples(result.rows, "sku", "features"))
    assert features == {"K": "", "L": "High-quality product with excellent features"}
    assert (result.raw_rows, result.total_products) == (3, 2)
    assert collect_sorted_tuples(quality_report(result.rows)) == [(2, 1, 0, True)]
    assert collect_sorted_tuples(quality_report(feed.limit(0))) == [(0, 0, 0, False)]
    assert (logging.WARNING, "1 lack a title, 0 a vendor") in [
        r[1:] for r in caplog.record_tuples
    ]
    assert "Kettle" in caplog.text


def test_missing_columns_are_treated_as_null_and_extra_columns_pass_through(spark):
    feed = spark.createDataFrame([("Mug", "x"), ("Mug", "x")], ["Title", "odd.`name"])
    (row,) = collect_dicts(clean_products(feed))
    assert set(row) == {*CORE.names, "features", "odd.`name"}
    assert (row["title"], row["sku"], row["price"], row["odd.`name"]) == (
        "Mug",
        None,
        0.0,
        "x",
    )
    assert clean_products(feed.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("kind", "prices", "expected"),
    [
        (
            "double",
            [7.0, -5.0, None, -0.0, math.nan, math.inf],
            [7.0, *[0.0] * 4, math.inf],
        ),
        ("string", [" 1e2 ", "$5", "", "NaN", "-1"], [100.0, 0.0, 0.0, 0.0, 0.0]),
        ("int", [3, -3], [3.0, 0.0]),
    ],
)
def test_prices_are_normalized_to_non_negative_doubles(spark, kind, prices, expected):
    feed = spark.createDataFrame(
        list(zip("abcdef", prices)), f"sku string, price {kind}"
    )
    assert [
        repr(price)
        for _, price in collect_sorted_tuples(clean_products(feed), "sku", "price")
    ] == [repr(price) for price in expected]


def test_whitespace_variants_are_deduplicated_only_in_strict_mode(spark):
    feed = table(
        spark, "product_feed", [{"title": title} for title in ("Mug", " Mug", "Mug\t")]
    )
    assert collect_sorted_tuples(clean_products(feed, ["row_id"]), "title") == [
        ("Mug",),
        ("Mug",),
        ("Mug\t",),
    ]
    strict_df = clean_products(feed, ["row_id"], strict=True, count_as="copies")
    assert collect_sorted_tuples(strict_df, "row_id", "title", "copies") == [
        (1, "Mug", 3)
    ]


def test_unordered_dedup_keeps_one_intact_row_per_key(spark, data_dir):
    rows_by_id = {
        row["row_id"]: row for row in read_stored_rows(data_dir, "product_feed")
    }
    result = dedup_by_key(spark, data_dir)
    deduplicated_rows = collect_dicts(result)
    assert all(
        row.items() <= rows_by_id[row["row_id"]].items() for row in deduplicated_rows
    )
    keys = {(row["title"], row["sku"]) for row in rows_by_id.values()}
    assert {(row["title"], row["sku"]) for row in deduplicated_rows} == keys
    assert len(deduplicated_rows) == keep_any(result, PRODUCT_KEY).count() == len(keys)


def test_mixed_schema_csv_input_overwrites_table_and_mirror(spark, tmp_path):
    raw, output, mirror = (tmp_path / name for name in ("raw", "clean", "mirror"))
    (raw / "b").mkdir(parents=True)
    (raw / "a.csv").write_text(
        'title,sku,tags,price\n"Bowl",007,"wood,oak",45.50\nCup,C,"x" '
    )
    second_csv = "SKU,Title,Weight,colour\r\n007,Bowl,1,late\r\nJ,Jug,3 g,red"
    (raw / "b" / "more.csv").write_text(second_csv)
    for path in (output, mirror):
        spark.range(3).write.parquet(str(path))
    for _ in range(2):
        result = clean_input(spark, str(raw), str(output), mirror.as_uri())
        extra_columns = ("misfits.weight", "other_fields.colour")
        assert collect_sorted_tuples(
            result.rows, "title", "sku", "tags", "price", *extra_columns
        ) == [
            ("Bowl", "007", "wood,oak", 45.5, None, None),
            ("Cup", "C", "x", 0.0, None, None),
            ("Jug", "J", None, 0.0, "3 g", "red"),
        ]
        assert collect_sorted_tuples(
            spark.read.parquet(str(mirror))
        ) == collect_sorted_tuples(result.rows)


@pytest.mark.parametrize(
    ("output", "mirror"), [(".", "mirror"), ("clean", "."), ("a/clean", "a")]
)
def test_overlapping_paths_are_rejected_before_overwrite(
    spark, tmp_path, output, mirror
):
    raw = tmp_path / "raw.csv"
    raw.write_text("title\nMug")
    with pytest.raises(ValueError, match="must not overlap"):
        clean_input(
            spark, str(raw), str(tmp_path / output), (tmp_path / mirror).as_uri()
        )
    assert raw.exists()


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_input(spark, str(tmp_path / "nowhere"), str(tmp_path / "clean"))


@pytest.mark.parametrize(
    "location", [None, "", " ", "your-bucket-name", "gs://your-bucket-name/x"]
)
def test_mirror_is_skipped_for_blank_or_placeholder_location(spark, location):
    assert parquet.mirror_table(spark.range(1), location) is None


def test_require_complete_raises_on_missing_or_incomplete_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(parquet.IncompleteTableError, match="no table"):
        parquet.require_complete(spark, path, 0)
    parquet.replace_table_verified(spark.range(4), path)
    with pytest.raises(parquet.IncompleteTableError, match="holds 4 rows, not 5"):
        parquet.require_complete(spark, path, 5)

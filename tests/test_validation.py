"""Tests for record contract validation and the jobs that quarantine invalid records."""

from __future__ import annotations

import gzip
import json
import math

from shelfwright.jobs.cleaning import clean_input
from shelfwright.jobs.quarantine import load_csv, load_json, validate_catalog
from shelfwright.operators.cleaning import clean_products
from shelfwright.operators.uploads import find_type_violations
from shelfwright.operators.validation import find_json_violations, find_row_violations
from shelfwright.record import PRODUCT, Field, FieldType, RecordContract
from shelfwright.sources import csv
from tests.support import collect_dicts, table, collect_sorted_tuples

VALID_PRODUCT = {"title": "Mug", "sku": "M"}
MAX_LENGTHS = {
    "title": 255,
    "sku": 100,
    "vendor": 100,
    "product_type": 100,
    "tags": 500,
    "description": 2000,
    "features": 1000,
    "barcode": 50,
}
UPLOAD_CSV = """title,sku,price,inventory_quantity,weight,taxable,images
Mug,M,-5, 8.0 ,1e2,TRUE,https://a.example/1 | https://a.example/2
Jug,J,$5,8.5,1.5d,yes,"[""https://a.example/3""]"
Pan,P,,-3,,,front.png
"""


def make_json_records(spark, *records):
    return table(
        spark, "product_json", [{"payload": json.dumps(record)} for record in records]
    )


def test_row_and_json_validation_enforce_same_constraints(spark):
    records = [
        {name: "\N{HERB}" * length for name, length in MAX_LENGTHS.items()},
        {name: "x" * (length + 1) for name, length in MAX_LENGTHS.items()},
        {
            "sku": "",
            "price": -0.0,
            "weight": -0.5,
            "inventory_quantity": -1,
            "images": ["a:b\n"],
        },
    ]
    expected = [(2, name, "length") for name in sorted(MAX_LENGTHS)] + [
        (3, "images", "uri"),
        (3, "inventory_quantity", "minimum"),
        (3, "sku", "length"),
        (3, "title", "required"),
        (3, "weight", "minimum"),
    ]
    df = table(spark, "product_feed", records).select("row_id", *PRODUCT.names)
    assert collect_sorted_tuples(find_row_violations(df, "row_id")) == expected
    assert (
        collect_sorted_tuples(find_json_violations(make_json_records(spark, *records)))
        == expected
    )


def test_row_validation_handles_missing_columns_extra_columns_and_numeric_strings(
    spark,
):
    rows = [(1, "A", "free", "red"), (2, "B", "2", None)]
    df = spark.createDataFrame(rows, ["id", "title", "price", "colour"])
    assert collect_sorted_tuples(find_row_violations(df, "id")) == [
        (1, "colour", "unknown"),
        (1, "price", "type"),
        (1, "sku", "required"),
        (2, "sku", "required"),
    ]


def test_each_json_record_is_accepted_or_quarantined_once(spark, tmp_path):
    boundary_record = VALID_PRODUCT | {
        "inventory_quantity": 2**63 - 1,
        "price": -0.0,
        "images": [],
        "vendor": " x ",
    }
    float_quantity_record = VALID_PRODUCT | {"inventory_quantity": 8.0}
    records_df = make_json_records(
        spark, boundary_record, float_quantity_record, VALID_PRODUCT | {"sku": 7}, []
    )
    load_json(make_json_records(spark, *[VALID_PRODUCT] * 9, *[{}] * 9), str(tmp_path))
    result = load_json(records_df.union(records_df), str(tmp_path))
    first, second = collect_dicts(result.accepted.orderBy("record_id"))
    assert (
        boundary_record.items() <= first.items()
        and math.copysign(1, first["price"]) == -1
    )
    assert second["inventory_quantity"] == 8
    assert collect_sorted_tuples(
        result.quarantined, "record_id", "payload", "violations"
    ) == [
        (3, '{"title": "Mug", "sku": 7}', [{"field": "sku", "rule": "type"}]),
        (4, "[]", [{"field": "$", "rule": "json"}]),
    ]


def test_custom_contract_defines_schema_and_validation_rules(spark, tmp_path):
    contract = RecordContract(
        (Field("pieces", FieldType.WHOLE_NUMBER, required=True, minimum=2),)
    )
    result = load_json(
        make_json_records(spark, {"pieces": 2}, {"pieces": 1}), str(tmp_path), contract
    )
    assert collect_sorted_tuples(result.accepted) == [(1, None, 2)]


def test_cleaning_can_introduce_contract_violations(spark, tmp_path):
    rows = [
        {"title": "Long", "sku": "L", "description": "d" * 1001},
        {"title": " ", "sku": "S"},
        {"title": "Shares", "sku": "S"},
        VALID_PRODUCT | {"price": -1.0},
    ]
    clean_df = clean_products(table(spark, "product_feed", rows))
    result = validate_catalog(clean_df, "row_id", str(tmp_path))
    assert collect_sorted_tuples(result.accepted, "row_id", "price") == [(4, 0.0)]
    assert collect_sorted_tuples(
        result.quarantined.selectExpr("row_id", "inline(violations)")
    ) == [
        (1, "features", "length"),
        (2, "sku", "unique"),
        (2, "title", "length"),
        (3, "sku", "unique"),
    ]


def test_integer_check_rejects_fractions_beyond_double_precision(spark):
    quantities = [
        "9007199254740992.5",
        "8.00000000000000000001",
        "8.0",
        "1.5e1",
        "1e300",
        "8",
    ]
    payloads = (
        f'{{"title": "a", "sku": "b", "inventory_quantity": {n}}}' for n in quantities
    )
    records_df = table(
        spark, "product_json", [{"payload": payload} for payload in payloads]
    )
    assert collect_sorted_tuples(find_json_violations(records_df)) == [
        (n, "inventory_quantity", "type") for n in (1, 2)
    ]


def test_type_checks_are_consistent_across_csv_files_string_tables_and_cleaned_data(
    spark, tmp_path
):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(UPLOAD_CSV)
    invalid_fields = ["inventory_quantity", "price", "taxable", "weight"]
    violations_df = find_type_violations(csv.read_files(spark, str(raw_path)))
    assert collect_sorted_tuples(violations_df, "record_no", "field") == [
        (2, name) for name in invalid_fields
    ]
    expected = [("J", name, "type") for name in invalid_fields]
    expected += [("P", "images", "uri"), ("P", "inventory_quantity", "minimum")]
    string_df = spark.read.csv(str(raw_path), header=True, escape='"')
    assert collect_sorted_tuples(find_row_violations(string_df, "sku")) == sorted(
        [*expected, ("M", "price", "minimum")]
    )
    clean_df = clean_input(spark, str(raw_path), str(tmp_path / "clean")).rows
    result = validate_catalog(clean_df, "record_no", str(tmp_path / "checked"))
    assert (
        collect_sorted_tuples(
            result.quarantined.selectExpr("sku", "inline(violations)")
        )
        == expected
    )


def test_load_csv_casts_types_and_overwrites_on_rerun(spark, tmp_path):
    raw_path = tmp_path / "upload.csv.gz"
    output_dir = str(tmp_path / "catalog")
    for content in ("title,sku\nOld,O\n,\n", UPLOAD_CSV):
        raw_path.write_bytes(gzip.compress(content.encode()))
        result = load_csv(spark, str(raw_path), output_dir)
    (mug,) = collect_sorted_tuples(
        result.accepted, "price", "inventory_quantity", "weight", "taxable", "images"
    )
    assert mug == (0.0, 8, 100.0, True, ["https://a.example/1", "https://a.example/2"])
    assert {row.sku: row.misfits for row in result.quarantined.collect()} == {
        "J": {
            "price": "$5",
            "inventory_quantity": "8.5",
            "weight": "1.5d",
            "taxable": "yes",
        },
        "P": {},
    }

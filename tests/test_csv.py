"""Tests for the whole-file and line-based CSV readers."""

from __future__ import annotations

import csv as python_csv
import gzip
import io
from random import Random

import pytest
from pyspark.sql.functions import coalesce, lit, spark_partition_id, transform

from shelfwright.operators.cleaning import clean_products
from shelfwright.record import PRODUCT
from shelfwright.sources import csv, csv_lines
from tests.awkward import generate_csv_content
from tests.support import collect_dicts, settings, table, collect_sorted_tuples


def parse_csv_records(spark, *contents):
    return csv.parse_file_contents(
        table(spark, "csv_files", [{"content": text} for text in contents])
    )


def test_csv_writer_output_round_trips(spark, monkeypatch):
    monkeypatch.setattr(csv, "RECORDS_PER_BUNDLE", 50)
    rng = Random(3)
    rows = [
        ["".join(rng.choices('ab ,"\r\n\\\xe9', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    python_csv.writer(buffer).writerows(rows)
    values = transform("fields", lambda field: coalesce(field, lit("")))
    parsed_df = parse_csv_records(spark, buffer.getvalue()).select("record_no", values)
    assert collect_sorted_tuples(parsed_df) == list(enumerate(rows))


def test_large_field_does_not_overflow_regex_stack(spark):
    (row,) = collect_dicts(
        csv.extract_product_rows(
            parse_csv_records(spark, 'title,sku\n"' + 'a""\n' * 200_000 + '",S')
        )
    )
    assert (row["title"], row["sku"]) == ('a"\n' * 200_000, "S")


def test_records_with_wrong_field_count_are_kept_and_flagged_malformed(spark):
    df = csv.extract_product_rows(
        parse_csv_records(spark, "title,sku\nA\n\nB,2,extra\nC,3", "", "title,sku\n")
    )
    assert collect_sorted_tuples(df, "record_no", "title", "sku", "malformed") == [
        (1, "A", None, True),
        (2, "B", "2", True),
        (3, "C", "3", False),
    ]


def test_files_split_across_tasks_match_whole_file_read(spark, tmp_path, monkeypatch):
    rng = Random(4)
    # The second set of files is deliberately corrupted with randomly placed quotes.
    contents = [generate_csv_content(rng, most_records=150) for _ in range(12)]
    contents += [
        "".join(rng.choices('ab,,""\r\n\n', k=rng.randrange(60))) for _ in range(60)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    expected = collect_sorted_tuples(csv.read_files(spark, str(tmp_path)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 10)
    with settings(spark, small_partition_conf):
        assert collect_sorted_tuples(csv.read_files(spark, str(tmp_path))) == expected
    assert len(expected) > 500


@pytest.mark.parametrize("whole_file_bytes", [10**6, 10], ids=["whole", "by line"])
def test_read_mode_and_compression_do_not_affect_rows(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 100)
    content = b'title\nMug\n"Jug\n' + b"Cup\n" * 100
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(content))
    rows = collect_sorted_tuples(
        csv.extract_product_rows(csv.read_files(spark, str(tmp_path)))
    )
    assert [row[2] for row in rows] == ["Mug", '"Jug', *["Cup"] * 100] * 2


def test_small_files_share_partitions_and_larger_files_do_not(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(10 * parallelism):
        (tmp_path / f"tiny{i}.csv").write_text(f"title\nMug {i}\n")
    for i in range(3):
        (tmp_path / f"larger{i}.csv").write_text("title\n" + "Cup\n" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        df = csv.extract_product_rows(csv.read_files(spark, str(tmp_path)))
        assignments = collect_sorted_tuples(
            df.withColumn("task", spark_partition_id()), "title", "task"
        )
    assert len(assignments) == 10 * parallelism + 3 * 5000
    assert (
        len({partition_id for title, partition_id in assignments if title != "Cup"})
        == 2 * parallelism
    )
    assert (
        len({partition_id for title, partition_id in assignments if title == "Cup"})
        == 3
    )


def test_edge_case_files_parse_identically_in_shared_partitions(spark, tmp_path):
    # Synthetic edge cases: empty and header-only files, null keys, duplicates, an unclosed quote.
    edge_cases = [
        "",
        "title,sku",
        "title,sku\n,\n,\n",
        "sku,price\nA,$5\nA,$5\n\n",
        'title\n"Jug\nCup,1',
    ]
    contents = edge_cases * spark.sparkContext.defaultParallelism
    for i, content in enumerate(contents):
        extension, encode = ("csv.gz", gzip.compress) if i % 2 else ("csv", bytes)
        (tmp_path / f"{i}.{extension}").write_bytes(encode(content.encode()))
    columns = ("record_no", "title", "sku", "price", "malformed")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rows = collect_sorted_tuples(
            csv.extract_product_rows(csv.read_files(spark, str(tmp_path))), *columns
        )
    assert rows == collect_sorted_tuples(
        csv.extract_product_rows(parse_csv_records(spark, *contents)), *columns
    )


def test_input_directory_is_listed_once(spark, tmp_path):
    (tmp_path / "one.csv").write_text("title\nMug\n")
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert csv.read_files(spark, str(tmp_path)).count() == 2
    assert files_discovered.getCount() - count_before == 1


def test_truncated_gzip_file_raises(spark, tmp_path):
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(b"title\n" + b"Mug\n" * 99)[:-12]
    )
    with pytest.raises(Exception, match="cut.csv.gz"):
        csv.read_files(spark, str(tmp_path)).collect()


def test_oversized_record_from_stray_quotes_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 100)
    (tmp_path / "broken.csv").write_text(
        'title\nMug\n"Jug\n' + "Cup\n" * 100 + '12" Pan'
    )
    with pytest.raises(ValueError, match="record 2 of .*broken.csv has stray quotes"):
        csv.read_files(spark, str(tmp_path))


def test_single_file_with_invalid_utf8_is_readable(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"title,sku\nCaf\xe9,1\n")
    df = csv.extract_product_rows(csv.read_files(spark, str(tmp_path / "one.csv")))
    assert collect_sorted_tuples(df, "title", "sku") == [
        ("Caf\N{REPLACEMENT CHARACTER}", "1")
    ]


def test_output_schema_is_independent_of_input_columns(spark):
    extra_columns = ",".join(f"name{i}" for i in range(300))
    contents = [
        "sku,colour,file_id,barcode\nA,red,9,007",
        f"sku,{extra_columns}\nB,{extra_columns}",
    ]
    single_file_df, combined_df = (
        csv.extract_typed_products(parse_csv_records(spark, *contents[:n]))
        for n in (1, 2)
    )
    assert single_file_df.schema == combined_df.schema
    clean_df = clean_products(combined_df, ["file_id"])
    assert {(field.name, field.spark_type) for field in PRODUCT} <= set(clean_df.dtypes)
    assert [
        (r.file_id, r.barcode, r.other_fields)
        for r in clean_df.orderBy("sku").collect()
    ] == [
        (1, "007", {"colour": "red", "file_id": "9"}),
        (2, None, {name: name for name in extra_columns.split(",")}),
    ]


def test_uniform_csv_schema_is_inferred_unless_provided(spark, tmp_path):
    (tmp_path / "one.csv").write_text('title,sku,price\n"A ""big"", pan",007,45.50\n')
    assert collect_sorted_tuples(csv.read_uniform_csv(spark, str(tmp_path))) == [
        ('A "big", pan', 7, 45.5)
    ]
    explicit_schema_df = csv.read_uniform_csv(
        spark, str(tmp_path), "title string, sku string, price double"
    )
    assert collect_sorted_tuples(explicit_schema_df, "sku") == [("007",)]


def test_large_uniform_csv_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 1000)
    lines = (f'{i * 10**9},"two\nlines",TRUE,2025-03-01\n' for i in range(200))
    (tmp_path / "large.csv").write_text("id,text,flag,day\n" + "".join(lines))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = csv.read_uniform_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "boolean", "date"]
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 100

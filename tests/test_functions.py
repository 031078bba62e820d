"""Tests that compare column expressions with plain Python equivalents."""

from __future__ import annotations

import json
import math
import struct
import sys
from datetime import timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from shelfwright.functions import json_text, numbers, prompts, text, times
from shelfwright.functions.columns import digest
from tests.awkward import BROKEN_JSON
from tests.support import at, table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_strip_and_split_use_same_whitespace_definition(apply):
    # Python treats four control characters as whitespace that Unicode does not.
    characters = map(chr, range(sys.maxunicode))
    spaces = [c for c in characters if c.isspace() and not "\x1c" <= c <= "\x1f"]
    samples = [f"{space}a{space}b{space}" for space in spaces]
    assert apply(text.strip_white_space, samples) == [
        sample[1:-1] for sample in samples
    ]
    assert apply(text.words, samples) == [["a", "b"]] * len(samples)
    assert apply(text.words, ["a\N{ZERO WIDTH SPACE}b"]) == [["a\N{ZERO WIDTH SPACE}b"]]


def test_ascii_words_extracts_only_ascii_alphanumeric_tokens(apply):
    assert apply(text.ascii_words, ["Mug, MUG 2\N{KELVIN SIGN}x", "--"]) == [
        ["mug", "2", "x"],
        [],
    ]


def test_tags_are_trimmed_lowercased_and_deduplicated(apply):
    assert apply(text.tag_list, [" A b ,,a B,\tc", None]) == [["a b", "\tc"], []]


def test_template_values_are_not_interpreted_as_placeholders(spark):
    products = table(spark, "stored_products", [{"title": "{vendor} %s &amp; <i>"}])
    (body,) = products.select(
        prompts.template_description("{{{title}}} by {vendor}")
    ).first()
    assert body == "{{vendor} %s &amp;amp; &lt;i&gt;} by our trusted vendor"


def test_unknown_template_placeholder_raises(spark):
    with pytest.raises(ValueError, match="colour"):
        prompts.template_description("In {colour}")


def test_prices_are_formatted_as_shortest_plain_decimal(apply):
    rng = Random(0)
    prices = [
        45.5,
        0.0,
        -0.0,
        -3.0,
        0.0005,
        1e7,
        23456789.1,
        2e23,
        2.82879384806159e17,
        5e-324,
    ]
    prices += [
        float(f"{rng.uniform(-9, 9):.{n % 15}f}e{n % 41 - 20}") for n in range(600)
    ]
    formatted = [f"{Decimal(repr(price)):f}" for price in prices]
    expected = [digits if "." in digits else f"{digits}.0" for digits in formatted]
    assert apply(numbers.plain_decimal, prices, "double") == expected
    assert (
        apply(numbers.plain_decimal, [None, math.nan, math.inf], "double") == [None] * 3
    )


def test_plain_decimal_round_trips_finite_doubles(apply):
    doubles = [
        x
        for (x,) in struct.iter_unpack("d", Random(1).randbytes(4000))
        if math.isfinite(x)
    ]
    assert list(map(float, apply(numbers.plain_decimal, doubles, "double"))) == doubles


def test_parse_decimal_accepts_only_decimal_strings(apply):
    valid = {
        " 12.5 ": 12.5,
        "-1E2": -100.0,
        ".75": 0.75,
        "5.": 5.0,
        "Infinity": math.inf,
    }
    invalid = [
        "$5",
        "12,50",
        "1.5d",
        "0x1p3",
        "NaN",
        "inf",
        "\t5",
        "5\n",
        ".",
        "",
        None,
    ]
    assert apply(numbers.parse_decimal, valid) == list(valid.values())
    assert set(apply(numbers.parse_decimal, invalid)) == {None}


def test_whole_numbers_are_detected_without_float_rounding(apply):
    integers = ["8", " -8.00 ", "1.5e1", "1200e-2", "0.0e-9", f"{2**63 - 1}.0", "1e400"]
    non_integers = ["8.5", "1e-1", "1201e-2", "9007199254740993.5", "1e-400", "eight"]
    assert set(apply(numbers.is_whole_number_text, integers)) == {True}
    assert set(apply(numbers.is_whole_number_text, non_integers)) == {False}


def test_parse_json_strict_validates_entire_payload(apply):
    def is_valid_json(payload):
        try:
            json.loads(payload, parse_constant=int)
        except (TypeError, ValueError):
            return False
        return True

    parsed = apply(
        lambda payload: json_text.parse_json_strict(payload).isNotNull(), BROKEN_JSON
    )
    assert parsed == [is_valid_json(payload) for payload in BROKEN_JSON]


def test_timestamps_are_formatted_in_utc_across_dst_transitions(apply):
    timestamps = [at(days=day, hours=hour) for day in (8, 246) for hour in range(12)]
    timestamps += [at(microseconds=1), at(milliseconds=500), at(days=-30000)]
    utc_datetimes = [
        ts.astimezone(timezone.utc).replace(tzinfo=None) for ts in timestamps
    ]
    assert apply(times.iso_text, timestamps, "timestamp") == [
        dt.isoformat() for dt in utc_datetimes
    ]
    assert apply(times.utc_date, timestamps, "timestamp") == [
        dt.date() for dt in utc_datetimes
    ]
    keys = apply(times.report_key, [at(), None], "timestamp")
    assert keys == ["reports/summary_20250301.json", None]


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    keys = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("null", "a")]
    keys += [('a","b', "c"), ("a", 'b","c')]
    digests = spark.createDataFrame(keys, "one string, two string").select(
        digest("one", "two")
    )
    assert digests.distinct().count() == len(keys)

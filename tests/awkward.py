"""Generate small tables from a few edge-case values, so nulls, ties and duplicates are common.

All text here, including the malformed JSON and the provider replies, is synthetic test data.
"""

from __future__ import annotations

import json
import math
from random import Random

from tests.support import at

TITLES = [
    None,
    "",
    " ",
    "Mug",
    " Mug",
    "Mug ",
    "mug",
    "\tMug\xa0",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Untitled Product",
    "Unknown Product",
    "A & <b>{vendor}</b> 100%s",
    'Pan 12", "deep"\\',
    "Big Blue Steel Pan",
    "Pan, big blue steel",
    "Big Blue Steel Pan II",
    "\N{HERB}" * 255,
    "x" * 256,
]
SKUS = [None, "", " ", "A", "a", "A ", "B", "C", "D", "007", "N/A", "0", "s" * 101]
VENDORS = [
    None,
    "",
    "  ",
    "\t",
    "---",
    "Acme",
    " Acme ",
    "ACME",
    "Unknown Vendor",
    "Default Vendor",
    "Northwind",
    "North-wind",
    "Nortwind",
    "Norwind",
    "Northwinds",
    "Narthwinds",
    "v" * 101,
]
TYPES = [None, "", " ", "General", "Cookware", " Cookware", "cookware", "Audio"]
TAGS = [None, "", ",", " a , B,b,,c ", "a", "two words,\tz", "t" * 500, "t" * 501]
PRICES = [
    None,
    0.0,
    -0.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
    1e-7,
    0.0005,
    1.0,
    10.0,
    10.0,
    10.0,
    15.0,
    5.0,
    100.0,
    100.5,
    1e7,
    2e23,
]
TEXTS = [None, "", " ", "Plain.", "Two\nlines", "d" * 1001, "d" * 2001]
BARCODES = [None, None, "", "000", "1", "01", "2", "3", "b" * 51]
IMAGES = [
    None,
    [],
    [None],
    ["https://x/y"],
    ["https://x/y\n"],
    ["no uri", "a:b"],
    ["bad", None],
]
STOCKS = [None, -1, 0, 3, 2**40]
FLAGS = [None, True, False]

JSON_VALUES = [
    None,
    "",
    "text",
    "12",
    "x" * 256,
    True,
    0,
    -1,
    8.0,
    1.5,
    -0.0,
    1e3,
    [],
    ["a:b"],
    ["no uri"],
    ["a:b", None],
    [1],
    [["a:b"]],
    {"title": "inner"},
]
JSON_NAMES = [
    "title",
    "sku",
    "vendor",
    "price",
    "inventory_quantity",
    "weight",
    "taxable",
    "images",
    "Title",
    "meta.source",
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{",
    '{"title": "a", "sku": "b"} x',
    '{"title": "a",}',
    "{'title': 'a'}",
    '{"title": "a", "sku": "b", "price": NaN}',
    "{}{}",
    "{},{}",
    "{}]",
    "{}",
]

REPLY_CONTENTS = [
    None,
    7,
    ["list"],
    "",
    " \n",
    "\xa0A MUG.\N{IDEOGRAPHIC SPACE}",
    "Buy-now",
    "Shopping is buying",
    "order " + "word " * 9,
    "order " + "word " * 10,
    "word " * 149,
    "word\xa0" * 150,
    "w " * 201,
]

CSV_HEADERS = [
    "title,sku,vendor,product_type,tags,price,description",
    'SKU,"Title",Price',
    "title,sku,inventory_quantity,weight,taxable,colour,a.b",
    "title, sku",
]
CSV_FIELDS = [
    "",
    '""',
    " ",
    "Mug",
    " Mug",
    '"Mug"',
    '"Mug"  ',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    '"two\nlines"',
    '"gap\r\n\r\nbetween"',
    "back\\",
    '12" pan',
    "007",
    "+5",
    " 8.0 ",
    "1.5",
    ".75",
    "1e2",
    "-3",
    "NaN",
    "Infinity",
    "$5",
    '"12,50"',
    "1.5d",
    "TRUE",
    "yes",
    "9223372036854775808",
]


def generate_csv_content(rng: Random, most_records: int = 8) -> str:
    """Generate CSV text with a header and a random mix of the quirks found in uploads."""
    header = rng.choice(CSV_HEADERS)
    lines = [""] * rng.randrange(2) + [header]
    for _ in range(rng.randrange(most_records + 1)):
        num_fields = header.count(",") + 1 + rng.choice([0, 0, 0, -1, 1])
        lines += [",".join(rng.choices(CSV_FIELDS, k=num_fields))] + [""] * (
            rng.random() < 0.1
        )
    line_end = rng.choice(["\n", "\r\n"])
    bom = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return bom + line_end.join(lines) + rng.choice(["", line_end])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp():
        # Day 8 has a daylight saving transition in the test time zone.
        day, hour = pick([(0, 2), (0, 2), (1, 23), (8, 2), (8, 10)])
        minute = pick([0, 5, 10, 14, 20])
        microsecond = pick([0, 0, 10])
        return at(days=day, hours=hour, minutes=minute, microseconds=microsecond)

    def make_rows(count, id_column, row_factory, with_duplicates=False):
        rows = [{id_column: row_id, **row_factory()} for row_id in range(1, count + 1)]
        rows += rng.choices(rows, k=count // 5) if with_duplicates else []
        return rng.sample(rows, len(rows))

    def make_product():
        return {
            "updated_at": pick(
                [None, random_timestamp(), random_timestamp(), random_timestamp()]
            ),
            "title": pick(TITLES),
            "sku": pick(SKUS),
            "vendor": pick(VENDORS),
            "product_type": pick(TYPES),
            "tags": pick(TAGS),
            "price": pick(PRICES),
            "description": pick(TEXTS),
            "features": pick(TEXTS),
        }

    def make_feed_row():
        return make_product() | {
            "drop_id": rng.randrange(5),
            "received_at": random_timestamp(),
            "inventory_quantity": pick(STOCKS),
            "weight": pick(PRICES),
            "requires_shipping": pick(FLAGS),
            "taxable": pick(FLAGS),
            "barcode": pick(BARCODES) if rng.random() < 0.05 else None,
            "images": pick(IMAGES),
        }

    csv_contents = ["", "\n", *(generate_csv_content(rng) for _ in range(30))]

    def make_upload():
        return {
            "path": pick(["a.csv", "b.csv"]),
            "landed_at": random_timestamp(),
            "content": pick(csv_contents),
        }

    def make_json_record():
        names = rng.sample(JSON_NAMES, pick([0, 1, 1, 3]))
        fields = {name: pick(JSON_VALUES) for name in names}
        valid_json = json.dumps(
            {"title": "Mug", "sku": "A"} | fields, indent=pick([None, 2])
        )
        return {
            "received_at": random_timestamp(),
            "payload": pick([valid_json, valid_json, valid_json, pick(BROKEN_JSON)]),
        }

    def make_provider_call():
        message = {"content": pick(REPLY_CONTENTS)}
        choice = {"message": message, "finish_reason": pick(["stop", "length"])}
        usage = {
            "prompt_tokens": pick([3, "4", 5.0, 0.5, None]),
            "completion_tokens": 11,
        }
        body = json.dumps(
            {"choices": pick([[choice], [choice], [{}, choice], []]), "usage": usage}
        )
        return {
            "run_id": pick([1, 2, 99]),
            "sku": pick(SKUS),
            "provider": pick(["primary", "primary", "secondary", "third"]),
            "called_at": random_timestamp(),
            "latency_ms": pick([None, 0, 5, 5, 900, 2**31 - 1]),
            "http_status": pick([200, 200, 200, 500, None]),
            "body": pick([body, body, body, body + "x", body[:-1], pick(BROKEN_JSON)]),
        }

    def make_publish_attempt():
        return {
            "run_id": pick([1, 1, 2, 2, 99, rng.randrange(12)]),
            "sku": pick(SKUS),
            "title": pick(TITLES),
            "attempted_at": random_timestamp(),
            "http_status": pick([201, 201, 422, 500, None]),
            "listing_id": pick([None, rng.randrange(200)]),
            "error_text": pick([None, "", "no"]),
        }

    def make_listing():
        price = pick(
            [None, "None", "NaN", "Infinity", "10.00", "10.0", "10.004", "10.01", "1e2"]
        )
        variant = {"price": price}
        return {
            "created_at": random_timestamp(),
            "title": pick(TITLES),
            "vendor": pick(VENDORS[:10]),
            "published": pick([True, *FLAGS]),
            "variants": pick([None, [], [None], [variant], [variant, {"price": "1"}]]),
        }

    def make_workflow_run():
        day = rng.randrange(4, 10)
        return {
            "execution_at": at(days=day, hours=2, microseconds=pick([0, 0, 500])),
            "finished_at": pick([None, random_timestamp()]),
            "etl_error": pick([None, None, None, "", "lost"]),
            "publish_error": pick([None, None, "", 'no "table"']),
        }

    return {
        "product_feed": make_rows(500, "row_id", make_feed_row),
        "csv_files": make_rows(50, "file_id", make_upload),
        "product_json": make_rows(
            400, "record_id", make_json_record, with_duplicates=True
        ),
        "stored_products": make_rows(200, "product_id", make_product),
        "provider_calls": make_rows(
            300, "call_id", make_provider_call, with_duplicates=True
        ),
        "publish_log": make_rows(
            200, "attempt_id", make_publish_attempt, with_duplicates=True
        ),
        "store_listings": make_rows(150, "listing_id", make_listing),
        "workflow_runs": make_rows(14, "run_id", make_workflow_run),
    }

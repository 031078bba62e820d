"""Tests for secret scanning, using Python's ``re`` as the reference. All credentials are fake."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from shelfwright.llm import randomness, secrets
from tests.llm.support import make_corpus, edge_case_rows, physical_plan
from tests.support import collect_dicts, collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "toKen",
    "secret",
    "=",
    " = ",
    "': '",
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "AKIA0123456789",
    "XYZW",
    "0123abcd",
    "0123456789abcdef",
    "+/.-",
]


def match_rules_by_brute_force(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def test_finds_rule_matches_at_code_point_offsets(spark):
    rng = Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=30))) for n in range(10, 300)]
    rows += [*edge_case_rows(), (7, "😀 token=0123456789abcdef " * 1500)]
    actual = Counter()
    for row in collect_dicts(secrets.find_secrets(make_corpus(spark, rows))):
        spans = [tuple(span.values())[:3] for span in row["spans"]]
        assert spans == sorted(spans, key=lambda span: span[1])
        actual[
            row["doc_id"], tuple(span for span in spans if span[0] in secrets.SHAPES)
        ] += 1
    assert actual == Counter(
        (doc_id, match_rules_by_brute_force(text)) for doc_id, text in rows
    )


def test_flags_random_tokens_and_ignores_non_random_tokens(spark):
    rng = Random(2)
    keys = [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for encoding in (
            "upperhex",
            "base32",
            "base36",
            "base62",
            "base64",
            "base64url",
        )
        for length in (24, 40, 100) * 8
    ]
    non_random_tokens = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "A1A1A1A1A1A1A1A1A1A1",
        "xxxxxxxxxxxxxxxxxxxxxxxx1",
        "abstractSingletonProxyFactoryBeanConfiguration",
        "usr/local/lib/python3/site-packages/library",
        "antidisestablishmentarianism",
    ]
    assignment = f"token={rng.getrandbits(160):040x} here"
    texts = [f"é see {token}." for token in [*keys, *non_random_tokens, assignment]]
    spans_by_doc = [
        row[1]
        for row in collect_sorted_tuples(
            secrets.find_secrets(make_corpus(spark, enumerate(texts)))
        )
    ]
    flagged = [
        any(
            s["kind"].startswith("random_") and text[s["start"] : s["end"]] == key
            for s in spans
        )
        for key, text, spans in zip(keys, texts, spans_by_doc)
    ]
    assert sum(flagged) >= 0.97 * len(keys)
    assert spans_by_doc[len(keys) : -1] == [[]] * len(non_random_tokens)
    assert spans_by_doc[-1] == [
        {"kind": "assign", "start": 6, "end": 52, "value_start": 12},
        {"kind": "hex", "start": 12, "end": 52, "value_start": 12},
    ]


def test_flags_single_case_alphabetic_keys_and_ignores_long_words(spark):
    rng = Random(5)
    # These are fake keys generated for the test.
    alphabets = (randomness.LOWER, randomness.UPPER)
    keys = ["".join(rng.choices(alphabet, k=16)) for alphabet in alphabets * 50]
    words = [
        "internationalization",
        "RESPONSIBILITIES",
        "Characterization",
        "state-of-the-art",
    ]
    words += ["telecommunications", "UNCHARACTERISTICALLY", "z" * 16, "-" * 20]
    results = collect_sorted_tuples(
        secrets.find_secrets(make_corpus(spark, enumerate(keys)))
    )
    assert (
        sum(
            [(s["start"], s["end"]) for s in spans] == [(0, 16)] for _, spans in results
        )
        >= 97
    )
    results = collect_sorted_tuples(
        secrets.find_secrets(make_corpus(spark, enumerate([*words, keys[0]])))
    )
    assert [doc_id for doc_id, spans in results if spans] == [len(words)]


@pytest.mark.parametrize(
    ("test", "codes"),
    [
        (randomness.uniformity_p_value, Random(3).choices([0, 1, 14, 15], k=64)),
        (randomness.runs_p_value, [n // 2 % 8 + 8 * (n % 2) for n in range(64)]),
        (randomness.serial_p_value, [n // 4 for n in range(64)]),
    ],
    ids=["few symbols", "alternating", "ascending"],
)
def test_randomness_test_is_calibrated_and_detects_target_pattern(spark, test, codes):
    rng = Random(4)
    rows = enumerate([codes, *(rng.choices(range(16), k=64) for _ in range(1000))])
    df = spark.createDataFrame(list(rows), "number int, codes array<int>")
    p_values_df = df.select("number", test(df.codes, lit(16)))
    pattern_p_value, *random_p_values = (
        p_value for _, p_value in collect_sorted_tuples(p_values_df)
    )
    assert pattern_p_value < 1e-6
    assert 0.02 < sum(p < 0.05 for p in random_p_values) / len(random_p_values) < 0.08


def test_computes_benjamini_hochberg_cutoff_per_band(spark):
    p_values_by_band = {
        5: [2**-5] * 3 + [0.5],
        6: [2**-5, 0.5, 0.5, 0.5],
        7: [2**-8, 2**-4, 0.5, 1.0],
    }
    rows = [
        (band, p_value)
        for band, p_values in p_values_by_band.items()
        for p_value in p_values
    ]
    p_values_df = spark.createDataFrame(rows, "band int, p_value double")
    assert collect_sorted_tuples(
        randomness.benjamini_hochberg_cutoffs(p_values_df, 0.05)
    ) == [(5, 2**-5), (7, 2**-8)]


def test_scan_handles_empty_corpus_and_avoids_python_udfs_and_shuffles(
    spark, monkeypatch
):
    assert secrets.find_secrets(make_corpus(spark, [])).collect() == []
    monkeypatch.setattr(secrets, "materialize", lambda df: df)
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(secrets.find_secrets(docs))
    )

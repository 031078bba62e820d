"""Exact deduplication must not depend on which digests are treated as heavy hitters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from shelfwright.llm import exact_dedup
from tests.llm.support import make_corpus, edge_case_rows
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = Random(15)
    variants = [
        "hot text",
        "hottext",
        " hot\ttext\n",
        "h o t\v\ftext",
        "hot\xa0text",
        "Hot text",
    ]
    texts = [rng.choice([*variants, f"cold {rng.randrange(60)}"]) for _ in range(600)]
    generated_rows = list(enumerate(texts, 10))
    return [
        *edge_case_rows(),
        *generated_rows,
        *generated_rows[:40],
        (None, "h o t\v\ftext"),
    ]


def mark_duplicates_by_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield text, (doc_id, members[0][0], len(members), rank == 0, digest)


@pytest.mark.parametrize(
    "parts", [1, 5, 10_000], ids=["none hot", "one hot", "all hot"]
)
def test_keeps_longest_row_per_group(spark, rows, parts):
    docs = make_corpus(spark, rows)
    expected = list(mark_duplicates_by_brute_force(rows))
    marked = exact_dedup.mark_exact_duplicates(docs, parts)
    assert Counter(collect_sorted_tuples(marked)) == Counter(
        marked_row for _, marked_row in expected
    )
    canonical_docs = {
        (marked_row[0], text) for text, marked_row in expected if marked_row[3]
    }
    expected_rows = [
        row
        for row in dict.fromkeys(collect_sorted_tuples(docs))
        if row[:2] in canonical_docs
    ]
    assert (
        collect_sorted_tuples(exact_dedup.drop_exact_duplicates(docs, parts))
        == expected_rows
    )


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = Random(16)
    stream = [b"%d" % rng.paretovariate(0.4) for _ in range(5000)]
    batches = (
        pa.record_batch({"digest": stream[n : n + 70]}) for n in range(0, 5000, 70)
    )
    summary = dict(zip(*exact_dedup.misra_gries(batches, 19).to_pydict().values()))
    assert 0 < len(summary) <= 19
    assert all(
        0 <= n - summary.get(digest, 0) <= 250 for digest, n in Counter(stream).items()
    )


def test_finds_only_heavy_hitters_with_exact_counts(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN 'warm' ELSE string(id) END"
    keys = spark.range(3, 3003).selectExpr(
        f"binary({digest_expr}) AS digest", "id AS precedence"
    )
    assert collect_sorted_tuples(exact_dedup.find_heavy_hitters(keys, 3000, 10)) == [
        (b"hot", 3, 1000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(make_corpus(spark, [])).collect() == []

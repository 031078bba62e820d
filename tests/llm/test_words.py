"""Tests for word splitting, word hashing and corpus-wide count aggregation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import RaggedArray, chunk_by_size
from shelfwright.llm.corpus import (
    BATCH_BYTES,
    BATCH_SETTING,
    aggregate_corpus_counts,
    map_text_batches,
)
from shelfwright.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    split_words,
)
from tests.llm.support import EDGE_CASE_CHARS, make_corpus, edge_case_rows, words_of


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (WHITESPACE_SPLIT_TABLE, r"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_SPLIT_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=40) | st.text("ab\x00", max_size=30),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(folding, pattern, texts):
    words = split_words(pa.array(["skipped", *texts])[1:], folding)
    expected = [words_of(text, pattern) for text in texts]
    hashes = words.hashes()
    actual_words = words.spelled(np.arange(len(words.starts)))
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert actual_words == sum(expected, [])
    assert (
        len(set(zip(actual_words, hashes.values)))
        == len(set(actual_words))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4))))
def test_ragged_array_sums_and_deduplicates_per_row(rows):
    ragged = RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.distinct()
    assert ragged.sums(ragged.values).tolist() == list(map(sum, rows))
    assert distinct.to_lists().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]
    assert ragged.appended(9).to_lists().to_pylist() == [[*row, 9] for row in rows]


def test_oversized_item_ends_its_chunk():
    assert chunk_by_size(np.array([3, 3, 50, 0, 1, 2]), 10) == [
        slice(0, 3),
        slice(3, 6),
    ]


@pytest.mark.parametrize(
    "own_limit", [None, 2 * BATCH_BYTES], ids=["default", "own limit"]
)
def test_text_batches_are_size_bounded_without_truncation(spark, own_limit):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    limit = own_limit or BATCH_BYTES
    if own_limit:
        session.conf.set(BATCH_SETTING, own_limit)
    texts_df = session.range(0, 200, 1, 1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    batch_sizes = [
        size
        for (size,) in map_text_batches(
            texts_df, measure_batches, StructType.fromDDL("size long")
        ).collect()
    ]
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) == pytest.approx(
        limit, abs=100_000
    )


def test_aggregates_counts_across_tasks(spark):
    def update_counts(counts, texts):
        np.add.at(counts, [len(text) % 1000 for text in texts.to_pylist()], 2**40)

    counts = aggregate_corpus_counts(
        make_corpus(spark, edge_case_rows()), 1000, update_counts
    )
    expected = Counter(len(text or "") % 1000 for _, text in edge_case_rows())
    assert {
        bucket: counts[bucket] >> 40 for bucket in np.flatnonzero(counts)
    } == expected

"""Tests for token counting, using SentencePiece as the reference."""

from __future__ import annotations

from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from shelfwright.llm.encoding import tokenizer_path
from shelfwright.llm.token_counts import BpeTokenCounter, with_token_counts
from tests.llm.support import EDGE_CASE_CHARS, make_corpus, edge_case_rows
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *EDGE_CASE_CHARS,
    "  ",
    " " * 17,
    "the",
    "ing",
    "aaa",
    "<s>",
    "</s>",
    "<0x0A>",
    ");\r",
    "====",
]


@cache
def counter_and_library():
    model = tokenizer_path("piece_bpe_32k.model").read_bytes()
    return BpeTokenCounter(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_counts_match_sentencepiece(texts):
    counter, reference = counter_and_library()
    assert counter.count(pa.array(texts)).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("alphabet", [" ", "a", "=-", "etao", "語の"])
@pytest.mark.parametrize("length", [127, 128, 129, 30_001])
def test_counts_match_sentencepiece_on_long_unbroken_runs(alphabet, length):
    counter, reference = counter_and_library()
    text = "".join(Random(19).choices(alphabet, k=length))
    assert counter.count(pa.array([text])).tolist() == [len(reference.encode(text))]


def test_counts_tokens_in_edge_case_rows_and_preserves_columns(spark):
    model_path, (_, reference) = (
        tokenizer_path("piece_bpe_32k.model"),
        counter_and_library(),
    )
    docs = make_corpus(spark, edge_case_rows())
    counts_df = with_token_counts(docs.withColumn("n_tokens", lit("old")), model_path)
    assert collect_sorted_tuples(counts_df) == [
        (*row, len(reference.encode(row[1] or "")))
        for row in collect_sorted_tuples(docs)
    ]
    assert with_token_counts(make_corpus(spark, []), model_path).collect() == []

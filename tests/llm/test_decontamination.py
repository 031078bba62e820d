"""Check the suffix automaton against a brute-force n-gram search. All test data is synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfwright.llm.automaton import SuffixAutomaton
from shelfwright.llm.decontamination import (
    ContaminationMatcher,
    find_contamination,
    remove_contamination,
)
from tests.llm.support import make_corpus, edge_case_rows, random_text, words_of
from tests.support import collect_dicts, collect_sorted_tuples

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS = st.lists(st.sampled_from(["a ", "A,", "b ", "é\n", "c-"]), max_size=25).map(
    "".join
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def leaks_by_brute_force(text, items, ngram_size):
    words = words_of(text, WORD)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = words_of(item, WORD)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def to_leak_tuple(result):
    hit_positions = (
        n
        for span in result["spans"]
        for n in range(span["first_word"], span["end_word"])
    )
    return result["n_words"], tuple(hit_positions), tuple(sorted(result["item_ids"]))


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12)), st.text("abcd"))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    assert len(automaton.length) <= 2 * sum(map(len, items)) + 1
    for end, (_, match_length) in enumerate(automaton.follow(text.encode()), 1):
        assert match_length == max(
            n for n in range(end + 1) if text[end - n : end] in "|".join(items)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TEXTS, max_size=5),
    st.lists(TEXTS, min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_flags_exactly_the_words_in_matching_ngrams(items, texts, ngram_size):
    matcher = ContaminationMatcher(
        [str(i) for i in range(len(items))], items, ngram_size
    )
    for text, result in zip(texts, matcher.find(pa.array(texts)), strict=True):
        assert to_leak_tuple(result) == leaks_by_brute_force(
            text, list(enumerate(items)), ngram_size
        )
        for start, end, first_word, end_word in (
            span.values() for span in result["spans"]
        ):
            assert (
                words_of(text[start:end], WORD)
                == words_of(text, WORD)[first_word:end_word]
            )


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 300], ids=["one pass", "several passes"]
)
def test_edge_cases_match_brute_force_for_any_number_of_passes(spark, automaton_bytes):
    rng = Random(18)
    items = [(i, random_text(rng, 25, 2)) for i in range(5, 13)]
    items += [
        items[0],
        (5, "lazy DOG"),
        (20, items[1][1]),
        (None, "one"),
        (21, None),
        (22, "..."),
    ]
    rows = [*edge_case_rows(), *((i, random_text(rng, 60, 2)) for i in range(10, 50))]
    docs = make_corpus(spark, rows)
    results = collect_dicts(
        find_contamination(docs, benchmark(spark, items), 10, automaton_bytes)
    )
    expected = Counter(
        (doc_id, *leaks_by_brute_force(text, items, 10)) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], *to_leak_tuple(row)) for row in results) == expected
    assert all(
        row["n_hit"] == len(to_leak_tuple(row)[1]) >= row["longest_match"]
        for row in results
    )


def test_removes_contaminated_spans_and_drops_benchmark_copies(spark):
    item = "What is the sum of two and two, in base ten?"
    filler = "é " * 20
    rows = [
        *edge_case_rows(),
        (10, f"{filler}{item.upper()} 😀 {item} {filler}"),
        (11, f"Q: {item}"),
    ]
    docs = make_corpus(spark, rows).withColumn("size", lit(-1))
    cleaned = collect_sorted_tuples(
        remove_contamination(docs, benchmark(spark, [(1, item)]), length_column="size")
    )
    (edited_row,) = (row for row in cleaned if row[0] == 10)
    assert (edited_row[1], edited_row[-1]) == (f"{filler}? 😀 ? {filler}", 86)
    unchanged_rows = [
        row for row in collect_sorted_tuples(docs) if row[0] not in (10, 11)
    ]
    assert [row for row in cleaned if row != edited_row] == unchanged_rows


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 60], ids=["one pass", "several passes"]
)
def test_drops_document_when_span_removal_creates_new_match(spark, automaton_bytes):
    rng = Random(19)
    head, tail, inner, filler = (
        random_text(rng, num_words) for num_words in (6, 6, 12, 40)
    )
    items = benchmark(spark, [(1, f"{head} {tail}"), (2, inner)])
    docs = make_corpus(
        spark, [(1, f"{filler} {head} {inner} {tail}"), (2, f"{filler} {head} {inner}")]
    )
    cleaned = remove_contamination(docs, items, automaton_bytes=automaton_bytes)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (2, f"{filler} {head} ")
    ]


def test_empty_inputs_have_no_contamination(spark):
    result = find_contamination(
        make_corpus(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result) == [(1, 2, 0, 0, [], [])]
    assert (
        find_contamination(
            make_corpus(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )

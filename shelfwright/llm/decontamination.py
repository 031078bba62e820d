"""Finding and cutting out passages of benchmark items, with a suffix automaton of their words.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. A
document's words stream through the automaton, which tracks the longest match that ends at each. A
match leaks an item if it has at least ``min_words`` words, or if it covers a shorter item whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    substr,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwright.llm.automaton import ROOT, SuffixAutomaton
from shelfwright.llm.corpus import (
    cache_per_worker,
    make_text_udf,
    row_as_struct,
    text_or_empty,
)
from shelfwright.llm.words import PUNCTUATION_SPLIT_TABLE, WordSpans, split_words
from shelfwright.workspace import materialize

MIN_WORDS = 10
# One automaton is built from about this much item text. A larger benchmark takes several passes.
AUTOMATON_BYTES = 4 * 1024 * 1024

_MATCHES_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: int, end: int, first_word: int, end_word: int>>"
)


class ContaminationMatcher:
    """The automaton of some items, and for each of its states the items that a match leaks."""

    def __init__(
        self, item_ids: list[str | None], texts: list[str], min_words: int
    ) -> None:
        words = split_words(
            pa.array(texts, pa.string()), PUNCTUATION_SPLIT_TABLE
        ).hashes()
        symbols, vocabulary = pd.factorize(words.values)
        items = [item.tolist() for item in np.split(symbols, words.bounds[1:-1])]
        self._automaton = automaton = SuffixAutomaton(items)
        self._vocabulary = pd.Index(vocabulary)
        self._min_words = min_words
        # For each word, the length of the shortest leak that it can be part of.
        self._shortest_leak = np.full(len(vocabulary) + 1, min_words)
        np.minimum.at(self._shortest_leak, symbols, words.lengths[words.owners()])
        self._short_items = defaultdict(list)
        for item_id, item in zip(item_ids, items):
            if 0 < len(item) < min_words:
                *_, (state, _) = automaton.follow(item)
                self._short_items[state].append(item_id)
        # From a state, along its links: to its last min_words words, and to the next short item.
        self._window, self._short = ([ROOT] * len(automaton.length) for _ in range(2))
        for state in automaton.shortest_first():
            link = automaton.link[state]
            if automaton.length[state] >= min_words:
                self._window[state] = self._window[link] or state
            self._short[state] = (
                state if state in self._short_items else self._short[link]
            )
        self._window_items = defaultdict(list)
        for item_id, item in zip(item_ids, items):
            for window in {
                self._window[state] for state, _ in automaton.follow(item)
            } - {ROOT}:
                self._window_items[window].append(item_id)

    def find(self, texts: pa.Array) -> list[dict]:
        """The findings for each text."""
        words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        symbols = self._vocabulary.get_indexer(hashes.values)
        findings = [
            {"n_words": count, "longest_match": 0, "item_ids": [], "spans": []}
            for count in hashes.lengths.tolist()
        ]
        leaks = defaultdict(list)
        for text, start, end in self._promising_runs(symbols, hashes.bounds):
            for leak in self._leaks(symbols[start:end].tolist(), start):
                leaks[text].append(leak)
        for text, found in leaks.items():
            firsts, ends, item_lists = zip(*found)
            distinct_lists = {
                id(item_ids): item_ids for item_ids in item_lists
            }.values()
            findings[text] |= {
                "longest_match": max(np.subtract(ends, firsts)),
                "item_ids": list(set().union(*distinct_lists) - {None}),
                "spans": _matches_to_spans(
                    words, text, hashes.bounds[text], np.array(firsts), np.array(ends)
                ),
            }
        return findings

    def _promising_runs(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """The runs of words that items have, if long enough to leak; any other word resets all."""
        known = np.flatnonzero(symbols >= 0)
        opens_text = np.zeros(len(symbols) + 1, bool)
        opens_text[bounds] = True
        firsts = np.flatnonzero((np.diff(known, prepend=-2) > 1) | opens_text[known])
        lengths = np.diff(firsts, append=len(known))
        is_long = lengths >= np.minimum.reduceat(
            self._shortest_leak[symbols[known]], firsts
        )
        starts = known[firsts[is_long]]
        texts = np.searchsorted(bounds, starts, "right") - 1
        return zip(
            texts.tolist(), starts.tolist(), (starts + lengths[is_long]).tolist()
        )

    def _leaks(
        self, symbols: list[int], offset: int
    ) -> Iterator[tuple[int, int, list]]:
        """The first word, end and items of every leaking match, in the order of their ends."""
        link = self._automaton.link
        length = self._automaton.length
        for end, (state, matched) in enumerate(
            self._automaton.follow(symbols), offset + 1
        ):
            if matched >= self._min_words:
                yield end - matched, end, self._window_items[self._window[state]]
            short = self._short[state]
            while short != ROOT:
                if length[short] <= matched:
                    yield end - length[short], end, self._short_items[short]
                short = self._short[link[short]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """For every row, what it leaks of ``benchmark``, a table of ``item_id`` and ``text``.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (the words inside leaks), ``longest_match``
    (of the leaks, in words), the sorted ``item_ids`` as text, and the ``spans`` of hit words: their
    ``start`` and ``end`` in code points, and their ``first_word`` and ``end_word``.

    Null or empty texts have no words, on either side, and long ones are read whole. Items with
    equal texts are all named, and an id that is repeated is named once. An item with a null id
    leaks but is not named. Every document row gives one row, also if it is repeated or its id is
    null. An empty benchmark hits nothing, and no documents give no rows. Other columns are ignored.
    """
    searches = _build_match_columns(benchmark, min_words, automaton_bytes)
    found = _with_matches(docs.select("doc_id", "text"), searches)
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    return found.select(
        doc_id, "n_words", "n_hit", "longest_match", "item_ids", "spans"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    max_coverage: float = 0.5,
    length_column: str | None = None,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Cut the spans of ``find_contamination`` out of ``text``.

    A row goes altogether if more than ``max_coverage`` of its words are hit. A cut text is searched
    again, and goes too if the words that meet across a cut form a new leak; so no row that stays
    leaks anything.

    Rows without a hit, those with a null text too, stay as they are. If the table has the
    ``length_column``, that is set to the length of a text that was cut. All other columns pass
    through, whatever their names.
    """
    searches = _build_match_columns(benchmark, min_words, automaton_bytes)
    found = _with_matches(docs, searches)
    text, spans = col("row.text"), col("spans")
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    rest = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    cut = col("row").withField("text", array_join(rest, ""))
    if length_column in docs.columns:
        length = F.length(cut["text"]).cast(docs.schema[length_column].dataType)
        cut = cut.withField(length_column, length)
    is_clean = col("n_hit") == 0
    mendable = found.where(~is_clean & (col("n_hit") <= max_coverage * col("n_words")))
    # Only the cut rows are stored. That keeps a task from running both searches at once.
    mended = materialize(mendable.select(cut.alias("row"))).select("row.*")
    return found.union(_with_matches(mended, searches)).where(is_clean).select("row.*")


def _build_match_columns(
    benchmark: DataFrame, min_words: int, automaton_bytes: int
) -> list[Column]:
    """For each bounded part of the benchmark, what its automaton finds in ``row.text``."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    size = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
    parts = math.ceil((size or 1) / automaton_bytes)
    own_part = pmod(xxhash64("item_id", "text"), parts)
    return [
        _find_matches(items.where(own_part == part), min_words) for part in range(parts)
    ]


def _with_matches(docs: DataFrame, searches: list[Column]) -> DataFrame:
    """Each document as ``row``, beside the findings of all parts of the benchmark."""
    found = docs.select(row_as_struct(docs), array().alias("parts"))
    for part, search in enumerate(searches):
        # Storing each pass keeps the automata from being in memory all at once.
        found = materialize(found) if part else found
        found = found.withColumn("parts", concat("parts", array(search)))
    spans = flatten("parts.spans")
    found = found.select(
        "row",
        col("parts")[0]["n_words"].alias("n_words"),
        array_max("parts.longest_match").alias("longest_match"),
        sort_array(array_distinct(flatten("parts.item_ids"))).alias("item_ids"),
        (_merge_spans(spans) if len(searches) > 1 else spans).alias("spans"),
    )
    hit = aggregate(
        "spans", lit(0), lambda n, span: n + span["end_word"] - span["first_word"]
    )
    return found.withColumn("n_hit", hit.cast("long"))


def _find_matches(items: DataFrame, min_words: int) -> Column:
    item_ids, texts = (column.to_pylist() for column in items.toArrow().columns)
    finder = cache_per_worker(
        items.sparkSession, lambda: ContaminationMatcher(item_ids, texts, min_words)
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_MATCHES_SCHEMA))
    find = make_text_udf(
        lambda texts: pa.array(finder().find(texts), arrow_type), _MATCHES_SCHEMA
    )
    # Marked so, the search is not run a second time for a filter on its result.
    return find.asNondeterministic()(coalesce(col("row.text").cast("string"), lit("")))


def _merge_spans(spans: Column) -> Column:
    """Sort spans, and make one of those that overlap or touch."""

    def add(united: Column, span: Column) -> Column:
        last = try_element_at(united, lit(-1))
        longer = last
        for edge in ("end", "end_word"):
            longer = longer.withField(edge, greatest(last[edge], span[edge]))
        extended = array_append(F.slice(united, 1, F.size(united) - 1), longer)
        touches = span["first_word"] <= last["end_word"]
        return when(touches, extended).otherwise(array_append(united, span))

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), add)


def _matches_to_spans(
    words: WordSpans, text: int, base: int, firsts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Unite one text's leaks, given by ascending ends, and find them among its code points."""
    firsts = np.minimum.accumulate(firsts[::-1])[::-1]
    is_apart = firsts[1:] > ends[:-1]
    firsts = firsts[np.append(True, is_apart)]
    ends = ends[np.append(is_apart, True)]
    origin = words.text_starts[text]
    data = words.data[origin : words.text_starts[text + 1]]
    characters = origin + np.flatnonzero(data & 0xC0 != 0x80)
    edges = np.searchsorted(characters, [words.starts[firsts], words.ends[ends - 1]])
    spans = np.column_stack([*edges, firsts - base, ends - base]).tolist()
    return [
        dict(zip(("start", "end", "first_word", "end_word"), span)) for span in spans
    ]

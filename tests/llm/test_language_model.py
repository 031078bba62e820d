"""The suffix tree must define a normalized distribution and learn the source's context length."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import language_model
from shelfwright.llm.language_model import fit_language_model, score_documents
from shelfwright.llm.suffix_tree import END, iter_contexts_and_ngrams, log_ratios
from shelfwright.llm.words import split_words
from shelfwright.workspace import materialize
from tests.llm.support import make_corpus, edge_case_rows, random_text, words_of
from tests.support import collect_dicts, collect_sorted_tuples


def generate_context_dependent_text(rng):
    """Generate random text in which the word before "m" determines the word after it."""
    phrases = ["a m x", "b m y", *(f"w{i}" for i in range(8))]
    return " ".join(rng.choices(phrases, k=rng.randrange(60)))


@pytest.fixture(scope="module")
def training():
    rng = Random(9)
    return [
        generate_context_dependent_text(rng) + f" rare{i}" * (i % 7 == 0)
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(make_corpus(spark, enumerate(training)))


def unigram_model(texts):
    counts = Counter(token for text in texts for token in [*words_of(text), " "])
    total = counts.total() + 0.1 * (len(counts) + 1)
    return counts, lambda token: (counts[token] + 0.1) / total


def next_token_probabilities(model, training, context):
    counts, unigram_prob = unigram_model(training)
    candidates = [*counts, "unknown"]
    tokens = (
        split_words(pa.array([f"{context} {c}" for c in candidates]))
        .hashes()
        .appended(END)
    )
    ratios = log_ratios(model.tree, tokens)[tokens.bounds[:-1] + len(context.split())]
    return {
        token: unigram_prob(token) * 10**ratio
        for token, ratio in zip(candidates, ratios)
    }


@pytest.mark.parametrize(
    "context", ["", "a", "m", "a m", "w1 b m", "w3 w4 w5", "unseen"]
)
def test_next_token_probabilities_sum_to_one(model, training, context):
    assert sum(
        next_token_probabilities(model, training, context).values()
    ) == pytest.approx(1)


def test_keeps_only_informative_contexts(model, training):
    assert next_token_probabilities(model, training, "w0 a m")["x"] > 0.97
    assert next_token_probabilities(model, training, "w0 b m")["x"] < 0.02
    assert next_token_probabilities(model, training, "unseen m")["x"] == pytest.approx(
        0.5, abs=0.05
    )
    assert len(model.tree[1].contexts) <= 5


def test_held_out_texts_score_higher_than_shuffled_texts(spark, model):
    rng = Random(10)
    texts = [
        generate_context_dependent_text(rng) + " a m x b m y" * 3 for _ in range(30)
    ]
    shuffled = [" ".join(rng.sample(text.split(), len(text.split()))) for text in texts]
    scored = score_documents(make_corpus(spark, enumerate(texts + shuffled)), model)
    _, base_scores, scores = np.array(
        collect_sorted_tuples(scored, "doc_id", "base_score", "score")
    ).T
    assert base_scores[:30] == pytest.approx(base_scores[30:])
    assert (scores[:30] > base_scores[:30]).all() and (
        scores[30:] < base_scores[30:]
    ).all()


@pytest.mark.parametrize(
    "learned_rows", [0, 9], ids=["nothing learned", "odd rows learned"]
)
def test_base_scores_use_exact_unigram_counts(spark, learned_rows):
    rows = [*edge_case_rows(), (7, random_text(Random(1), 500, 6000))]
    training_rows = edge_case_rows()[:learned_rows]
    model = fit_language_model(make_corpus(spark, training_rows))
    counts, unigram_prob = unigram_model(text for _, text in training_rows)
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    expected = Counter()
    for doc_id, text in rows:
        tokens = [*words_of(text), " "]
        base_score = math.fsum(math.log10(unigram_prob(token)) for token in tokens)
        expected[
            doc_id, len(tokens), sum(t in counts for t in tokens), round(base_score, 4)
        ] += 1
    scored = [
        tuple(row.values())
        for row in collect_dicts(score_documents(make_corpus(spark, rows), model))
    ]
    assert Counter((*row[:3], round(row[3], 4)) for row in scored) == expected
    assert all(-math.inf < row[4] <= 0 for row in scored)


def test_learns_phrase_regardless_of_corpus_share(spark, training):
    phrase = "one two three four five"
    training_docs = make_corpus(spark, enumerate([*training, *[phrase] * 8]))
    texts = [phrase, "w1 one two w2", "", *training[:20]]
    unsplit_model, split_model = (
        fit_language_model(training_docs, min_share=share) for share in (2e-6, 0.04)
    )
    scored = score_documents(make_corpus(spark, enumerate(texts)), split_model)
    _, base_scores, scores = np.array(
        collect_sorted_tuples(scored, "doc_id", "base_score", "score")
    ).T
    assert scores[0] > base_scores[0] + 10
    tokens = split_words(pa.array(texts)).hashes().appended(END)
    assert scores - base_scores == pytest.approx(
        tokens.sums(log_ratios(unsplit_model.tree, tokens))
    )


def test_counts_ngrams_exactly_in_balanced_passes(spark, training):
    texts = [
        *training,
        *[random_text(Random(2), 300)] * 5,
        *[random_text(Random(3), 300)] * 4,
    ]
    Random(4).shuffle(texts)
    tokens = split_words(pa.array(texts)).hashes().appended(END)
    levels = [
        tokens.values,
        *(ngrams for _, ngrams in iter_contexts_and_ngrams(tokens, 3)),
    ]
    expected = [
        (length, ngram, count)
        for length, ngrams in enumerate(levels)
        for ngram, count in Counter(ngrams.view(np.int64).tolist()).items()
        if length == 0 or count >= 5
    ]
    pass_outputs = []

    def spy_materialize(df):
        pass_outputs.append(materialize(df))
        return pass_outputs[-1]

    counts = language_model._count_frequent_ngrams(
        make_corpus(spark, enumerate(texts)), 3, 5, spy_materialize
    )
    assert sorted(collect_sorted_tuples(counts, "length", "gram", "count")) == sorted(
        expected
    )
    assert max(df.count() for df in pass_outputs) < 0.3 * len(expected)


def count_ngrams(texts, depth):
    tokens = (
        split_words(pa.array([text or "" for text in texts])).hashes().appended(END)
    )
    levels = [
        tokens.values,
        *(ngrams for _, ngrams in iter_contexts_and_ngrams(tokens, depth)),
    ]
    return [Counter(ngrams.view(np.int64).tolist()) for ngrams in levels]


def test_prunes_ngrams_with_rare_subsequences_before_shuffle(spark, monkeypatch):
    unique_texts = [
        " ".join(f"w{row}-{position}" for position in range(50)) for row in range(20)
    ]
    texts = [*unique_texts, *["one two three four"] * 5]
    shuffled_counts = Counter()
    map_portions = language_model.map_portions

    def spy_map_portions(*args):
        partial_counts = map_portions(*args)
        for row in partial_counts.collect():
            shuffled_counts[row["length"]] += np.frombuffer(
                row["count"], np.uint32
            ).sum()
        return partial_counts

    monkeypatch.setattr(language_model, "map_portions", spy_map_portions)
    language_model._count_frequent_ngrams(
        make_corpus(spark, enumerate(texts)), 3, 5, materialize
    )
    assert shuffled_counts[0] == 20 * 51 + 5 * 5
    assert shuffled_counts[2] == shuffled_counts[3] == 5 * 5


@pytest.mark.parametrize(("depth", "min_count"), [(1, 2), (4, 2), (3, 1)])
def test_counts_null_empty_and_duplicate_rows_at_any_depth(spark, depth, min_count):
    rows = [
        *edge_case_rows(),
        *[(1, None), (None, ""), (2, "a"), (2, "a b a b a b a")] * 2,
    ]
    expected = [
        (length, ngram, count)
        for length, counts in enumerate(count_ngrams((text for _, text in rows), depth))
        for ngram, count in counts.items()
        if length == 0 or count >= min_count
    ]
    counts = language_model._count_frequent_ngrams(
        make_corpus(spark, rows), depth, min_count, materialize
    )
    assert sorted(collect_sorted_tuples(counts, "length", "gram", "count")) == sorted(
        expected
    )


def test_multi_pass_scoring_for_large_tree_matches_single_pass(
    spark, model, monkeypatch
):
    assert (
        language_model._scoring_passes(1000)
        == 1
        < language_model._scoring_passes(10**8)
    )
    docs = make_corpus(spark, edge_case_rows())

    def collect_scores():
        return Counter(
            collect_sorted_tuples(
                score_documents(docs, model).selectExpr("doc_id", "round(score, 4)")
            )
        )

    single_pass_scores = collect_scores()
    monkeypatch.setattr(language_model, "_scoring_passes", lambda num_keys: 2)
    assert collect_scores() == single_pass_scores


def test_empty_input_returns_no_scores(spark, model):
    assert score_documents(make_corpus(spark, []), model).collect() == []

"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import jaccard, shingles
from shelfwright.llm.rtree import CountVectorTree, count_vectors, merge_similar
from tests.llm.support import make_corpus, edge_case_rows, random_text, words_of
from tests.support import collect_sorted_tuples

THRESHOLDS = [Fraction(2, 5), Fraction(4, 5), Fraction(9, 10), Fraction(1)]


def get_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(texts, width, threshold):
    sets = [get_shingles(text, width) for text in texts]
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
    }


def groups_by_brute_force(texts, width, threshold):
    labels = list(range(len(texts)))
    for a, b in similar_pairs(texts, width, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def generate_near_duplicate_chain(rng, num_words, steps):
    """Yield texts that each insert, delete or replace at most one word of the previous text."""
    words = random_text(rng, num_words).split()
    for _ in range(steps):
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2)
        ).split()
        yield " ".join(words) or "w"


@pytest.fixture(scope="module")
def families():
    rng = Random(11)
    lengths = (1, 4, 9, 12, 17, 19, 31, 35, 62, 66, 70, 130, 260)
    return [
        text
        for length in lengths
        for text in generate_near_duplicate_chain(rng, length, 14)
    ]


@pytest.mark.parametrize("threshold", THRESHOLDS, ids=str)
@pytest.mark.parametrize("width", [1, 3, 5])
def test_similar_sets_share_a_signature_for_any_rarity_weights(
    families, width, threshold
):
    sets = shingles.shingle_sets(pa.array(families), width)
    assert sets.lengths.tolist() == [
        len(get_shingles(text, width)) for text in families
    ]
    weights = np.array([1, 9, shingles.RARE_WEIGHT_CUTOFF], np.uint8)
    rarity = np.random.default_rng(0).choice(weights, 2**shingles.SKETCH_BITS)
    signatures = shingles.signatures(sets, rarity, threshold).to_lists().to_pylist()
    pairs = similar_pairs(families, width, threshold)
    assert pairs and all(set(signatures[a]) & set(signatures[b]) for a, b in pairs)


def test_shared_boilerplate_alone_produces_no_candidate_pairs(spark):
    rng = Random(12)
    boilerplate = random_text(rng, 100)
    texts = [f"{boilerplate} {random_text(rng, 100)}" for _ in range(60)]
    rarity = shingles.shingle_rarity(make_corpus(spark, enumerate(texts)), 5)
    signatures = shingles.signatures(
        shingles.shingle_sets(pa.array(texts), 5), rarity, Fraction(4, 5)
    )
    assert len(set(signatures.values)) == len(signatures.values)


@pytest.mark.parametrize("threshold", THRESHOLDS, ids=str)
def test_tree_prunes_most_pairs_without_false_negatives(families, threshold):
    sets = shingles.shingle_sets(pa.array(families), 3)
    vectors = count_vectors(sets)
    full_mask = np.ones(len(families), bool)
    tree = CountVectorTree(vectors)
    candidates = {
        (a, b)
        for a, vector in enumerate(vectors)
        for b in tree.search(vector, threshold, full_mask)
    }
    assert similar_pairs(families, 3, threshold) <= candidates
    assert len(candidates) < len(families) ** 2 / 10
    labels = merge_similar(
        sets, np.arange(len(families)), full_mask, full_mask, threshold
    )
    assert labels.tolist() == groups_by_brute_force(families, 3, threshold)


def test_finds_all_matches_across_tiles_of_large_candidate_group(spark, families):
    rng = Random(13)
    base = random_text(rng, 42)
    near_duplicates = [
        f"{base} {random_text(rng, rng.randrange(3))}" for _ in range(150)
    ]
    # These fall just below the threshold for the large group, and match either in pairs or only
    # one of its members.
    near_misses = [f"{base} m{i // 2} a b c d e{i}" for i in range(80)]
    near_misses += [f"{text} f g h" for text in near_duplicates[:20]]
    rows = [
        *edge_case_rows(),
        *enumerate([*near_misses, *families, *near_duplicates], 10),
    ]
    labels = groups_by_brute_force([text for _, text in rows], 3, Fraction(9, 10))
    expected = Counter()
    for (doc_id, text), label in zip(rows, labels):
        member_ids = [
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected[doc_id, len(get_shingles(text, 3)), min_id] += 1
    groups = jaccard.find_near_duplicate_groups(
        make_corpus(spark, rows), 3, Fraction(9, 10), tile_shingles=9000
    )
    assert Counter(collect_sorted_tuples(groups)) == expected


def test_keeps_one_complete_row_per_group(spark):
    text = random_text(Random(14), 60)
    duplicates = [
        (12, text),
        (11, f"{text} more"),
        (11, f"{text} more"),
        (None, text.upper()),
    ]
    docs = make_corpus(spark, [*edge_case_rows(), *duplicates])
    dropped = {(12, text), (None, text.upper()), edge_case_rows()[3]}
    expected = [
        row
        for row in dict.fromkeys(collect_sorted_tuples(docs))
        if row[:2] not in dropped
    ]
    assert collect_sorted_tuples(jaccard.drop_near_duplicates(docs)) == expected


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(make_corpus(spark, [])).collect() == []

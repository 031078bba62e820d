"""Sequence packing must be lossless and place related documents next to each other."""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import packing
from shelfwright.llm.encoding import tokenizer_path
from shelfwright.llm.neighbours import cross_scores
from tests.llm.support import (
    make_corpus,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_token_ids,
)
from tests.support import collect_dicts, settings, collect_sorted_tuples


def pack(docs, sequence_length, **options):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    return packing.pack_with_neighbours(docs, tokenizer, sequence_length, 1, **options)


def sort_pieces(pieces_df):
    return sorted(
        collect_dicts(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def test_packs_each_token_once_and_pads_only_last_sequence_per_shard(spark):
    rng = Random(6)
    rows = [
        *edge_case_rows(),
        *((n, random_text(rng, rng.randrange(60))) for n in range(10, 200)),
    ]
    packed_df = pack(make_corpus(spark, rows), 100, shard_bytes=100_000)
    pieces, documents = sort_pieces(packed_df), []
    for piece in pieces:
        if piece["start"] == 0:
            documents.append((piece["doc_id"], piece["doc_tokens"], []))
        doc_id, _, ids = documents[-1]
        assert (piece["doc_id"], piece["start"]) == (doc_id, len(ids))
        assert piece["length"] == len(unpack_token_ids(piece["ids"])) > 0
        ids += unpack_token_ids(piece["ids"])
    assert all(num_tokens == len(ids) for _, num_tokens, ids in documents)
    expected = Counter((doc_id, *reference_token_ids(text)) for doc_id, text in rows)
    assert Counter((doc_id, *ids) for doc_id, _, ids in documents) == expected

    sequences = []
    for sequence_id, sequence_pieces in groupby(
        pieces, lambda piece: piece["sequence_id"]
    ):
        ids = []
        for piece in sequence_pieces:
            assert piece["offset"] == len(ids)
            ids += unpack_token_ids(piece["ids"])
        sequences.append((sequence_id, len(ids), ids + [7] * (100 - len(ids))))
    shards = {sequence_id >> 32 for sequence_id, _, _ in sequences}
    assert sum(length != 100 for _, length, _ in sequences) <= len(shards) == 4
    assembled = collect_sorted_tuples(
        packing.assemble_sequences(packed_df, 100, pad_id=7)
    )
    assert [
        (sequence_id, length, unpack_token_ids(ids))
        for sequence_id, length, ids in assembled
    ] == sequences


def test_bm25_scores_use_corpus_wide_statistics(spark):
    rng = Random(7)
    texts = ["the " + random_text(rng, rng.randrange(30), 150) for _ in range(90)]
    statistics = packing.compute_term_statistics(make_corpus(spark, enumerate(texts)))
    index = packing.Bm25Index(pa.array(texts[:20]), statistics)
    doc_terms = [text.split() for text in texts]
    doc_freqs = Counter(term for terms in doc_terms for term in set(terms))
    mean_length = sum(map(len, doc_terms)) / len(doc_terms)

    def bm25_weight(term, terms):
        term_freq = terms.count(term)
        length_norm = 0.25 + 0.75 * len(terms) / mean_length
        return (
            math.log(91 / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2 * length_norm)
        )

    expected = [
        sum(bm25_weight(term, terms) for term in set(doc_terms[0]))
        for terms in doc_terms[1:20]
    ]
    assert index.scores(0)[1:] == pytest.approx(expected, rel=1e-5) and any(expected)


def test_fills_sequences_from_seed_document_topic(spark):
    rng = Random(8)
    rows = [
        (n, random_text(rng, 12, 30).replace("w", "pqrstuvx"[n % 8]))
        for n in range(240)
    ]
    doc_order = [
        p["doc_id"]
        for p in sort_pieces(pack(make_corpus(spark, rows), 128))
        if p["start"] == 0
    ]
    assert sum(
        prev_id % 8 == next_id % 8 for prev_id, next_id in pairwise(doc_order)
    ) > 0.9 * len(doc_order)


def test_documents_share_shard_with_global_nearest_neighbour(spark):
    rng = Random(9)
    texts = [
        random_text(rng, 12, 30).replace("w", f"t{n % 100}x")
        + " "
        + random_text(rng, 8, 900)
        for n in range(600)
    ]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for terms in term_freqs for term in terms)

    def bm25_score(query_id, candidate_id):
        shared_freqs = (
            (doc_freqs[term], term_freqs[candidate_id][term])
            for term in term_freqs[query_id] & term_freqs[candidate_id]
        )
        return sum(
            math.log(601 / (doc_freq + 0.5)) * term_freq * 2.2 / (term_freq + 1.2)
            for doc_freq, term_freq in shared_freqs
        )

    pieces = collect_dicts(
        pack(make_corpus(spark, enumerate(texts)), 512, shard_bytes=32_000)
    )
    shard_by_doc = {piece["doc_id"]: piece["sequence_id"] >> 32 for piece in pieces}
    shard_sizes = Counter(shard_by_doc.values())
    assert len(shard_sizes) >= 12 and max(shard_sizes.values()) < 60
    query_ids = range(0, 600, 3)
    nearest = {
        n: max(
            shard_by_doc.keys() - {n},
            key=lambda candidate_id: bm25_score(n, candidate_id),
        )
        for n in query_ids
    }
    assert sum(
        shard_by_doc[n] == shard_by_doc[nearest[n]] for n in query_ids
    ) >= 0.9 * len(query_ids)


def test_cross_block_scores_match_single_index(spark):
    rng = Random(10)
    texts = [random_text(rng, rng.randrange(40), 800) for _ in range(150)]
    statistics = packing.compute_term_statistics(make_corpus(spark, enumerate(texts)))
    full_index = packing.Bm25Index(pa.array(texts), statistics)
    expected = np.array([full_index.scores(query_id) for query_id in range(150)])
    left, right = (
        packing.Bm25Index(pa.array(texts[block_slice]), statistics).block(
            np.arange(150)[block_slice]
        )
        for block_slice in (slice(30), slice(30, None))
    )
    forward_scores, reverse_scores = cross_scores(left, right)
    assert forward_scores == pytest.approx(expected[:30, 30:], rel=1e-5)
    assert reverse_scores == pytest.approx(expected[30:, :30], rel=1e-5)


def test_groups_texts_by_vocabulary_and_length(spark):
    rng = Random(11)
    texts = [
        ("the the the ", "der der der ")[n % 2] + random_text(rng, (5, 200)[n // 2 % 2])
        for n in range(800)
    ]
    docs = make_corpus(spark, enumerate(texts))
    nodes_df = docs.selectExpr("xxhash64(doc_id, text) AS node", "text")
    grouped_df = packing.group_similar_texts(
        nodes_df, packing.compute_term_statistics(docs).rarity, 20, 10_000
    )
    rows = collect_sorted_tuples(grouped_df, "group", "text")
    assert sorted(text for _, text in rows) == sorted(texts)
    assert {group for group, _ in rows} == set(range(20))
    # Only groups at the three boundaries between the four vocabulary/length classes are mixed.
    assert len({(group, text[:3], len(text) > 500) for group, text in rows}) <= 20 + 3


def test_documents_sharing_only_frequent_terms_are_neighbours(spark):
    rows = [(n, ("red green blue", "one two three")[n % 2]) for n in range(200)]
    doc_order = [
        p["doc_id"]
        for p in sort_pieces(pack(make_corpus(spark, rows), 101))
        if p["start"] == 0
    ]
    assert sum(
        prev_id % 2 == next_id % 2 for prev_id, next_id in pairwise(doc_order)
    ) > 0.9 * len(doc_order)


def test_splits_heavily_duplicated_rows_across_indexes(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pieces = sort_pieces(
            pack(make_corpus(spark, [(None, "the same")] * 500), 10**6, shard_bytes=500)
        )
    pieces_per_sequence = Counter(piece["sequence_id"] for piece in pieces)
    assert (
        pieces_per_sequence.total() == 500 and max(pieces_per_sequence.values()) < 100
    )
    expected_offsets = [
        3 * position
        for count in pieces_per_sequence.values()
        for position in range(count)
    ]
    assert [piece["offset"] for piece in pieces] == expected_offsets


def test_packs_empty_corpus_and_blank_documents(spark):
    assert pack(make_corpus(spark, []), 2).collect() == []
    packed_df = pack(make_corpus(spark, [(3, ""), (1, None), (2, " ")]), 2)
    assert collect_sorted_tuples(packed_df, "doc_id", "sequence_id", "offset") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
    ]

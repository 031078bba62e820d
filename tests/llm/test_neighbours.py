"""Blocked nearest-neighbour search must match brute force for any blocking, in bounded memory."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import neighbours, packing
from tests.llm.support import make_corpus, random_text
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def texts():
    rng = Random(12)
    return [
        f"{random_text(rng, 4, 30)} {random_text(rng, n % 20, 2000)}"
        for n in range(6000)
    ]


@pytest.fixture(scope="module")
def statistics(spark, texts):
    return packing.compute_term_statistics(make_corpus(spark, enumerate(texts)))


def build_bm25_block(texts, statistics, start, end):
    return packing.Bm25Index(pa.array(texts[start:end]), statistics).block(
        np.arange(start, end)
    )


def test_nearest_neighbours_match_brute_force(spark, texts, statistics):
    block_rows = [
        build_bm25_block(texts, statistics, n, n + 3000).to_row(n) for n in (0, 3000)
    ]
    edges = collect_sorted_tuples(
        neighbours.find_nearest_neighbours(
            spark.createDataFrame(pa.Table.from_batches(block_rows))
        )
    )
    assert [node for node, _ in edges] == list(range(6000))
    full_index = packing.Bm25Index(pa.array(texts), statistics)
    for node, neighbour in edges:
        scores = full_index.scores(node)
        scores[node] = 0
        assert scores[neighbour] == pytest.approx(scores.max(), rel=1e-5)


def test_scores_large_blocks_without_materializing_pairwise_matrix(texts, statistics):
    block = build_bm25_block(texts, statistics, 0, 6000)
    tracemalloc.start()
    try:
        num_pairs = sum(
            forward_scores.size
            for _, forward_scores, _ in neighbours.iter_score_chunks(block, block)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < num_pairs == 6000**2


def test_scores_include_frequent_terms_beyond_dense_matrix_limit(
    texts, statistics, monkeypatch
):
    left, right = (build_bm25_block(texts, statistics, n, n + 100) for n in (0, 100))
    expected = np.array(neighbours.cross_scores(left, right))
    monkeypatch.setattr(neighbours, "DENSE_CELLS", 1000)
    assert np.array(neighbours.cross_scores(left, right)) == pytest.approx(
        expected, rel=1e-5
    )

"""Tests for the built-in corpus queries on a realistic sample."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import queries
from shelfwright.plans import get_reference_sql
from shelfwright.sources.tables import table_path
from tests.llm.support import reference_token_ids
from tests.llm.test_secrets import match_rules_by_brute_force
from tests.llm.test_token_counts import counter_and_library
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_stored_rows(sample, "documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts):
    return {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in texts.items()
    }


def run_sql(statement, data_dir, **tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.exact_copies, queries.benchmark_leaks],
)
def test_query_matches_reference_sql(spark, sample, query):
    actual = query(spark, sample).toArrow()
    expected = run_sql(get_reference_sql(query), sample)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_shuffles_all_documents_into_sixteen_balanced_shards(spark, sample, texts):
    sharded_rows = collect_sorted_tuples(queries.shuffled_shards(spark, sample))
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert [row[:3] for row in sharded_rows] == expected
    shard_sizes = Counter(row[4] for row in sharded_rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_secret_counts_and_digests_match_brute_force(spark, sample, texts):
    for doc_id, *counts, digest, spans in collect_sorted_tuples(
        queries.secret_spans(spark, sample)
    ):
        rule_matches = match_rules_by_brute_force(texts[doc_id])
        kind_counts = Counter(s[0] for s in rule_matches)
        expected_spans = [":".join(map(str, s)) for s in rule_matches]
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_keeps_clean_documents_and_rejects_junk(spark, sample, texts):
    keep_by_doc = dict(
        collect_sorted_tuples(queries.quality_grades(spark, sample), "doc_id", "keep")
    )
    labels = [row for row in read_stored_rows(sample, "labels") if not row["toxic"]]
    assert keep_by_doc.keys() == texts.keys()
    assert (
        np.mean([keep_by_doc[row["doc_id"]] == row["quality"] for row in labels]) > 0.98
    )


def test_packed_piece_checksums_match_token_ids(spark, sample, token_ids):
    pieces = collect_dicts(queries.packed_pieces(spark, sample))
    for piece in pieces:
        ids = token_ids[piece["doc_id"]]
        assert piece["ids_crc32"] == crc32(ids[piece["start"] :][: piece["length"]])
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert 2048 * len({piece["sequence_id"] for piece in pieces}) < 1.01 * total_tokens


def test_tree_model_beats_unigram_baseline_on_held_out_documents(spark, sample, texts):
    scores = queries.language_model_scores(spark, sample).toArrow()
    training_ids = pa.table(
        {"doc_id": [doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 10]}
    )
    expected = run_sql(queries.UNIGRAM_SCORES_SQL, sample, training=training_ids)
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(texts) - len(training_ids)
    assert held_out["score"].sum() > 0.97 * held_out["base_score"].sum()


def test_token_files_contain_entire_corpus_in_order(spark, sample, token_ids):
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(ids))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert collect_sorted_tuples(queries.token_file_contents(spark, sample)) == expected


def test_flags_documents_exceeding_context_length(spark, sample, texts):
    counts = map(len, counter_and_library()[1].encode(list(texts.values())))
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert (
        collect_sorted_tuples(queries.document_token_counts(spark, sample)) == expected
    )

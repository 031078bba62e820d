"""Token ids must match the ``tokenizers`` library and round-trip through token files."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from shelfwright.llm.elias_fano import EliasFano
from shelfwright.llm.encoding import Encoder, tokenizer_path
from shelfwright.llm.token_files import TokenFile, read_token_files, write_token_files
from tests import support
from tests.llm.support import (
    EDGE_CASE_CHARS,
    make_corpus,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_token_ids,
)

FRAGMENTS = [
    *EDGE_CASE_CHARS,
    "word",
    "Word.",
    "<|endoftext|>",
    "<|StartOfText|>",
    "'LL",
    "x,",
    "...",
]
# These letter and combining mark pairs have a precomposed form only in lowercase.
FRAGMENTS += [
    "J\N{COMBINING CARON}",
    "W\N{COMBINING RING ABOVE}",
    "j\N{COMBINING CARON}",
]


@cache
def encoder_and_library(name):
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, cached_ids=300), Tokenizer.from_str(tokenizer_json)


def write(docs, output_dir, **options):
    write_token_files(
        docs, str(output_dir), tokenizer_path("word_bpe_49k.json"), 1, **options
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    encoder, reference = encoder_and_library(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize(
    "split_at", [None, "e"], ids=["whole words", "words in several parts"]
)
def test_encoding_many_uncached_words_matches_reference_tokenizer(split_at):
    rng = Random(9)
    reference = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    if split_at:
        steps = [reference.pre_tokenizer, pre_tokenizers.Split(split_at, "isolated")]
        reference.pre_tokenizer = pre_tokenizers.Sequence(steps)
    words = (
        "".join(rng.choices("aeinrstAQz'é7", k=rng.randint(1, 9))) for _ in range(3000)
    )
    texts = [" ".join(words), "In lower case, İzmir has a mark that splits it."]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        Encoder(reference.to_str()).encode(pa.array(texts)).to_lists().to_pylist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=1)
    | st.lists(st.integers(0, 9), min_size=1)
)
def test_elias_fano_selects_every_value_after_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(sorted(values), np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_compresses_offsets_close_to_entropy_bound():
    lengths = np.random.default_rng(0).geometric(1 / 1000, 50_000)
    lengths[777] = 5_000_000
    encoded = EliasFano.encode(lengths.cumsum())
    assert (encoded.select(np.arange(50_000)) == lengths.cumsum()).all()
    assert 8 * len(encoded.to_bytes()) / 50_000 < np.log2(lengths.mean()) + 2.5
    with pytest.raises(IndexError):
        encoded.select(np.array([50_000]))
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(lengths)


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rng = Random(17)
    rows = [
        (rng.randrange(10**12), random_text(rng, rng.randrange(40))) for _ in range(400)
    ]
    rows += edge_case_rows()
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with support.settings(spark, many_files_conf):
        write(make_corpus(spark, rows), tmp_path / "a b", tokens_per_file=2000)
    assert len(list(tmp_path.glob("*/*.tokens"))) > 12
    # An orphaned file from a lost executor is not in the manifest, so it must be ignored.
    (tmp_path / "a b" / "00000000-000000-unfinished.tokens").write_bytes(b"\1\0")
    actual_rows = support.collect_sorted_tuples(
        read_token_files(spark, str(tmp_path / "a b"))
    )
    doc_ids, offsets, lengths, token_buffers = zip(
        *sorted(actual_rows, key=lambda row: row[1])
    )
    assert list(doc_ids) == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    expected = Counter((doc_id, *reference_token_ids(text)) for doc_id, text in rows)
    assert (
        Counter(
            (doc_id, *unpack_token_ids(buffer))
            for doc_id, buffer in zip(doc_ids, token_buffers)
        )
        == expected
    )


def test_token_file_supports_random_access_and_is_never_overwritten(spark, tmp_path):
    rows = [(2**63 - 1, "last one"), (-(2**63), "First."), (0, None)]
    write(make_corpus(spark, rows), tmp_path)
    (path,) = tmp_path.glob("*.tokens")
    with pa.memory_map(str(path)) as mapped_file:
        token_file = TokenFile(mapped_file)
        assert token_file.doc_ids(np.arange(len(token_file))).to_pylist() == [
            -(2**63),
            0,
            2**63 - 1,
        ]
        assert token_file.document(2).tolist() == reference_token_ids("last one")
    assert np.fromfile(path, "<u2", 3).tolist() == reference_token_ids("First.")
    with pytest.raises(AnalysisException, match="already exists"):
        write(make_corpus(spark, rows), tmp_path)


def test_empty_corpus_round_trips(spark, tmp_path):
    write(make_corpus(spark, []), tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []

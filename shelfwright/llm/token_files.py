"""Binary files of token ids, with Elias-Fano encoded document boundaries.

A directory contains ``*.tokens`` files and a Parquet table, ``manifest``, that lists them in order.
Each file has the following layout, with all numbers little-endian:

    token ids | boundaries | document ids | footer

The token ids of all documents form one array of 16- or 32-bit integers that can be memory-mapped.
The boundaries are the document offsets in that array, followed by its length. The boundaries and
the sorted document ids are Elias-Fano encoded, taking about two bytes per document, not sixteen.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_size
from shelfwright.llm.corpus import (
    select_id_and_text,
    rebatch_by_bytes,
    map_text_batches,
)
from shelfwright.llm.elias_fano import EliasFano
from shelfwright.llm.encoding import broadcast_encoder
from shelfwright.operators.ordered import with_running_sum
from shelfwright.operators.skew import spread
from shelfwright.operators.tasks import ArrowBatches, map_batches
from shelfwright.sources.storage import Folder

# The writer rolls over to a new file after this many tokens or documents.
TOKENS_PER_FILE = 2**27
DOCUMENTS_PER_FILE = 2**18
# Read batch sizes: boundaries per lookup, and the approximate number of tokens held in memory.
DOCUMENTS_PER_READ = 2**13
TOKENS_PER_READ = 2**20

MAGIC = b"EFTOKEN1"
MANIFEST_SCHEMA = "file string, documents long, tokens long"

_FOOTER_FORMAT = "<qqIIII8s"
# The document ids and token ids of one batch.
_EncodedBatch = tuple[pa.Array, RaggedArray]


class _Footer(NamedTuple):
    tokens: int
    lowest_doc_id: int
    documents_without_id: int
    bytes_per_token: int
    boundary_bytes: int
    doc_id_bytes: int
    magic: bytes = MAGIC


class TokenFile:
    """Random access to the documents of an open token file by their index in the file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = _Footer(
            *struct.unpack(
                _FOOTER_FORMAT, file.read_at(footer_size, file.size() - footer_size)
            )
        )
        if footer.magic != MAGIC:
            raise ValueError("this is not a complete token file")
        index_bytes = footer.boundary_bytes + footer.doc_id_bytes
        index = file.read_at(index_bytes, footer.tokens * footer.bytes_per_token)
        self._file, self._footer = file, footer
        self._boundaries = EliasFano.from_bytes(index[: footer.boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[footer.boundary_bytes :])

    def __len__(self) -> int:
        return self._doc_ids.count

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return each document's token offset. Index ``len(self)`` gives the total token count."""
        return self._boundaries.select(indices).astype(np.int64)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        doc_ids = (
            self._doc_ids.select(indices).view(np.int64) + self._footer.lowest_doc_id
        )
        return pa.array(doc_ids, mask=indices < self._footer.documents_without_id)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range ``[start, end)``."""
        width = self._footer.bytes_per_token
        return np.frombuffer(
            self._file.read_at((end - start) * width, start * width), f"<u{width}"
        )

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of one document."""
        return self.tokens(*self.offsets(np.array([index, index + 1])).tolist())


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: Path | str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new directory in ``doc_id`` order.

    Tasks write through PyArrow, so ``path`` must be accessible to PyArrow on all executors. Each
    task attempt uses unique file names, and only files listed in the committed manifest are valid.
    The write fails if the directory already has a manifest.

    Null or empty texts produce only ``eos_id``, and long texts are never truncated. Null ids sort
    first. Rows with duplicate ids are all written, ordered by a hash of their text. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder_uri = Folder(spark, path).uri()
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        # Copy the ids, since a view would keep the batch's texts in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return doc_ids, get_encoder().encode(batch["text"]).appended(eos_id)

    def write_partition(batches: ArrowBatches) -> ArrowBatches:
        encoded = map(encode_batch, rebatch_by_bytes(batches))
        for file_idx, first_batch in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():08}-{file_idx:06}-{uuid.uuid4().hex}.tokens"
            width = 2 if max(get_encoder().vocabulary_size, eos_id + 1) <= 2**16 else 4
            filesystem, root = _resolve_filesystem(folder_uri)
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{name}") as file:
                counts = _write_file(
                    file, chain([first_batch], encoded), width, tokens_per_file
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

    sort_keys = ("doc_id", "tie_break")
    keyed = select_id_and_text(docs).withColumn("tie_break", xxhash64("text"))
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_text_batches(
        sorted_docs, write_partition, StructType.fromDDL(MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, with 32 bits per token.
    """
    folder_uri = Folder(spark, path).uri()

    def read_partition(batches: ArrowBatches) -> ArrowBatches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, root = _resolve_filesystem(folder_uri)
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_file(
                    TokenFile(file), entry["through"] - entry["tokens"]
                )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    with_offsets = with_running_sum(manifest, [], ["file"], col("tokens"), "through")
    schema = StructType.fromDDL("doc_id long, start long, n_tokens long, ids binary")
    return map_batches(spread(with_offsets, "file"), read_partition, schema)


def _write_file(
    file: pa.NativeFile, batches: Iterator[_EncodedBatch], width: int, token_limit: int
) -> dict[str, int]:
    """Write from ``batches`` until the file is full, then append the index and footer."""
    doc_id_chunks = []
    lengths = []
    num_docs = 0
    num_tokens = 0
    for doc_ids, token_ids in batches:
        file.write(token_ids.values.astype(f"<u{width}"))
        doc_id_chunks.append(doc_ids)
        lengths.append(token_ids.lengths)
        num_docs = num_docs + len(doc_ids)
        num_tokens = num_tokens + len(token_ids.values)
        if num_tokens >= token_limit or num_docs >= DOCUMENTS_PER_FILE:
            break
    doc_ids = pa.concat_arrays(doc_id_chunks)
    min_id = doc_ids[min(doc_ids.null_count, num_docs - 1)].as_py() or 0
    boundaries = EliasFano.encode(
        lengths_to_offsets(np.concatenate(lengths))
    ).to_bytes()
    relative_ids = EliasFano.encode(
        doc_ids.fill_null(min_id).to_numpy() - min_id
    ).to_bytes()
    footer = _Footer(
        num_tokens,
        min_id,
        doc_ids.null_count,
        width,
        len(boundaries),
        len(relative_ids),
    )
    file.write(boundaries + relative_ids + struct.pack(_FOOTER_FORMAT, *footer))
    return {"documents": num_docs, "tokens": num_tokens}


def _read_file(file: TokenFile, base_offset: int) -> ArrowBatches:
    for start in range(0, len(file), DOCUMENTS_PER_READ):
        indices = np.arange(start, min(start + DOCUMENTS_PER_READ, len(file)) + 1)
        offsets = file.offsets(indices)
        for chunk in chunk_by_size(np.diff(offsets), TOKENS_PER_READ):
            bounds = offsets[chunk.start : chunk.stop + 1]
            token_ids = file.tokens(int(bounds[0]), int(bounds[-1])).astype("<u4")
            columns = {
                "doc_id": file.doc_ids(indices[chunk]),
                "start": base_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": RaggedArray(token_ids, bounds - bounds[0]).to_binary(),
            }
            yield pa.record_batch(columns)


def _resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    if hadoop_uri.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", hadoop_uri))

"""Predefined queries over a directory with the tables ``documents``, ``labels`` and ``benchmark``.

Each query takes ``(spark, data_dir)``. A ``<NAME>_SQL`` constant next to a query is its reference
implementation in DuckDB SQL; other SQL constants cover only part of a query.
"""

from __future__ import annotations

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfwright.llm import quality
from shelfwright.llm.corpus import select_id_and_text, text_or_empty
from shelfwright.llm.decontamination import find_contamination
from shelfwright.llm.encoding import tokenizer_path
from shelfwright.llm.exact_dedup import mark_exact_duplicates
from shelfwright.llm.jaccard import find_near_duplicate_groups
from shelfwright.llm.language_model import fit_language_model, score_documents
from shelfwright.llm.packing import pack_with_neighbours
from shelfwright.llm.secrets import SHAPES, find_secrets
from shelfwright.llm.sharding import shuffle_files
from shelfwright.llm.token_counts import with_token_counts
from shelfwright.llm.token_files import read_token_files, write_token_files
from shelfwright.operators.skew import repartition_small_scan
from shelfwright.sources.tables import table_path
from shelfwright.workspace import new_scratch_path

NUM_SHARDS = 16
# Tokenizer, end-of-document token id and sequence length for training sequences.
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
# Tokenizer model used for token counts, and the context length a document should fit in.
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count."""
    sharded = shuffle_files(spark, table_path(data_dir, "documents"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPES
        ),
        sha2(format_spans(filter_by_kind(*SHAPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 to 2), probability of being clean and keep flag."""
    docs = _documents(spark, data_dir)
    ratings = quality.ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    graded = quality.with_grades(
        docs, quality.fit_quality_model(docs, ratings), quality.CLEAN
    )
    return graded.drop("text").withColumn(
        "keep", quality.is_selected(col("tail_probability"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences and return each chunk's position and checksum."""
    tokenizer = tokenizer_path(TRAINING_TOKENIZER)
    chunks = pack_with_neighbours(
        _documents(spark, data_dir), tokenizer, WINDOW, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on a 90% split."""
    docs = _documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(0)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_SPLIT_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

# The ``training`` view lists the documents in the training set.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WHITESPACE_SPLIT_SQL}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY ALL),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking texts whose 3-word shingles have Jaccard similarity >= 0.9."""
    return find_near_duplicate_groups(_documents(spark, data_dir), 3, Fraction(90, 100))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WHITESPACE_SPLIT_SQL} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS s
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY i) QUALIFY i = 0 OR i + 3 <= n),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(_documents(spark, data_dir))


EXACT_COPIES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM keyed WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(TRAINING_TOKENIZER)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer, END_ID
    )
    documents = read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_PUNCTUATION_SPLIT_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_PUNCTUATION_SPLIT_SQL} AS w FROM benchmark),
starts AS (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS i FROM items WHERE len(w) > 0),
windows AS (SELECT item, w[i:i + 9] AS passage FROM starts),
texts AS (SELECT doc_id, {_PUNCTUATION_SPLIT_SQL} AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS i FROM texts),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM words),
stretches AS (
    SELECT doc_id, i, following[:n] AS passage
    FROM ahead, (SELECT DISTINCT len(passage) AS n FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + len(passage))) AS place
    FROM stretches JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4,096-token context limit."""
    counted = with_token_counts(
        _documents(spark, data_dir), tokenizer_path(COUNTING_MODEL)
    )
    return counted.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )

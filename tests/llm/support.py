"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from shelfwright.llm.encoding import tokenizer_path

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "digest",
    "precedence",
    "winner",
    "copies",
    "place",
    "node",
    "first",
    "group",
    "parts",
    "spans",
    "n_hit",
    "token",
    "count",
    "grade",
    "file",
    "turn",
    "hex",
    "start",
    "odd.`name",
)
# Characters on which word splitting, case folding and tokenizers tend to differ.
EDGE_CASE_CHARS = "aAbe zZ.,'s1\t\n\v\f\r\x00\x1c\x85\xa0　éÉéİΣſK▁語😀<|>"


def random_text(rng: Random, num_words: int, vocab_size: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows() -> list[Row]:
    """Return nulls, blanks, a very long text and word, duplicate rows and ids, and extreme ids."""
    sentence = "The quick brown Fox, it's said, jumps over the lazy dog's back."
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, sentence),
        (None, None),
        (4, sentence),
        (4, sentence),
        (4, "Same id, other text: École 語 😀\xa0x"),
        (5, random_text(Random(0), 30_000)),
        (6, "x" * 20_000),
        (-(2**63), "one"),
        (2**63 - 1, "two words <|endoftext|> <|ENDOFTEXT|> <s>"),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a document DataFrame with extra columns named like the operators' internal ones."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    extra_columns = (
        when(col("doc_id") > 2, name).alias(name) for name in CLASHING_NAMES
    )
    return docs.select("*", *extra_columns)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


@cache
def training_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))


def reference_token_ids(text: str | None) -> list[int]:
    """Encode the whole text with the ``tokenizers`` library and append the EOS id, 1."""
    return [*training_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

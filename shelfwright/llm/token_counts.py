"""Token counting for SentencePiece BPE models using vectorized merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each step merges the
lowest-ranked pair of every sequence at once and drops sequences with no mergeable pair. The
remaining symbols are the tokens.
"""

from __future__ import annotations

import heapq
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfwright.llm.arrays import RaggedArray, lengths_to_offsets
from shelfwright.llm.corpus import cache_per_worker, make_text_udf, text_or_empty
from shelfwright.llm.words import utf8_bytes

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Larger batches deduplicate better, as a smaller fraction of their pre-tokens is distinct.
BATCH_BYTES = 4 * 1024 * 1024
# Vectorized merging is quadratic in sequence length, so longer sequences use a heap instead.
MAX_VECTORIZED_LENGTH = 128

_NO_RANK = 2**31 - 1


class MergeRules:
    """Lookup table from symbol pairs to BPE merge rules. Pairs with no rule map to -1."""

    def __init__(self, pieces: dict[str, int], ranks: np.ndarray) -> None:
        rules = [
            (pieces[piece[:split]] << 32 | pieces[piece[split:]], symbol)
            for piece, symbol in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
        pairs, self.results = np.array(rules, np.int64).reshape(-1, 2).T
        self.ranks = np.append(ranks[self.results], _NO_RANK)
        self._pairs = pd.Index(pairs)
        self._rule_of_pair = {pair: rule_id for rule_id, (pair, _) in enumerate(rules)}

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def find_one(self, left: int, right: int) -> int:
        return self._rule_of_pair.get(left << 32 | right, -1)


class BpeTokenCounter:
    """Counts the tokens produced by a BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        symbols = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(symbol).replace(SPACE_MARKER, " "): symbol
            for symbol in symbols
            if not any(is_reserved(symbol) for is_reserved in reserved_checks)
        }
        scores = np.array([processor.get_score(symbol) for symbol in symbols])
        self._rules = MergeRules(pieces, np.unique(-scores, return_inverse=True)[1])
        self._symbol_of = np.full(sys.maxunicode + 1, -1)
        for piece, symbol in pieces.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = symbol
        char_bigrams = {
            ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])
        }
        self._joints = pd.Index(sorted(char_bigrams))
        self._check_against_library([*pieces, "".join(pieces), chr(sys.maxunicode) * 2])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        data = utf8_bytes(
            pa.array(
                [text.replace(SPACE_MARKER, " ") for text in normalised], pa.string()
            )
        )
        # A pre-token is a run of spaces plus everything up to the next space.
        is_space = data.values == ord(" ")
        is_start = np.ones(len(is_space) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[data.bounds] = True
        starts = np.flatnonzero(is_start)
        encoded = pc.dictionary_encode(
            RaggedArray(data.values, starts).to_binary().view(pa.string())
        )
        per_text = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, data.bounds)
        )
        return per_text.sums(
            self._count_pre_tokens(encoded.dictionary)[per_text.values]
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        joined = utf8_bytes(pre_tokens).values.tobytes().decode()
        characters = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        bounds = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        # Split between characters that are never adjacent in a piece, since no merge can span them.
        is_start = np.ones(len(characters) + 1, bool)
        is_start[1:-1] = (
            self._joints.get_indexer(characters[:-1] << 32 | characters[1:]) < 0
        )
        is_start[bounds] = True
        sequences = RaggedArray(self._symbol_of[characters], np.flatnonzero(is_start))
        counts = count_symbols_after_merges(sequences, self._rules)
        # An out-of-vocabulary character is its own sequence and falls back to one token per byte.
        unknown = np.flatnonzero(sequences.values[sequences.bounds[:-1]] < 0)
        code_points = characters[sequences.bounds[unknown]]
        counts[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        return RaggedArray(counts, np.searchsorted(sequences.bounds, bounds)).sums(
            counts
        )

    def _check_against_library(self, samples: list[str]) -> None:
        expected = list(map(len, self._library.encode(samples, num_threads=1)))
        if self.count(pa.array(samples)).tolist() != expected:
            raise ValueError(
                "this is not a BPE model with byte fallback that splits at spaces"
            )


def with_token_counts(docs: DataFrame, model_file: Path | str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of ``text``, excluding BOS and EOS tokens.

    Null or empty texts have zero tokens. Long texts are never truncated, even without spaces. Rows
    are counted independently, so duplicates, null ids and empty input need no special handling. An
    existing ``n_tokens`` column is replaced, and all other columns pass through.
    """
    model = Path(model_file).read_bytes()
    get_counter = cache_per_worker(docs.sparkSession, lambda: BpeTokenCounter(model))
    count_udf = make_text_udf(
        lambda texts: pa.array(get_counter().count(texts)), "long", BATCH_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


def count_symbols_after_merges(sequences: RaggedArray, rules: MergeRules) -> np.ndarray:
    """Return each sequence's length after all merges. On rank ties, the leftmost pair merges first."""
    counts = sequences.lengths
    is_long = counts > MAX_VECTORIZED_LENGTH
    short_idx = np.flatnonzero(~is_long & (counts > 1))
    counts[short_idx] = _merge_vectorized(sequences.take(short_idx), rules)
    for idx in np.flatnonzero(is_long):
        counts[idx] = _merge_from_heap(sequences.row(idx).tolist(), rules)
    return counts


def _merge_vectorized(sequences: RaggedArray, rules: MergeRules) -> np.ndarray:
    (symbols, bounds), lengths = sequences, sequences.lengths
    # rule_ids[i] is the rule that merges symbol i with the next symbol in its sequence.
    rule_ids = rules.find(symbols, np.roll(symbols, -1))
    rule_ids[bounds[1:] - 1] = -1
    active = np.arange(len(lengths))
    while len(active):
        best = np.minimum.reduceat(
            rules.ranks[rule_ids] << 32 | np.arange(len(rule_ids)), bounds[:-1]
        )
        can_merge = best >> 32 != _NO_RANK
        pos = best[can_merge] & 0xFFFFFFFF
        symbols[pos], rule_ids[pos] = rules.results[rule_ids[pos]], -1
        with_left = pos[pos > bounds[:-1][can_merge]]
        with_right = pos[pos + 2 < bounds[1:][can_merge]]
        rule_ids[with_left - 1] = rules.find(symbols[with_left - 1], symbols[with_left])
        rule_ids[with_right] = rules.find(symbols[with_right], symbols[with_right + 2])
        keep_mask = np.repeat(can_merge, lengths[active])
        keep_mask[pos + 1] = False
        symbols = symbols[keep_mask]
        rule_ids = rule_ids[keep_mask]
        active = active[can_merge]
        lengths[active] -= 1
        bounds = lengths_to_offsets(lengths[active])
    return lengths


def _merge_from_heap(symbols: list[int], rules: MergeRules) -> int:
    """Merge one sequence as a linked list, using -1 for the end sentinels and removed symbols."""
    length, symbols = len(symbols), [-1, *symbols, -1]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap: list[tuple[int, int, int]] = []

    def find_rule(pos: int) -> int:
        return rules.find_one(symbols[pos], symbols[next_pos[pos]])

    def push_candidate(pos: int) -> None:
        if (rule_id := find_rule(pos)) >= 0:
            heapq.heappush(heap, (rules.ranks.item(rule_id), pos, rule_id))

    for pos in range(1, length):
        push_candidate(pos)
    while heap:
        _, pos, rule_id = heapq.heappop(heap)
        if find_rule(pos) == rule_id:
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = rules.results.item(rule_id), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            length -= 1
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return length

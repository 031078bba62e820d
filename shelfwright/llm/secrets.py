"""Secret detection with known patterns and randomness tests, using native Spark expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    create_map,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfwright.functions.columns import any_of, let
from shelfwright.llm.corpus import select_id_and_text
from shelfwright.llm.randomness import (
    benjamini_hochberg_cutoffs,
    infer_encoding,
    randomness_p_value,
)
from shelfwright.workspace import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    pattern: str
    group: int = 0
    min_length: int = 1


# Known secret patterns: credential assignments, access key ids and long hex strings.
SHAPES = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}
# Tokens that are long enough to be tested for randomness.
TOKEN = SecretPattern("[A-Za-z0-9+/_-]{16,}")
# Ordinary words contain neither a digit nor a lowercase letter followed by an uppercase one.
UNLIKE_A_WORD = "[0-9]|[a-z][A-Z]"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    in ``SHAPES`` order. Every match of a known pattern is a span; the part to redact begins at
    ``value_start``. In addition, every ``TOKEN`` match goes through the randomness tests for its
    encoding. Significantly non-random tokens are discarded. The rest become spans of kind
    ``random_<encoding>``, unless a known pattern already captured them as its value.

    The tests have less power on short tokens than on long ones, so each power-of-two length band
    gets its own cutoff, computed from all distinct tokens in the corpus. Within a band, the
    expected fraction of discarded tokens that are truly random is at most ``false_discovery_rate``.
    Word-like tokens have separate cutoffs, so that a corpus with many long words does not cause
    more of the other keys to be missed.

    Null or empty text has no spans, and long text is not truncated. Each input row yields one
    output row, including duplicates and rows with a null ``doc_id``. An empty table yields no rows.
    Other columns are ignored.
    """
    scanned = materialize(_scan(select_id_and_text(docs)))
    tokens = (
        scanned.select(inline("tokens"))
        .select("band", "identity", "p_value")
        .distinct()
    )
    # Small enough to collect: there are only two bands per power of two of token length.
    cutoff_rows = benjamini_hochberg_cutoffs(tokens, false_discovery_rate).collect()
    cutoffs = create_map(
        *(lit(value) for row in [(0, 0.0), *cutoff_rows] for value in row)
    )

    def looks_random(token: Column) -> Column:
        return token["p_value"] > zeroifnull(try_element_at(cutoffs, token["band"]))

    def to_span(token: Column) -> Column:
        return _ranked_span(
            token, len(SHAPES), concat(lit("random_"), token["encoding"])
        )

    random_spans = transform(F.filter("tokens", looks_random), to_span)
    deduplicated = let(sort_array(concat("shaped", random_spans)), _deduplicate_spans)
    spans = sort_array(
        _fields(deduplicated, "start", "rank", "kind", "end", "value_start")
    )
    spans = _fields(spans, "kind", "start", "end", "value_start")
    return scanned.select("doc_id", spans.alias("spans"))


def _scan(docs: DataFrame) -> DataFrame:
    """Return each row's known-pattern spans and its tokens scored for randomness."""

    def extract_matches(secret_pattern: SecretPattern) -> Column:
        return regexp_extract_all("text", lit(secret_pattern.pattern), 0)

    def build_spans(rank: int, kind: str) -> Column:
        secrets = _locate_matches(col(kind), SHAPES[kind])
        return transform(secrets, lambda secret: _ranked_span(secret, rank, lit(kind)))

    def empty_unless(condition: Column, values: Column) -> Column:
        return when(condition, values).otherwise(array())

    matched = docs.withColumns(
        {kind: extract_matches(pattern) for kind, pattern in SHAPES.items()}
    )
    matched = matched.withColumn("runs", extract_matches(TOKEN))
    pattern_spans = (
        empty_unless(size(kind) > 0, build_spans(rank, kind))
        for rank, kind in enumerate(SHAPES)
    )
    tokens = _locate_matches(col("runs"), TOKEN)
    return matched.select(
        "doc_id",
        concat(*pattern_spans).alias("shaped"),
        empty_unless(size("runs") > 0, transform(tokens, _score_randomness)).alias(
            "tokens"
        ),
    )


def _locate_matches(matches: Column, secret_pattern: SecretPattern) -> Column:
    """Return the ``value`` and offsets in ``text`` of each match whose value is long enough.

    Spark does not return match positions, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def locate(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
            if secret_pattern.group
            else match
        )
        return struct(
            value.alias("value"),
            (end - length(match)).alias("start"),
            (end - length(value)).alias("value_start"),
            end.alias("end"),
        )

    gaps = F.slice(split("text", secret_pattern.pattern), 1, size(matches))
    segment_lengths = zip_with(
        gaps, matches, lambda gap, match: length(gap) + length(match)
    )
    secrets = zip_with(matches, let(segment_lengths, _prefix_sums), locate)
    return F.filter(
        secrets, lambda secret: length(secret["value"]) >= secret_pattern.min_length
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling; appending each sum would copy the array each time."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(sequence(lit(0), floor(log2(size(numbers)))), numbers, scan_step)


def _score_randomness(token: Column) -> Column:
    value = token["value"]
    band_sign = when(value.rlike(UNLIKE_A_WORD), 1).otherwise(-1)

    def build_result(normalized: Column, encoding: Column) -> Column:
        return struct(
            *(token[name].alias(name) for name in ("start", "value_start", "end")),
            encoding.alias("encoding"),
            (band_sign * length(F.bin(length(value)))).alias("band"),
            xxhash64(value).alias("identity"),
            randomness_p_value(normalized, encoding).alias("p_value"),
        )

    def score_token(normalized: Column) -> Column:
        return let(
            infer_encoding(normalized),
            lambda encoding: build_result(normalized, encoding),
        )

    return let(_normalize_token(value), score_token)


def _normalize_token(token: Column) -> Column:
    """Reduce a word-like token to its letters in a single case; leave other tokens unchanged."""
    letters = regexp_replace(token, "[^A-Za-z]", "")
    is_word_like = ~token.rlike(UNLIKE_A_WORD) & (2 * length(letters) > length(token))
    single_case = when(token.rlike("[a-z]"), lower(letters)).otherwise(letters)
    return when(is_word_like, single_case).otherwise(token)


def _ranked_span(place: Column, rank: int, kind: Column) -> Column:
    """Build a span from the offsets in ``place`` that sorts by ``value_start``, then ``rank``."""
    value_start, *bounds = (
        place[name].alias(name) for name in ("value_start", "start", "end")
    )
    return struct(value_start, lit(rank).alias("rank"), *bounds, kind.alias("kind"))


def _fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda item: struct(*(item[name].alias(name) for name in names))
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop random-token spans that duplicate the value of a known-pattern span.

    ``spans`` must be sorted so that such pattern spans directly precede the duplicate.
    """

    def should_keep(span: Column, i: Column) -> Column:
        def has_same_value(other: Column) -> Column:
            return (other["value_start"] == span["value_start"]) & (
                other["end"] == span["end"]
            )

        preceding = (get(spans, i - lag) for lag in range(1, len(SHAPES) + 1))
        return (span["rank"] < len(SHAPES)) | ~any_of(
            map(has_same_value, preceding)
        ).eqNullSafe(True)

    return F.filter(spans, should_keep)

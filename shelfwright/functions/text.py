"""String helpers for trimming, defaults, tokenization and templating."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ampersand must come first to avoid double-escaping the other replacements.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_null_or_empty(text: Column) -> Column:
    """True if the string is null or empty. Never null."""
    return text.isNull() | (text == "")


def is_padded(text: Column) -> Column:
    """True if the string starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in HTML_ESCAPES:
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str, substitutions: Mapping[str, Column]) -> Column:
    """Fill each ``{name}`` placeholder in ``template``. Braces in the values are kept literally."""
    parts = [lit("")]
    for literal_text, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if placeholder is None:
            continue
        if placeholder not in substitutions:
            raise ValueError(
                f"the template has a slot {placeholder!r}; known slots: {sorted(substitutions)}"
            )
        parts.append(substitutions[placeholder])
    return concat(*parts)


def words(text: Column) -> Column:
    """Tokenize text on Unicode whitespace, preserving order."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def ascii_words(text: Column) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased."""
    # Lowercase after the replacement, because some non-ASCII letters lowercase to ASCII ones.
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return array_distinct(array_remove(split(normalized, " "), ""))


def extract_keywords(*cols: Column | str) -> Column:
    """Extract distinct lowercase words of two or more letters in any script, ignoring nulls."""
    joined = lower(concat_ws(" ", *cols))
    return array_distinct(regexp_extract_all(joined, lit(r"\p{L}[\p{L}\p{M}]+"), 0))


def tag_list(tags: Column) -> Column:
    """Split comma-separated tags into distinct, non-empty values, trimmed and lowercased."""
    lowered = lower(coalesce(tags, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit("[^, ](?:[^,]*[^, ])?"), 0))

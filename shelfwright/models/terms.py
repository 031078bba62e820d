"""Term feature extraction for the product models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, concat_ws, lit, lower, trim

from shelfwright.functions.text import extract_keywords


def terms(text_cols: Sequence[str], categorical_cols: Sequence[str] = ()) -> Column:
    """Return the distinct keywords in ``text_cols`` plus a ``column=value`` term per categorical column."""
    categorical_terms = (
        concat_ws("=", lit(column), lower(trim(column))) for column in categorical_cols
    )
    return concat(
        extract_keywords(*text_cols), array(*categorical_terms).cast("array<string>")
    ).alias("terms")

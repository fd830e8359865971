"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_BREAK = "[ \\t-\\r]+"


def words_of(text: str | Column) -> Column:
    """Runs without white space, in order; a null or blank text has none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, _BREAK)).otherwise(F.array().cast("array<string>"))


def has_words(text: str | Column) -> Column:
    """Whether `words_of` finds any; it stops at the first, so it is far cheaper than to count them."""
    return F.coalesce(text, F.lit("")).rlike("[^ \\t-\\r]")

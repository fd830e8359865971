"""Null-safe column expressions.

Every helper returns a ``Column`` built from built-in Spark functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a pandas-style CSV reader treats as missing, in its documented order.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?$"


def col_of(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def flag(condition: Column) -> Column:
    """Two-valued flag: a comparison on a missing value counts as false, never null."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient that is null for a null or zero denominator instead of infinity or NaN."""
    return F.when(denominator != 0, F.try_divide(numerator, denominator))


def parse_iso_date(text: Column) -> Column:
    """Midnight ``timestamp_ntz`` of an ISO ``yyyy-MM-dd`` text; null when not a valid date."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("timestamp_ntz"))


def parse_iso_datetime(text: Column) -> Column:
    """``timestamp_ntz`` of ISO ``yyyy-MM-ddTHH:mm:ss`` (or a bare date, meaning midnight)."""
    return F.when(text.rlike(_ISO_DATETIME), text.try_cast("timestamp_ntz"))


def strict(parsed: Column, text: Column, name: str) -> Column:
    """Fail the job when non-null text did not parse; otherwise pass the parsed value through."""
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable value in {name}: "), text)),
    ).otherwise(parsed)


def month_key(ts: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a date or timestamp; null stays null.

    Built from the calendar fields, so it never depends on the session time zone.
    """
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, so minus twelve hours is minus one."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def null_if_token(text: Column, tokens: list[str] | None = None) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    return F.when(~text.isin(tokens if tokens is not None else NULL_TOKENS), text)

"""Column-level building blocks shared by the operators."""

from hearth.functions.columns import (
    NULL_TOKENS,
    col_of,
    flag,
    floor_days_between,
    month_key,
    month_label,
    null_if_token,
    parse_iso_date,
    parse_iso_datetime,
    safe_divide,
    strict,
)

__all__ = [
    "NULL_TOKENS",
    "col_of",
    "flag",
    "floor_days_between",
    "month_key",
    "month_label",
    "null_if_token",
    "parse_iso_date",
    "parse_iso_datetime",
    "safe_divide",
    "strict",
]

"""Derived price, calendar and timeline measures. All are narrow, null-safe expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import col_of, floor_days_between, month_label, parse_iso_date, parse_iso_datetime, safe_divide


def as_timestamp(df: DataFrame, name: str) -> Column:
    """The column as a timestamp, parsing ISO date text when the column is still a string."""
    c = col_of(name)
    return parse_iso_date(c) if dict(df.dtypes)[name] == "string" else c


def calendar_columns(df: DataFrame, date_col: str) -> dict[str, Column]:
    d = as_timestamp(df, date_col)
    return {"Year": F.year(d), "Month": F.month(d), "YrMo": month_label(d)}


def calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """``Year``, ``Month`` (1-12) and ``YrMo`` (``yyyy-MM``) of ``date_col``."""
    return df.withColumns(calendar_columns(df, date_col))


def month_label_fallback(df: DataFrame, primary: str = "CloseDate",
                         fallback: str = "ListingContractDate") -> DataFrame:
    """``YrMo`` from ``primary`` when that row's value is a valid date, else from ``fallback``.

    A row with neither gets null. When ``primary`` is absent the fallback labels every row.
    """
    if primary in df.columns:
        d = F.coalesce(as_timestamp(df, primary), as_timestamp(df, fallback))
    else:
        d = as_timestamp(df, fallback)
    return df.withColumn("YrMo", month_label(d))


def price_ratio_columns() -> dict[str, Column]:
    ratio = safe_divide(F.col("ClosePrice"), F.col("OriginalListPrice"))
    return {"PriceRatio": ratio, "CloseToOriginalListRatio": ratio}


def price_ratios(df: DataFrame) -> DataFrame:
    """``PriceRatio`` and ``CloseToOriginalListRatio``, both close over original list price."""
    return df.withColumns(price_ratio_columns())


def price_per_sqft(df: DataFrame) -> DataFrame:
    """``PricePerSqFt`` = close price over living area; a zero area gives null."""
    return df.withColumn("PricePerSqFt", safe_divide(F.col("ClosePrice"), F.col("LivingArea")))


def list_price_per_sqft(df: DataFrame) -> DataFrame:
    """``ListPricePerSqFt`` = list price over living area; a zero area gives null."""
    return df.withColumn("ListPricePerSqFt", safe_divide(F.col("ListPrice"), F.col("LivingArea")))


def ppsf(df: DataFrame) -> DataFrame:
    """``PPSF`` on close price when the table has that column, otherwise on list price.

    The choice is per table, not per row, so rows without a sale get null.
    """
    price = "ClosePrice" if "ClosePrice" in df.columns else "ListPrice"
    return df.withColumn("PPSF", safe_divide(F.col(price), F.col("LivingArea")))


def stage_interval_columns(df: DataFrame) -> dict[str, Column]:
    listed = as_timestamp(df, "ListingContractDate")
    contract = as_timestamp(df, "PurchaseContractDate")
    closed = as_timestamp(df, "CloseDate")
    return {"ListingToContractDays": contract - listed, "ContractToCloseDays": closed - contract}


def stage_intervals(df: DataFrame) -> DataFrame:
    """Listing-to-contract and contract-to-close durations as day-to-second intervals."""
    return df.withColumns(stage_interval_columns(df))


def stage_days(df: DataFrame) -> DataFrame:
    """The same two durations in whole days, floored, for the date columns that exist."""
    def moment(name: str) -> Column:
        c = col_of(name)
        return parse_iso_datetime(c) if dict(df.dtypes)[name] == "string" else c

    out = {}
    if {"PurchaseContractDate", "ListingContractDate"} <= set(df.columns):
        out["ListingToContractDays"] = floor_days_between(
            moment("ListingContractDate"), moment("PurchaseContractDate"))
    if {"CloseDate", "PurchaseContractDate"} <= set(df.columns):
        out["ContractToCloseDays"] = floor_days_between(
            moment("PurchaseContractDate"), moment("CloseDate"))
    return df.withColumns(out) if out else df

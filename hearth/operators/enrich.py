"""Mortgage-rate enrichment: weekly readings averaged per month, joined by calendar month."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import col_of, month_label, parse_iso_date

RATE = "rate_30yr_fixed"
MONTH = "year_month"


def load_rate_series(raw: DataFrame) -> DataFrame:
    """Rename the series' two columns by position to ``date`` and ``rate_30yr_fixed``."""
    first, second = raw.columns[:2]
    return raw.select(col_of(first).cast("date").alias("date"),
                      col_of(second).cast("double").alias(RATE))


def read_rate_csv(spark, path: str) -> DataFrame:
    """The rate series from a two-column CSV file with a header (date, then rate)."""
    raw = spark.read.option("header", "true").csv(path)
    first, second = raw.columns[:2]
    return raw.select(F.to_date(col_of(first)).alias("date"),
                      col_of(second).try_cast("double").alias(RATE))


def monthly_rate_avg(rates: DataFrame) -> DataFrame:
    """``year_month, rate_30yr_fixed``: unweighted mean of the non-null readings per month.

    Only months with at least one reading row appear; a month whose readings are all null
    gets a null rate.
    """
    return (rates.groupBy(month_label(F.col("date")).alias(MONTH))
            .agg(F.avg(RATE).alias(RATE)))


def month_of(df: DataFrame, date_col: str):
    """``yyyy-MM`` of a date column, parsing ISO text first when needed."""
    c = col_of(date_col)
    if dict(df.dtypes)[date_col] == "string":
        c = parse_iso_date(c)
    return month_label(c)


def enrich_month_rate(df: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Left join each row to its calendar month's average rate; keeps ``year_month``.

    Months are unique in the rate table, so the row count of ``df`` never changes.
    """
    monthly = monthly_rate_avg(rates)
    keyed = df.withColumn(MONTH, month_of(df, date_col))
    return keyed.join(monthly, MONTH, "left").select(*[col_of(c) for c in keyed.columns], RATE)


def enrich_month_rate_optional(df: DataFrame, rates: DataFrame | None,
                               date_col: str = "ListingContractDate") -> DataFrame:
    """The same join on the listing month, with no month key kept.

    When the series is unavailable (``rates is None``) the rows come back unchanged, without
    a rate column, and a warning says so.
    """
    if rates is None:
        warnings.warn("mortgage rate series unavailable; continuing without rate_30yr_fixed",
                      RuntimeWarning, stacklevel=2)
        return df
    return enrich_month_rate(df, rates, date_col).drop(MONTH)


def join_coverage(df: DataFrame, group: str | None = None) -> DataFrame:
    """``[group,] rows, missing_rate``: rows left without a rate after the join."""
    keys = [group] if group else []
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col(RATE).isNull()).alias("missing_rate"))

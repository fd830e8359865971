"""Segment summaries: exact medians, means and counts per market segment.

``segment_summary`` drops rows with a null in any key (as a grouping that ignores missing
keys does) and skips null measures. Counts and means come from one hash aggregate with a
map-side partial step. Exact medians come from
``hearth.operators.quantiles.exact_medians``, so no segment's values are ever gathered in one
task, however large a share of the rows it holds, and are joined per group on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import col_of
from hearth.operators.quantiles import exact_medians

# Relative rank error of the approximate medians: 1 / accuracy of percentile_approx.
APPROX_ACCURACY = 10_000

# Marker measure: the exact median of the column named like the output.
MEDIAN = "median"

Measure = tuple[str, Column | str]


def segment_summary(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
                    keep_null_keys: bool = False) -> DataFrame:
    """One row per distinct key combination: the keys, then each ``(name, measure)`` in order.

    A measure is an aggregate ``Column`` or ``MEDIAN`` (the exact median of column ``name``).
    """
    if not keys:
        raise ValueError("a segment summary needs at least one key")
    grouped = df
    if not keep_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & col_of(k).isNotNull()
        grouped = df.where(cond)
    key_cols = [col_of(k) for k in keys]
    plain = [(n, m) for n, m in measures if not isinstance(m, str)]
    median_names = [n for n, m in measures if isinstance(m, str)]
    if plain:
        out = grouped.groupBy(*key_cols).agg(*[m.alias(f"__p_{n}") for n, m in plain])
    else:
        out = grouped.select(*key_cols).distinct()
    if median_names:
        med = exact_medians(grouped, keys, median_names).withColumnsRenamed(
            {**{n: f"__m_{n}" for n in median_names}, **{k: f"__k_{k}" for k in keys}})
        cond = [col_of(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
        out = out.join(med, cond, "left")
    return out.select(*key_cols, *[
        F.col(f"__m_{n}" if isinstance(m, str) else f"__p_{n}").alias(n) for n, m in measures])


def median_of(name: str, approx: bool = False) -> Measure:
    """Median measure of ``name``: exact and skew-safe, or ``percentile_approx`` when ``approx``."""
    if approx:
        return name, F.percentile_approx(col_of(name), 0.5, APPROX_ACCURACY).cast("double")
    return name, MEDIAN


def sold_measures(approx: bool = False) -> list[Measure]:
    """Median close price, median price per square foot, mean days on market, sales count."""
    return [median_of("ClosePrice", approx), median_of("PricePerSqFt", approx),
            ("DaysOnMarket", F.avg("DaysOnMarket")), ("ListingKey", F.count("ListingKey"))]


def sold_by_subtype(df: DataFrame, approx: bool = False) -> DataFrame:
    return segment_summary(df, ["PropertySubType"], sold_measures(approx))


def sold_by_area(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["CountyOrParish", "MLSAreaMajor"], sold_measures())


def sold_by_office_pair(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["ListOfficeName", "BuyerOfficeName"], sold_measures())


def sold_by_city(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["City"], sold_measures())


def listings_by_subtype(df: DataFrame) -> DataFrame:
    """Median list price and price per square foot, mean days, ``Active_Listings`` count."""
    return segment_summary(df, ["PropertySubType"], [
        median_of("ListPrice"), median_of("ListPricePerSqFt"),
        ("DaysOnMarket", F.avg("DaysOnMarket")), ("Active_Listings", F.count("ListingKey"))])


def listings_by_county(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["CountyOrParish"], [
        median_of("ListPrice"), ("DaysOnMarket", F.avg("DaysOnMarket")),
        ("Active_Listings", F.count("ListingKey"))])


def market_measures() -> list[Measure]:
    return [median_of("ListPrice"), median_of("PPSF"), ("DaysOnMarket", F.avg("DaysOnMarket"))]


def market_by_subtype(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["PropertySubType"], market_measures())


def market_by_county(df: DataFrame) -> DataFrame:
    return segment_summary(df, ["CountyOrParish"], market_measures())


def first_segments(summary: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` groups in ascending key order (a top-k, not a full sort)."""
    return summary.orderBy(*[col_of(k).asc() for k in keys]).limit(n)

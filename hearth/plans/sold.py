"""Closed-sales cleaning jobs and the reports built on them.

``prepare_sold`` is the shared front half: residential rows, sparse columns dropped, the
close month's mortgage rate attached, dates parsed strictly, the last delivered row per
listing kept, required fields enforced and gaps filled. ``flag_sold`` validates and derives
the market measures; ``sold_flagged`` adds IQR outlier flags and keeps every row, while
``sold_trimmed`` removes close-price outliers once instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean, dedup, enrich, features, outliers, quality, segments
from hearth.sources.sinks import publish
from hearth.sources.storage import materialize
from hearth.sources.tables import LOAD_ORDER, read_feed, read_rates, read_report_feed

PRICE = "ClosePrice"
DATE = "CloseDate"


def prepare_sold(sold: DataFrame, rates: DataFrame,
                 order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Residential sold rows, pruned, rate-enriched, parsed, deduplicated and gap-filled.

    The last row per listing in ``order`` wins; columns that only serve that order are dropped.
    """
    df = clean.filter_property_type(sold)
    sparse = clean.audit_columns(df)
    df = enrich.enrich_month_rate(df, enrich.load_rate_series(rates), DATE)
    df = clean.parse_dates_strict(df)
    df = dedup.dedup_keep_last(df, order=order).drop(*set(order) - set(LOAD_ORDER))
    df = clean.drop_missing_required(df, clean.REQUIRED["sold"])
    df = clean.fill_feature_defaults(df)
    # Written once: the medians, fences and rows below all read this table.
    df = materialize(df.drop(*sparse), "prepared", "zstd")
    df = clean.fill_median(df)
    return df


def flag_sold(prepared: DataFrame, listing_vs: str = "close") -> DataFrame:
    """Validate prepared sales, apply the quality rules and derive the market measures.

    ``listing_vs`` picks the listing-date rule: ``close`` (listing after close) or
    ``contract`` (listing after purchase contract).
    """
    df = clean.drop_missing_required(prepared, ["LivingArea"])
    df = clean.filter_valid_numeric(df, [PRICE, "LivingArea"])
    df = quality.sold_quality_flags(df, listing_vs)
    df = quality.filter_by_flags(df, quality.SOLD_RULES)
    ratio = features.price_ratio_columns()
    cal = features.calendar_columns(df, DATE)
    stages = features.stage_interval_columns(df)
    return df.withColumns({
        "PriceRatio": ratio["PriceRatio"],
        "PricePerSqFt": F.when(F.col("LivingArea") != 0,
                               F.try_divide(F.col(PRICE), F.col("LivingArea"))),
        **cal,
        "CloseToOriginalListRatio": ratio["CloseToOriginalListRatio"],
        **stages,
    })


def sold_flagged_rows(sold: DataFrame, rates: DataFrame,
                      order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Every validated sale with its three IQR outlier flags."""
    return outliers.iqr_flags(flag_sold(prepare_sold(sold, rates, order), "close"))


def sold_trimmed_rows(sold: DataFrame, rates: DataFrame) -> DataFrame:
    """Validated sales (listing-after-contract rule) without close-price outliers."""
    return outliers.iqr_trim(flag_sold(prepare_sold(sold, rates), "contract"), PRICE)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, root, "sold"), read_rates(spark, root)


def sold_prepared(spark: SparkSession, root: str) -> DataFrame:
    sold, rates = _inputs(spark, root)
    return prepare_sold(sold, rates)


def sold_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned residential sales with quality, derived and outlier columns; all rows kept.

    The rows are also written as a CSV table.
    """
    return publish(sold_flagged_rows(*_inputs(spark, root)), "sold-flagged")


def sold_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned residential sales with close-price outliers removed once.

    The rows are also written as a CSV table.
    """
    return publish(sold_trimmed_rows(*_inputs(spark, root)), "sold-trimmed")


def report_sales(spark: SparkSession, root: str, listing_vs: str = "close") -> DataFrame:
    """Validated sales with only the columns that reports need."""
    narrow = read_report_feed(spark, root, "sold")
    return flag_sold(prepare_sold(narrow, read_rates(spark, root)), listing_vs)


def _summary(spark: SparkSession, root: str, summarise) -> DataFrame:
    return summarise(report_sales(spark, root))


def sold_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.sold_by_subtype)


def approx_sold_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    """As ``sold_by_subtype`` with approximate (rank error at most 1e-4 x n) medians."""
    return _summary(spark, root, lambda df: segments.sold_by_subtype(df, approx=True))


def sold_by_area(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.sold_by_area)


def sold_by_office_pair(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.sold_by_office_pair)


def sold_by_city(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.sold_by_city)


def first_segments(spark: SparkSession, root: str) -> DataFrame:
    """The first five groups of each sold segment summary, in ascending key order."""
    return _summary(spark, root, _first_segments)


def _first_segments(rows: DataFrame) -> DataFrame:
    measures = ["ClosePrice", "PricePerSqFt", "DaysOnMarket", "ListingKey"]
    parts = []
    for name, keys, summary in (
            ("subtype", ["PropertySubType"], segments.sold_by_subtype(rows)),
            ("area", ["CountyOrParish", "MLSAreaMajor"], segments.sold_by_area(rows)),
            ("office_pair", ["ListOfficeName", "BuyerOfficeName"],
             segments.sold_by_office_pair(rows))):
        top = segments.first_segments(summary, keys)
        key2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(top.select(F.lit(name).alias("summary"), F.col(keys[0]).alias("key1"),
                                key2.alias("key2"), *measures))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

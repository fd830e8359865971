"""Listing cleaning jobs and the reports built on them.

``prepare_listing`` mirrors the sold front half, keyed on the listing month and dropping the
``_1`` copies of repeated headers. ``listing_flagged`` applies the quality and range rules
without a positive-price rule and flags IQR outliers; ``listing_clean`` adds the
positive-price rule and no outlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean, dedup, enrich, features, outliers, quality, segments
from hearth.sources.sinks import publish
from hearth.sources.storage import materialize
from hearth.sources.tables import read_feed, read_rates, read_report_feed

PRICE = "ListPrice"
DATE = "ListingContractDate"


def prepare_listing(listing: DataFrame, rates: DataFrame) -> DataFrame:
    """Residential listing rows, pruned, rate-enriched, parsed, deduplicated and gap-filled."""
    df = clean.filter_property_type(listing)
    sparse = clean.audit_columns(df)
    df = enrich.enrich_month_rate(df, enrich.load_rate_series(rates), DATE)
    df = clean.parse_dates_strict(df)
    df = dedup.dedup_keep_last(df)
    df = clean.drop_repeated_columns(df)
    df = clean.drop_missing_required(df, clean.REQUIRED["listing"])
    df = clean.fill_feature_defaults(df)
    # Written once: the medians, fences and rows below all read this table.
    df = materialize(df.drop(*sparse), "prepared", "zstd")
    df = clean.fill_median(df)
    return df


def validate_listing(prepared: DataFrame, positive_price: bool) -> DataFrame:
    """Quality rules, range rules and derived measures over prepared listings."""
    df = clean.drop_missing_required(prepared, ["LivingArea"])
    if positive_price:
        df = clean.filter_valid_numeric(df, [PRICE, "LivingArea"])
    df = quality.listing_quality_flags(df)
    df = quality.filter_by_flags(df, quality.LISTING_RULES)
    df = clean.filter_ranges_null_tolerant(df)
    return df.withColumns({
        **features.calendar_columns(df, DATE),
        "ListPricePerSqFt": F.when(F.col("LivingArea") != 0,
                                   F.try_divide(F.col(PRICE), F.col("LivingArea"))),
    })


def listing_flagged_rows(listing: DataFrame, rates: DataFrame) -> DataFrame:
    return outliers.iqr_flags(validate_listing(prepare_listing(listing, rates), False))


def listing_clean_rows(listing: DataFrame, rates: DataFrame) -> DataFrame:
    return validate_listing(prepare_listing(listing, rates), True)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, root, "listing"), read_rates(spark, root)


def listing_prepared(spark: SparkSession, root: str) -> DataFrame:
    listing, rates = _inputs(spark, root)
    return prepare_listing(listing, rates)


def listing_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned residential listings with quality and outlier flags; all rows kept.

    The rows are also written as a CSV table.
    """
    return publish(listing_flagged_rows(*_inputs(spark, root)), "listing-flagged")


def listing_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned residential listings with a positive price, written as a CSV table for the BI tool."""
    return publish(listing_clean_rows(*_inputs(spark, root)), "listing-clean")


def report_listings(spark: SparkSession, root: str, positive_price: bool = False) -> DataFrame:
    """Validated listings with only the columns that reports need."""
    narrow = read_report_feed(spark, root, "listing")
    return validate_listing(prepare_listing(narrow, read_rates(spark, root)), positive_price)


def _summary(spark: SparkSession, root: str, summarise) -> DataFrame:
    return summarise(report_listings(spark, root))


def listings_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.listings_by_subtype)


def listings_by_county(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.listings_by_county)

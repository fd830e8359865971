"""Row-level jobs over the raw feed tables: filters, parsing, fills, flags, dedup, stacking.

Each public function takes a ``SparkSession`` and the folder holding the tables and returns a
lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean, dedup, enrich, features, quality, stack
from hearth.sources.tables import (
    FEEDS,
    read_feed,
    read_feeds_stacked,
    read_rates,
    with_feed,
)

ROW_ID = ["feed", "ListingKey", "SourceFile", "SourceLine"]


def _per_feed(spark: SparkSession, root: str, fn) -> DataFrame:
    """Apply ``fn(df, feed)`` to each feed on its own and stack the results by name."""
    parts = [with_feed(fn(read_feed(spark, root, feed), feed), feed) for feed in FEEDS]
    return stack.union_by_name(parts)


def residential_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds stacked, only rows whose property type is exactly ``Residential``."""
    return clean.filter_property_type(read_feeds_stacked(spark, root))


def stack_feeds_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both feeds, aligned by column name."""
    listing = read_feed(spark, root, "listing")
    sold = read_feed(spark, root, "sold")
    return stack.union_by_name([listing, sold])


def stack_listing_then_sold(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds stacked, numbered 1..N by ``load_rank``: listings first, each by load order."""
    listing = read_feed(spark, root, "listing")
    sold = read_feed(spark, root, "sold")
    ranked = stack.number_load_order(stack.union_feeds(listing, sold))
    return ranked.drop("feed_rank")


def drop_repeated_columns(spark: SparkSession, root: str) -> DataFrame:
    """The listing feed without the ``_1`` copies of repeated headers."""
    return clean.drop_repeated_columns(read_feed(spark, root, "listing"))


def sparse_column_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and column of the residential rows: non-null count, total and keep decision."""
    parts = []
    for feed in FEEDS:
        residential = clean.filter_property_type(read_feed(spark, root, feed))
        parts.append(clean.sparse_column_report(residential).select(F.lit(feed).alias("feed"), "*"))
    return stack.union_by_name(parts)


def parse_dates_strict(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds with the four date columns parsed; unparseable text fails the job."""
    return clean.parse_dates_strict(read_feeds_stacked(spark, root))


def parse_dates_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds with the four date columns parsed; unparseable text becomes null."""
    return clean.parse_dates_coerce(read_feeds_stacked(spark, root))


def required_fields_present(spark: SparkSession, root: str) -> DataFrame:
    """Rows holding every field their feed requires."""
    return _per_feed(spark, root, lambda df, feed: clean.drop_missing_required(
        df, clean.REQUIRED[feed])).select(*read_feeds_stacked(spark, root).columns)


def fill_feature_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds with missing optional features set to zero, false or ``Unknown``."""
    return clean.fill_feature_defaults(read_feeds_stacked(spark, root))


def fill_median_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing lot size and year built filled with the exact median of their own feed."""
    return _per_feed(spark, root, lambda df, feed: clean.fill_median(df)).select(
        *read_feeds_stacked(spark, root).columns)


def valid_numeric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a positive price and area and non-negative days, bedrooms and bathrooms."""
    return _per_feed(spark, root, lambda df, feed: clean.filter_valid_numeric(
        df, [clean.PRICE_COLUMN[feed], "LivingArea"])).select(
        *read_feeds_stacked(spark, root).columns)


def listing_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listings passing the null-tolerant area, longitude and days rules."""
    return clean.filter_ranges_null_tolerant(read_feed(spark, root, "listing"))


def monthly_rate_avg(spark: SparkSession, root: str) -> DataFrame:
    """Average weekly 30-year mortgage rate per calendar month."""
    return enrich.monthly_rate_avg(enrich.load_rate_series(read_rates(spark, root)))


def load_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """The weekly series with its two columns renamed by position."""
    return enrich.load_rate_series(read_rates(spark, root))


def _rate_joined(spark: SparkSession, root: str) -> DataFrame:
    rates = enrich.load_rate_series(read_rates(spark, root))
    stacked = read_feeds_stacked(spark, root).select(*ROW_ID, "CloseDate", "ListingContractDate")
    month_text = F.when(F.col("feed") == "sold", F.col("CloseDate")).otherwise(
        F.col("ListingContractDate"))
    keyed = stacked.withColumn("__month_date", month_text)
    return enrich.enrich_month_rate(keyed, rates, "__month_date")


def feed_month_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's close (sold) or listing (listing) month and that month's rate."""
    return _rate_joined(spark, root).select(*ROW_ID, enrich.MONTH, enrich.RATE)


def rate_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows and rows left without a rate after the monthly join."""
    return enrich.join_coverage(_rate_joined(spark, root), group="feed").select(
        "feed", "rows", "missing_rate")


def listing_month_rate_optional(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row with its listing month's rate; without the rate column when the series
    cannot be read."""
    try:
        rates = enrich.load_rate_series(read_rates(spark, root))
    except Exception:
        rates = None
    stacked = read_feeds_stacked(spark, root).select(*ROW_ID, "ListingContractDate")
    out = enrich.enrich_month_rate_optional(stacked, rates, "ListingContractDate")
    return out.select(*ROW_ID, *([enrich.RATE] if enrich.RATE in out.columns else []))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and ``yyyy-MM`` of each row's close (sold) or listing (listing) date."""
    stacked = read_feeds_stacked(spark, root)
    date_text = F.when(F.col("feed") == "sold", F.col("CloseDate")).otherwise(
        F.col("ListingContractDate"))
    keyed = stacked.select(*ROW_ID, date_text.alias("__date"))
    return features.calendar_parts(keyed, "__date").select(*ROW_ID, "Year", "Month", "YrMo")


def month_label_fallback(spark: SparkSession, root: str) -> DataFrame:
    """``YrMo`` of the close date, or of the listing date where a row has no valid close date."""
    stacked = read_feeds_stacked(spark, root)
    return features.month_label_fallback(stacked).select(*ROW_ID, "YrMo")


def sold_price_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sale-to-original-list ratios and price per square foot of every sold row."""
    sold = with_feed(read_feed(spark, root, "sold"), "sold")
    out = features.price_per_sqft(features.price_ratios(sold))
    return out.select(*ROW_ID, "PriceRatio", "CloseToOriginalListRatio", "PricePerSqFt")


def listing_price_per_sqft(spark: SparkSession, root: str) -> DataFrame:
    """List price per square foot of every listing row."""
    listing = with_feed(read_feed(spark, root, "listing"), "listing")
    return features.list_price_per_sqft(listing).select(*ROW_ID, "ListPricePerSqFt")


def stage_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Listing-to-contract and contract-to-close intervals of every sold row."""
    sold = with_feed(read_feed(spark, root, "sold"), "sold")
    return features.stage_intervals(sold).select(
        *ROW_ID, "ListingToContractDays", "ContractToCloseDays")


def stage_days(spark: SparkSession, root: str) -> DataFrame:
    """The same durations in whole (floored) days, for both feeds."""
    return features.stage_days(read_feeds_stacked(spark, root)).select(
        *ROW_ID, "ListingToContractDays", "ContractToCloseDays")


def sold_timeline_flags(spark: SparkSession, root: str) -> DataFrame:
    """Sold rows flagged when the listing or contract date falls after the close date."""
    sold = with_feed(read_feed(spark, root, "sold"), "sold")
    return quality.timeline_flags(sold).select(
        *ROW_ID, "listing_after_close_flag", "listing_after_contract_flag",
        "purchase_after_close_flag")


def listing_contract_flags(spark: SparkSession, root: str) -> DataFrame:
    """Listings flagged when the purchase contract predates the listing."""
    listing = with_feed(read_feed(spark, root, "listing"), "listing")
    return quality.flag_contract_before_listing(listing).select(
        *ROW_ID, "contract_before_listing_flag")


def negative_days_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged for negative days on market."""
    return quality.flag_negative_days(read_feeds_stacked(spark, root)).select(
        *ROW_ID, "DaysOnMarket", "negative_timeline_flag")


def coordinate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged for missing, zero or positive-longitude coordinates."""
    return quality.flag_coordinates(read_feeds_stacked(spark, root)).select(
        *ROW_ID, "Latitude", "Longitude", "missing_coords", "sentinel_coords", "cal_coords")


def in_state_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rows marked as in California by state text or postal code."""
    return quality.flag_in_state(read_feeds_stacked(spark, root)).select(
        *ROW_ID, "StateOrProvince", "PostalCode", "is_california")


def quality_filtered_sold(spark: SparkSession, root: str) -> DataFrame:
    """Sold rows passing every timeline, coordinate and state rule, with their flags."""
    sold = read_feed(spark, root, "sold")
    flagged = quality.sold_quality_flags(sold, listing_vs="close")
    return quality.filter_by_flags(flagged, quality.SOLD_RULES)


def quality_filtered_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows passing every timeline, coordinate and state rule, with their flags."""
    flagged = quality.listing_quality_flags(read_feed(spark, root, "listing"))
    return quality.filter_by_flags(flagged, quality.LISTING_RULES)


def violation_rules(df: DataFrame, feed: str) -> dict:
    """Rule name to violation condition for one feed's raw rows."""
    flagged = quality.flag_in_state(quality.flag_coordinates(quality.flag_negative_days(
        quality.timeline_flags(df) if feed == "sold" else quality.flag_contract_before_listing(df))))
    names = (["listing_after_close_flag", "listing_after_contract_flag",
              "purchase_after_close_flag"] if feed == "sold" else ["contract_before_listing_flag"])
    names += ["negative_timeline_flag", "missing_coords", "sentinel_coords", "cal_coords"]
    return flagged, {**{n: F.col(n) for n in names}, "not_california": ~F.col(quality.IN_STATE)}


def rule_violations(df: DataFrame, feed: str) -> DataFrame:
    """``feed, rule, violations, rows`` over one feed's rows."""
    flagged, rules = violation_rules(df, feed)
    return quality.flag_counts(flagged, rules).select(F.lit(feed).alias("feed"), "*")


def rule_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and rule: violating rows and all rows."""
    return stack.union_by_name([rule_violations(read_feed(spark, root, feed), feed)
                                for feed in FEEDS])


def duplicate_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row's listing key in load order, per feed."""
    return _per_feed(spark, root, lambda df, feed: dedup.find_duplicates(df)).select(
        *read_feeds_stacked(spark, root).columns)


def latest_row_per_listing(spark: SparkSession, root: str) -> DataFrame:
    """The last loaded row of each listing key, per feed."""
    return _per_feed(spark, root, lambda df, feed: dedup.dedup_keep_last(df)).select(
        *read_feeds_stacked(spark, root).columns)


def feed_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of each feed in load order."""
    cols = read_feeds_stacked(spark, root).columns
    parts = [with_feed(read_feed(spark, root, feed), feed).orderBy("SourceFile", "SourceLine")
             .limit(5) for feed in FEEDS]
    return stack.union_by_name(parts).select(*cols)


"""The combined market table: listings and sales in one cleaned table, the sale winning.

Listing rows are stacked before sold rows, so keeping the last row per listing key in
``(feed rank, SourceFile, SourceLine)`` order lets a sale replace its listing. Dates are
parsed leniently, the listing month's mortgage rate is attached when the series is
available, and price, month and stage measures are derived.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import clean, dedup, enrich, features, segments, stack
from hearth.sources.sinks import read_if_present
from hearth.sources.storage import materialize
from hearth.sources.tables import LOAD_ORDER, MORTGAGE_RATES, read_feed, read_report_feed, table_path

log = logging.getLogger(__name__)

RANK = "feed_rank"
PREVIEW_COLUMNS = ("ListingKey", "PropertySubType", "CountyOrParish", "ListPrice", "ClosePrice",
                   "PriceRatio", "CloseToOriginalListRatio", "PPSF", "DaysOnMarket", "YrMo",
                   "ListingToContractDays", "ContractToCloseDays")


def market_rows(listing: DataFrame, sold: DataFrame, rates: DataFrame | None) -> DataFrame:
    """The combined table, still carrying ``feed_rank`` for its stacked order."""
    df = stack.union_feeds(listing, sold, RANK)
    df = clean.filter_property_type(df)
    df = clean.parse_dates_coerce(df)
    df = dedup.dedup_keep_last(df, order=[RANK, *LOAD_ORDER])
    df = clean.fill_zero(df)
    # Written once: the combined table feeds the table itself, its summaries and its preview.
    df = materialize(df, "market")
    df = clean.filter_valid_numeric(df, ["ListPrice", "LivingArea"], non_negative=())
    df = enrich.enrich_month_rate_optional(
        df, enrich.load_rate_series(rates) if rates is not None else None)
    df = features.price_ratios(df)
    df = features.ppsf(df)
    df = features.month_label_fallback(df)
    return features.stage_days(df)


def _rates_or_none(spark: SparkSession, root: str) -> DataFrame | None:
    """The rate series, or None where there is none; a series that can't be read is an error."""
    rates = read_if_present(spark, table_path(root, MORTGAGE_RATES))
    if rates is None:
        log.warning("no mortgage rates under %s: the market table goes without them", root)
    return rates


def _ranked(spark: SparkSession, root: str) -> DataFrame:
    return market_rows(read_feed(spark, root, "listing"), read_feed(spark, root, "sold"),
                       _rates_or_none(spark, root))


def market_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Combined, deduplicated, rate-enriched market table with derived metrics."""
    return _ranked(spark, root).drop(RANK)


def report_market(spark: SparkSession, root: str) -> DataFrame:
    """The combined table with only the columns that reports need."""
    return market_rows(read_report_feed(spark, root, "listing"),
                       read_report_feed(spark, root, "sold"), _rates_or_none(spark, root)).drop(RANK)


def _summary(spark: SparkSession, root: str, summarise) -> DataFrame:
    return summarise(report_market(spark, root))


def market_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.market_by_subtype)


def market_by_county(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root, segments.market_by_county)


def market_metrics_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the combined table in stacked order, display columns only."""
    rows = _ranked(spark, root)
    top = rows.orderBy(RANK, *LOAD_ORDER).limit(10)
    return clean.select_existing(top, PREVIEW_COLUMNS)


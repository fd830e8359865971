"""Profiling, outlier and trend reports over the feeds and the cleaned tables.

Reports on the raw feeds work on each feed table on its own and label rows with ``feed``;
outlier reports work on the cleaned tables of ``sold_flagged`` and ``listing_flagged``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean, enrich, outliers, profile, segments, stack
from hearth.plans import listing as listing_jobs
from hearth.plans import sold as sold_jobs
from hearth.sources.tables import FEEDS, read_feed, read_rates

# Columns each feed's numeric summary describes.
DESCRIBED = {"sold": ("ClosePrice", "ListPrice", "DaysOnMarket"),
             "listing": ("ClosePrice", "LivingArea", "DaysOnMarket")}
IMPACT_MEASURES = {"ClosePrice": "close_price", "LivingArea": "living_area",
                   "DaysOnMarket": "days_on_market"}


def _labelled(parts: dict[str, DataFrame]) -> DataFrame:
    return stack.union_by_name([df.select(F.lit(feed).alias("feed"), "*")
                                for feed, df in parts.items()])


def _residential(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return clean.filter_property_type(read_feed(spark, root, feed))


def _flagged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"sold": outliers.iqr_flags(sold_jobs.report_sales(spark, root)),
            "listing": outliers.iqr_flags(listing_jobs.report_listings(spark, root))}


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each feed column's position, SQL type and non-null count, with the feed's row count."""
    return _labelled({f: profile.schema_profile(read_feed(spark, root, f)) for f in FEEDS})


def null_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count and percentage of every column of each residential feed."""
    return _labelled({f: profile.null_report(_residential(spark, root, f)) for f in FEEDS})


def high_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns more than 90 percent null in each residential feed."""
    return profile.high_missing_columns(null_report(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each feed's key numeric columns."""
    return _labelled({f: profile.describe_numeric(_residential(spark, root, f), DESCRIBED[f])
                      for f in FEEDS})


def histogram_bins(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bin counts for nine numeric columns of each residential feed."""
    return _labelled({f: profile.histogram(_residential(spark, root, f)) for f in FEEDS})


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact Gaussian kernel density curves on the count scale, nine columns per feed."""
    return _labelled({f: profile.density_curve(_residential(spark, root, f)) for f in FEEDS})


def binned_density_curve(spark: SparkSession, root: str) -> DataFrame:
    """The same curves from pre-binned values, for very large inputs."""
    return _labelled({f: profile.binned_density_curve(_residential(spark, root, f))
                      for f in FEEDS})


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of nine numeric columns of each residential feed."""
    return _labelled({f: profile.box_stats(_residential(spark, root, f)) for f in FEEDS})


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The values beyond each box plot's fences, per feed and column."""
    return _labelled({f: profile.box_outliers(_residential(spark, root, f)) for f in FEEDS})


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences of close price, living area and days on market per cleaned feed."""
    return _labelled({f: outliers.iqr_bounds(df, list(outliers.OUTLIER_FLAGS))
                      for f, df in _flagged(spark, root).items()})


def approx_iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    """As ``iqr_bounds`` with approximate quartiles (rank error at most 1e-4 x n)."""
    return _labelled({f: outliers.iqr_bounds(df, list(outliers.OUTLIER_FLAGS), approx=True)
                      for f, df in _flagged(spark, root).items()})


def iqr_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned row's three outlier flags, per feed."""
    cols = ["ListingKey", *outliers.OUTLIER_FLAGS, *outliers.OUTLIER_FLAGS.values()]
    return _labelled({f: df.select(*cols) for f, df in _flagged(spark, root).items()})


def iqr_filtered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with no outlier flag set."""
    return outliers.iqr_filter(iqr_outlier_flags(spark, root))


def iqr_trim_close_price(spark: SparkSession, root: str) -> DataFrame:
    """Sold rows whose close price lies within its interquartile fences, computed once."""
    return outliers.iqr_trim(read_feed(spark, root, "sold"), "ClosePrice")


def outlier_impact(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and medians before and after removing flagged outliers, per feed."""
    return _labelled({f: outliers.outlier_impact(df, IMPACT_MEASURES)
                      for f, df in _flagged(spark, root).items()})


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each feed when loaded, after the residential filter, after the
    sparse-column drop and in the final cleaned table."""
    rates = read_rates(spark, root)
    finals = {"sold": sold_jobs.sold_flagged_rows(read_feed(spark, root, "sold"), rates),
              "listing": listing_jobs.listing_flagged_rows(read_feed(spark, root, "listing"), rates)}
    parts = []
    for feed in FEEDS:
        raw = read_feed(spark, root, feed)
        residential = clean.filter_property_type(raw)
        pruned = len(residential.columns) - len(clean.sparse_columns(residential))
        final = finals[feed]
        stages = [(1, "loaded", raw, len(raw.columns)),
                  (2, "residential", residential, len(residential.columns)),
                  (3, "pruned", residential, pruned),
                  (4, "final", final, len(final.columns))]
        for step, name, df, ncols in stages:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(feed).alias("feed"), F.lit(step).alias("step"), F.lit(name).alias("stage"),
                "rows", F.lit(ncols).alias("columns")))
    return stack.union_by_name(parts)


def monthly_market_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month: sales volume, median prices, mean days on market, new listings and the rate."""
    sold = sold_jobs.report_sales(spark, root)
    listings = listing_jobs.report_listings(spark, root, positive_price=True)
    sales = segments.segment_summary(
        sold.withColumnsRenamed({"ClosePrice": "median_close_price",
                                 "PricePerSqFt": "median_price_per_sqft"}),
        ["YrMo"], [("sales", F.count(F.lit(1))), ("median_close_price", segments.MEDIAN),
                   ("median_price_per_sqft", segments.MEDIAN),
                   ("mean_days_on_market", F.avg("DaysOnMarket"))])
    new = segments.segment_summary(listings, ["YrMo"], [("new_listings", F.count(F.lit(1)))])
    monthly = enrich.monthly_rate_avg(enrich.load_rate_series(read_rates(spark, root)))
    months = sales.join(new, "YrMo", "full_outer")
    rated = months.join(monthly.withColumnRenamed(enrich.MONTH, "YrMo"), "YrMo", "left")
    return rated.select("YrMo", F.coalesce("sales", F.lit(0)).alias("sales"),
                        "median_close_price", "median_price_per_sqft", "mean_days_on_market",
                        F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
                        enrich.RATE)

"""The structuring job: residential rows of one feed, sparse columns dropped, and for the
listing feed the listing month's mortgage rate attached. Its distribution profiles are the
``histogram_bins``, ``density_curve`` and ``box_stats`` reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import clean, enrich
from hearth.sources.tables import read_feed, read_rates


def structured_feed(feed_rows: DataFrame, rates: DataFrame | None) -> DataFrame:
    """Residential, pruned rows; joined to the monthly rate by listing month when ``rates``."""
    df = clean.drop_sparse_columns(clean.filter_property_type(feed_rows))
    if rates is not None:
        df = enrich.enrich_month_rate(df, enrich.load_rate_series(rates), "ListingContractDate")
    return df


def structured_listing(spark: SparkSession, root: str) -> DataFrame:
    """Residential listings without sparse columns, with the listing month's rate."""
    return structured_feed(read_feed(spark, root, "listing"), read_rates(spark, root))


def structured_sold(spark: SparkSession, root: str) -> DataFrame:
    """Residential sales without sparse columns (the structuring job attaches no rate here)."""
    return structured_feed(read_feed(spark, root, "sold"), None)

"""Readers for the landed Parquet tables of the property warehouse.

All readers are lazy: they return a ``DataFrame`` over the Parquet files, so filters and
column selections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_FEED = "listing_feed"
SOLD_FEED = "sold_feed"
EXTRACT_LINES = "extract_lines"
LATE_SOLD_LINES = "late_sold_lines"
EXTRACT_FILES = "extract_files"
MORTGAGE_RATES = "mortgage_rates"

# The two property feeds and the label each carries in stacked outputs.
FEEDS = {"listing": LISTING_FEED, "sold": SOLD_FEED}

# Load order of a feed table: rows were delivered file by file, line by line.
LOAD_ORDER = ("SourceFile", "SourceLine")

# What the segment reports need of a feed: keys, measures, the fields the cleaning rules test and
# the load order. Reports select these before the first shuffle, leaving long texts in the scan.
REPORT_COLUMNS = (
    "ListingKey", "MlsStatus", "PropertyType", "PropertySubType", "ListPrice", "OriginalListPrice",
    "ClosePrice", "LivingArea", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "City",
    "CountyOrParish", "MLSAreaMajor", "StateOrProvince", "PostalCode", "Latitude", "Longitude",
    "ListOfficeName", "BuyerOfficeName", "ListingContractDate", "PurchaseContractDate", "CloseDate",
    "ContractStatusChangeDate", *LOAD_ORDER,
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read the ``listing`` or ``sold`` feed table."""
    return read_table(spark, root, FEEDS[feed])


def read_report_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The columns of a feed that segment reports need."""
    return read_feed(spark, root, feed).select(*REPORT_COLUMNS)


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MORTGAGE_RATES)


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXTRACT_LINES)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all landed files, the late closed-sales files included."""
    return read_extract_lines(spark, root).unionByName(read_table(spark, root, LATE_SOLD_LINES))


def read_extract_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXTRACT_FILES)


def with_feed(df: DataFrame, feed: str) -> DataFrame:
    """Append the ``feed`` label column."""
    return df.withColumn("feed", F.lit(feed))


def read_feeds_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows then sold rows, aligned by column name, each labelled with ``feed``.

    Columns one feed lacks (``ListPrice_1`` for sold) are null for its rows; column order
    is that of the listing table, with ``feed`` last.
    """
    listing = with_feed(read_feed(spark, root, "listing"), "listing")
    sold = with_feed(read_feed(spark, root, "sold"), "sold")
    return listing.unionByName(sold, allowMissingColumns=True)

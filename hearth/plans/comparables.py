"""Price estimates for active listings from recent nearby sales of similar homes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import outliers
from hearth.plans.listing import report_listings
from hearth.plans.sold import report_sales

EARTH_KM = 6371.0
NEAR_KM = 2.0
#: Height of a grid cell in degrees, a little over `NEAR_KM`, and cells around the globe.
_HEIGHT = math.degrees(NEAR_KM / EARTH_KM) * 1.001
_AROUND = 16_000
#: Oldest comparable sale, in days before the listing, and length of the periods that sales are grouped by.
_DAYS = 365


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _column_of(lon: Column) -> Column:
    return F.floor(lon * _AROUND / 360)


def _cells_near(lat: Column, lon: Column) -> Column:
    """All grid cells that can hold a point within `NEAR_KM`; degrees of longitude narrow towards the poles."""
    ratio = math.sin(NEAR_KM / EARTH_KM) / F.cos(F.radians(lat))
    reach = F.when(ratio < 1, F.degrees(F.asin(ratio)) * 1.001).otherwise(180.0)
    columns = F.sequence(_column_of(lon - reach), _column_of(lon + reach))
    columns = F.array_distinct(F.transform(columns, lambda column: F.pmod(column, F.lit(_AROUND))))
    row = F.floor(lat / _HEIGHT)
    return F.flatten(F.transform(F.sequence(row - 1, row + 1), lambda r: F.transform(
        columns, lambda column: F.struct(r.alias("_row"), column.alias("_column")))))


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def estimate_prices(subjects: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per subject with its comparable sales' count and median $/sqft, and the price they suggest.

    A comparable sale has the same subtype and four to six fifths of the living area, closed 1 to 365
    days before the subject was listed, and lies within `NEAR_KM`. Both estimates are null without any.
    Homes meet by cell and period, so the many sales of a dense place are spread over tasks by their age.
    """
    listed = _day(F.col("ListingContractDate"))
    periods = F.sequence(F.floor((listed - _DAYS) / _DAYS), F.floor((listed - 1) / _DAYS))
    placed = subjects.select("ListingKey", "PropertySubType", "LivingArea", "ListingContractDate", "Latitude", "Longitude",
                             F.inline(_cells_near(F.col("Latitude"), F.col("Longitude"))))
    # Each subject has a row for every cell and period: far more than the size that Spark expects, so it must not be broadcast.
    placed = placed.withColumn("_period", F.explode(periods)).hint("merge")
    sold = sales.select(
        F.col("ListingKey").alias("_key"), "PropertySubType", F.col("LivingArea").alias("_area"), "CloseDate", "PricePerSqFt",
        F.col("Latitude").alias("_lat"), F.col("Longitude").alias("_lon"), F.floor(F.col("Latitude") / _HEIGHT).alias("_row"),
        F.pmod(_column_of(F.col("Longitude")), F.lit(_AROUND)).alias("_column"),
        F.floor(_day(F.col("CloseDate")) / _DAYS).alias("_period"))
    days = F.datediff("ListingContractDate", "CloseDate")
    similar = placed.join(sold, ["PropertySubType", "_row", "_column", "_period"]).where(
        ~F.col("ListingKey").eqNullSafe(F.col("_key")) & days.between(1, _DAYS)
        & (5 * F.col("_area")).between(4 * F.col("LivingArea"), 6 * F.col("LivingArea"))
        & (distance_km(F.col("Latitude"), F.col("Longitude"), F.col("_lat"), F.col("_lon")) <= NEAR_KM))
    found = similar.groupBy(F.col("ListingKey").alias("_subject")).agg(
        F.count(F.lit(1)).alias("_n"), F.median("PricePerSqFt").alias("median_price_per_sqft"))
    return subjects.join(found, F.col("ListingKey").eqNullSafe(F.col("_subject")), "left").select(
        "ListingKey", "City", "ListPrice", F.coalesce("_n", F.lit(0)).alias("comparables"), "median_price_per_sqft",
        (F.col("median_price_per_sqft") * F.col("LivingArea")).alias("estimated_price"))


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Estimated prices of all active listings; sales with an outlier flag don't count."""
    subjects = report_listings(spark, root, positive_price=True).where(F.col("MlsStatus") == "Active")
    sales = outliers.iqr_filter(outliers.iqr_flags(report_sales(spark, root)))
    return estimate_prices(subjects, sales)

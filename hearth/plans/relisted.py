"""Homes offered again under a new listing key, found by place, size and rooms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import dedup, quality
from hearth.plans.comparables import EARTH_KM, distance_km
from hearth.plans.extracts import landed_market_rows
from hearth.plans.market import market_metrics
from hearth.sources.storage import materialize

SAME_PLACE_KM = 0.05
SAME_AREA = 0.02
ROOMS = ("PropertySubType", "BedroomsTotal", "BathroomsTotalInteger")
COLUMNS = ("ListingKey", "MlsStatus", "ListPrice", *ROOMS, "YearBuilt", "LivingArea", "Latitude", "Longitude", "ListingContractDate")

# Cells are four times as wide as the reach of a match, so most homes need to look into one or two.
_REACH = math.degrees(SAME_PLACE_KM / EARTH_KM) * 1.001
_AREA_REACH = -math.log(1 - SAME_AREA) * 1.001


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / (4 * reach))


def _cells(value: Column, reach: float, spread: Column | float) -> Column:
    """All cells that hold a value within ``spread`` of ``value``."""
    return F.sequence(_cell(value - spread, reach), _cell(value + spread, reach))


def find_relisted(homes: DataFrame) -> DataFrame:
    """Each listing whose home was listed before under another key, with the latest such listing.

    Two rows are the same home if subtype, bedrooms and bathrooms agree, the years built don't
    differ, areas differ by at most 2% of the larger and places by at most 50 m. Rows without a
    key, a listing date or a valid place are left out. Homes meet by equality on rooms and on cells of
    latitude, longitude and the logarithm of the area; places must lie away from poles and date line.
    """
    known = quality.flag_coordinates(homes.select(*COLUMNS)).where(
        "NOT (missing_coords OR sentinel_coords OR cal_coords) AND ListingKey IS NOT NULL AND ListingContractDate IS NOT NULL")
    # A whole third of the rows may share rooms, but not rooms, place and size.
    known = materialize(known.where(F.col("LivingArea") > 0), "homes")
    lat, lon, size = F.col("Latitude"), F.col("Longitude"), F.ln("LivingArea")
    narrowing = F.greatest(F.cos(F.radians(F.abs(lat) + _REACH)), F.lit(0.01))
    later = (known.withColumn("_row", F.explode(_cells(lat, _REACH, _REACH)))
             .withColumn("_column", F.explode(_cells(lon, _REACH, _REACH / narrowing)))
             .withColumn("_size", F.explode(_cells(size, _AREA_REACH, _AREA_REACH))))
    earlier = known.select(
        *ROOMS, _cell(lat, _REACH).alias("_row"), _cell(lon, _REACH).alias("_column"), _cell(size, _AREA_REACH).alias("_size"),
        F.struct(F.col("ListingContractDate").alias("date"), F.col("ListingKey").alias("key"), F.col("MlsStatus").alias("status"),
                 F.col("ListPrice").alias("price")).alias("previous"),
        F.col("YearBuilt").alias("_year"), F.col("LivingArea").alias("_area"), lat.alias("_lat"), lon.alias("_lon"))
    area, other = F.col("LivingArea"), F.col("_area")
    pairs = later.join(earlier, [*ROOMS, "_row", "_column", "_size"]).where(
        (F.col("previous.date") < F.col("ListingContractDate")) & (F.col("ListingKey") != F.col("previous.key"))
        & F.coalesce(F.col("YearBuilt") == F.col("_year"), F.lit(True))
        & (F.abs(area - other) <= SAME_AREA * F.greatest(area, other))
        & (distance_km(lat, lon, F.col("_lat"), F.col("_lon")) <= SAME_PLACE_KM))
    found = pairs.groupBy("ListingKey").agg(F.first("ListPrice").alias("ListPrice"), F.first("ListingContractDate").alias("_date"),
                                            F.max("previous").alias("previous"))
    return found.select("ListingKey", "ListPrice", F.col("previous.key").alias("previous_key"),
                        F.col("previous.status").alias("previous_status"), F.col("previous.price").alias("previous_list_price"),
                        F.datediff("_date", "previous.date").alias("days_between"))


def relisted_homes(spark: SparkSession, root: str) -> DataFrame:
    """Relisted homes over the combined market table and the landed files, a landed row replacing an older one."""
    stored = market_metrics(spark, root).select(*COLUMNS, F.lit(1).alias("load_rank"))
    landed = landed_market_rows(spark, root).select(*COLUMNS, F.lit(2).alias("load_rank"))
    return find_relisted(dedup.dedup_keep_last(stored.unionByName(landed), order=["load_rank"]))

"""Market analysis over the cleaned tables: prices by place and time, time to sale, influence of offices.

Each job reads the cleaned sales (``sold_flagged`` rows) or the combined market table, with only the
columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import asof, influence, quadtree, regression, rolling, segments, survival
from hearth.plans.market import report_market
from hearth.plans.sold import report_sales, sold_flagged_rows
from hearth.sources.storage import materialize
from hearth.sources.tables import REPORT_COLUMNS, read_feed, read_rates

# States of a listing that has found its buyer.
FOUND_BUYER = ("ActiveUnderContract", "Pending", "Closed")
OUTLIER_FLAGS = ("closeprice_outlier_flag", "livingarea_outlier_flag", "dom_outlier_flag")
AREA_LEVELS = {"all": 0, "state": 1, "county": 2, "area": 3}
AREA_KEYS = ("StateOrProvince", "CountyOrParish", "MLSAreaMajor")


def contract_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """The mortgage rate in force on the day each buyer signed, beside the closing month's average."""
    date, value = rates.columns[:2]
    readings = rates.select(F.col(date).cast("date").alias("rate_date"), F.col(value).cast("double").alias("contract_rate"))
    joined = asof.join_as_of(sales, F.col("PurchaseContractDate"), readings, "rate_date", "contract_rate")
    return joined.select("ListingKey", "PurchaseContractDate", "rate_date", "contract_rate", "rate_30yr_fixed")


def rate_at_contract(spark: SparkSession, root: str) -> DataFrame:
    return contract_rates(report_sales(spark, root), read_rates(spark, root))


def index_prices(sales: DataFrame) -> DataFrame:
    """Price of the average home per county and month, corrected for what happened to sell.

    Prices are fitted by size, age and rooms with a level of its own for every county and month; the
    index sets a county's earliest month to 100.
    """
    found = regression.grouped_levels(
        sales, ["CountyOrParish", "YrMo"], F.ln("ClosePrice"),
        [F.ln("LivingArea"), F.col("Year") - F.col("YearBuilt"), F.col("BedroomsTotal"), F.col("BathroomsTotalInteger")])
    first = F.first("level").over(Window.partitionBy("CountyOrParish").orderBy("YrMo"))
    return found.select("CountyOrParish", "YrMo", F.col("rows").alias("sales"), F.exp("level").alias("adjusted_price"),
                        (100 * F.exp(F.col("level") - first)).alias("price_index"))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """The index over all cleaned sales that no outlier rule flags."""
    feed = read_feed(spark, root, "sold").select(*REPORT_COLUMNS, "YearBuilt")
    sales = sold_flagged_rows(feed, read_rates(spark, root))
    plain = ~(F.col(OUTLIER_FLAGS[0]) | F.col(OUTLIER_FLAGS[1]) | F.col(OUTLIER_FLAGS[2]))
    return index_prices(sales.where(plain & F.col("CountyOrParish").isNotNull()))


def buyer_curve(market: DataFrame) -> DataFrame:
    """Share of homes still without a buyer after each number of days on the market, per county."""
    homes = market.where(F.col("CountyOrParish").isNotNull() & (F.col("DaysOnMarket") >= 0))
    curve = survival.survival_curve(homes, ["CountyOrParish"], "DaysOnMarket", F.col("MlsStatus").isin(*FOUND_BUYER))
    return curve.select("CountyOrParish", F.col("DaysOnMarket").alias("days"), "at_risk",
                        F.col("events").alias("found_buyer"), F.col("remaining").alias("unsold_share"))


def time_to_sale(spark: SparkSession, root: str) -> DataFrame:
    return buyer_curve(report_market(spark, root))


def total_sales(sales: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Sales measures of every area, county and state and of all sales, told apart by ``level``.

    Each row counts once per level, as in grouping sets; a null name is a group of its own.
    """
    levels = F.array(*[F.struct(F.lit(name).alias("level"), *[
        (F.col(k) if i < depth else F.lit(None).cast("string")).alias(k) for i, k in enumerate(keys)])
        for name, depth in AREA_LEVELS.items()])
    rows = sales.select(F.inline(levels), "ClosePrice", "PricePerSqFt", "DaysOnMarket")
    summary = segments.segment_summary(rows, ["level", *keys], [
        ("sales", F.count(F.lit(1))), ("volume", F.sum("ClosePrice")), segments.median_of("ClosePrice"),
        segments.median_of("PricePerSqFt"), ("mean_days_on_market", F.avg("DaysOnMarket"))], keep_null_keys=True)
    return summary.withColumnsRenamed({"ClosePrice": "median_close_price", "PricePerSqFt": "median_price_per_sqft"})


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return total_sales(report_sales(spark, root))


def map_prices(sales: DataFrame, most_sales: int = quadtree.MOST_ROWS, most_splits: int = quadtree.MOST_SPLITS) -> DataFrame:
    """Sales and median prices per map cell, with small cells where many homes sell."""
    cells = quadtree.split_cells(sales.select("Latitude", "Longitude", "ClosePrice", "PricePerSqFt"), most_sales, most_splits)
    summary = segments.segment_summary(cells, ["south", "west", "north", "east"], [
        ("sales", F.count(F.lit(1))), segments.median_of("ClosePrice"), segments.median_of("PricePerSqFt")])
    return summary.withColumnsRenamed({"ClosePrice": "median_close_price", "PricePerSqFt": "median_price_per_sqft"})


def price_map(spark: SparkSession, root: str) -> DataFrame:
    return map_prices(report_sales(spark, root))


def rank_offices(sales: DataFrame) -> DataFrame:
    """Influence of each office: every sale is a vote of the listing office for the one with the buyer."""
    votes = sales.where(F.col("ListOfficeName") != F.col("BuyerOfficeName")).select(
        F.col("ListOfficeName").alias("voter"), F.col("BuyerOfficeName").alias("choice"))
    return influence.rank_by_votes(votes).withColumnRenamed("node", "office")


def office_influence(spark: SparkSession, root: str) -> DataFrame:
    return rank_offices(report_sales(spark, root))


def yearly_medians(sales: DataFrame) -> DataFrame:
    """Median prices over the last twelve months, per county and month.

    Each county's month is stored as one summary, from which all windows are answered.
    """
    measures = ["ClosePrice", "PricePerSqFt"]
    known = sales.where(F.col("CountyOrParish").isNotNull())
    stored = materialize(rolling.monthly_sketches(known, ["CountyOrParish"], "YrMo", measures), "monthly-prices")
    found = rolling.rolling_medians(stored, ["CountyOrParish"], "YrMo", measures)
    return found.withColumnsRenamed({"rows": "sales", "ClosePrice": "median_close_price", "PricePerSqFt": "median_price_per_sqft"})


def rolling_year_medians(spark: SparkSession, root: str) -> DataFrame:
    return yearly_medians(report_sales(spark, root))

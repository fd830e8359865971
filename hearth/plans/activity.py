"""Market activity reports: price changes, supply, office shares and the final tables' summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import month_key, month_label, safe_divide
from hearth.operators import clean, segments, stack
from hearth.plans.listing import report_listings
from hearth.plans.market import report_market
from hearth.plans.sold import report_sales
from hearth.sources.tables import LOAD_ORDER, read_feed

ON_MARKET = ("Active", "ComingSoon")


def price_changes(listings: DataFrame) -> DataFrame:
    """Every change of asking price between consecutive deliveries of a listing.

    Residential rows with a key and a positive price count. Percentages are against the price
    before and against the listing's first price; a line delivered twice changes nothing.
    """
    priced = clean.filter_property_type(listings).where(F.col("ListingKey").isNotNull() & (F.col("ListPrice") > 0))
    history = Window.partitionBy("ListingKey").orderBy(*LOAD_ORDER)
    price, before = F.col("ListPrice"), F.col("previous_price")
    changed = F.coalesce(price != before, F.lit(False))
    seen = priced.select("ListingKey", *LOAD_ORDER, "MlsStatus", "ListPrice").withColumns({
        "previous_price": F.lag("ListPrice").over(history), "_first": F.first("ListPrice").over(history)})
    seen = seen.withColumn("change_no", F.sum(changed.cast("long")).over(history.rowsBetween(Window.unboundedPreceding, 0)))
    return seen.where(changed).select(
        "ListingKey", *LOAD_ORDER, "MlsStatus", "previous_price", "ListPrice",
        (100 * (price - before) / before).alias("change_pct"), "change_no",
        (100 * (price - F.col("_first")) / F.col("_first")).alias("total_change_pct"))


def list_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(read_feed(spark, root, "listing"))


def left_market(market: DataFrame) -> Column:
    """The day a home left the market: its first contract, closing or (unless still offered) status day."""
    status = F.when(~F.coalesce(F.col("MlsStatus").isin(*ON_MARKET), F.lit(False)), F.col("ContractStatusChangeDate"))
    return F.least(F.col("PurchaseContractDate").cast("date"), F.col("CloseDate").cast("date"), status.cast("date"))


def supply_by_month(market: DataFrame) -> DataFrame:
    """Homes on the market at each month's end, sales in the month and their ratio, per county.

    Each home adds one in the month it is listed and takes one away in the month it leaves, so the
    homes on offer are running sums over a table of counties and months, never homes times months.
    """
    homes = market.where(F.col("CountyOrParish").isNotNull() & F.col("ListingContractDate").isNotNull()).select(
        "CountyOrParish", month_key(F.col("ListingContractDate")).alias("listed"), month_key(left_market(market)).alias("left"),
        month_key(F.col("CloseDate")).alias("closed"), F.col("MlsStatus").isin(*ON_MARKET).alias("offered"))
    shown = F.when(F.col("left").isNull(), F.coalesce("offered", F.lit(False))).otherwise(F.col("left") > F.col("listed")).cast("int")
    events = homes.select("CountyOrParish", F.inline(F.array(
        F.struct(F.col("listed").alias("month"), shown.alias("change"), F.lit(0).alias("sale")),
        F.struct(F.col("left").alias("month"), (-shown).alias("change"), F.lit(0).alias("sale")),
        F.struct(F.col("closed").alias("month"), F.lit(0).alias("change"), F.lit(1).alias("sale")))))
    events = events.where(F.col("month").isNotNull()).groupBy("CountyOrParish", "month").agg(
        F.sum("change").alias("change"), F.sum("sale").alias("sales"))
    ends = homes.agg(F.struct(F.min("listed").alias("first"), F.max("listed").alias("last"))).scalar()
    months = homes.select("CountyOrParish").distinct().withColumn("_ends", ends).select(
        "CountyOrParish", F.explode(F.sequence("_ends.first", "_ends.last", F.expr("interval 1 month"))).alias("month"))
    running = Window.partitionBy("CountyOrParish").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counted = months.join(events, ["CountyOrParish", "month"], "left")
    active, sales = F.sum(F.coalesce("change", F.lit(0))).over(running), F.coalesce("sales", F.lit(0))
    counted = counted.select("CountyOrParish", month_label(F.col("month")).alias("YrMo"), active.alias("active"), sales.alias("sales"))
    return counted.withColumn("months_of_supply", safe_divide(F.col("active").cast("double"), F.col("sales").cast("double")))


def months_of_supply(spark: SparkSession, root: str) -> DataFrame:
    return supply_by_month(report_market(spark, root))


def office_shares(sales: DataFrame) -> DataFrame:
    """Sides, volume, share and rank of each office per county and year.

    A sale credits its price to the listing office and to the buyer's office, twice to one that is both.
    """
    sides = sales.where(F.col("CountyOrParish").isNotNull()).select("CountyOrParish", "Year", "ClosePrice", F.inline(F.array(
        F.struct(F.col("ListOfficeName").alias("office"), F.lit(1).alias("listing"), F.lit(0).alias("buyer")),
        F.struct(F.col("BuyerOfficeName").alias("office"), F.lit(0).alias("listing"), F.lit(1).alias("buyer")))))
    totals = sides.where(F.col("office").isNotNull()).groupBy("CountyOrParish", "Year", "office").agg(
        F.sum("listing").alias("listing_sides"), F.sum("buyer").alias("buyer_sides"), F.sum("ClosePrice").alias("volume"))
    market = Window.partitionBy("CountyOrParish", "Year")
    return totals.withColumns({
        "share": F.col("volume") / F.sum("volume").over(market),
        "office_rank": F.rank().over(market.orderBy(F.desc("volume"))).cast("long")})


def office_market_share(spark: SparkSession, root: str) -> DataFrame:
    return office_shares(report_sales(spark, root))


def _segments(rows: DataFrame, report: str, keys: list[str], price: str, per_sqft: str | None) -> DataFrame:
    medians = [segments.median_of(c) for c in (price, per_sqft) if c]
    found = segments.segment_summary(rows, keys, [
        *medians, ("mean_days_on_market", F.avg("DaysOnMarket")), ("rows", F.count(F.lit(1)))])
    none = F.lit(None)
    return found.select(
        F.lit(report).alias("report"), F.col(keys[0]).alias("segment"),
        (F.col(keys[1]) if len(keys) > 1 else none.cast("string")).alias("segment_2"),
        F.col(price).alias("median_price"),
        (F.col(per_sqft) if per_sqft else none.cast("double")).alias("median_price_per_sqft"),
        "mean_days_on_market", "rows")


def final_table_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Segment summaries of the sales before their price trim and of the clean listings."""
    sales = report_sales(spark, root, "contract")
    listings = report_listings(spark, root, positive_price=True)
    return stack.union_by_name([
        _segments(sales, "sold_by_subtype", ["PropertySubType"], "ClosePrice", "PricePerSqFt"),
        _segments(sales, "sold_by_area", ["CountyOrParish", "MLSAreaMajor"], "ClosePrice", "PricePerSqFt"),
        _segments(sales, "sold_by_office_pair", ["ListOfficeName", "BuyerOfficeName"], "ClosePrice", "PricePerSqFt"),
        _segments(listings, "listings_by_subtype", ["PropertySubType"], "ListPrice", "ListPricePerSqFt"),
        _segments(listings, "listings_by_county", ["CountyOrParish"], "ListPrice", None)])

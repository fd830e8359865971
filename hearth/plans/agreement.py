"""Checks of the two feeds against each other and against the files still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import flag, month_label, parse_iso_date
from hearth.operators import clean, dedup
from hearth.sources.storage import materialize
from hearth.sources.tables import LOAD_ORDER, read_extract_files, read_feed


def contradictions(listings: DataFrame, sales: DataFrame, files: DataFrame) -> DataFrame:
    """One row per listing key and issue, from the last delivered row of each key in either feed.

    Issues: a closed listing without its sale, a sale without its listing, closing prices or dates
    that differ, and a listing whose file came after the month of the sale but doesn't call it
    closed. Missing values and dates that don't parse never cause an issue.
    """
    def latest(feed: DataFrame, side: str) -> DataFrame:
        narrow = feed.where(F.col("ListingKey").isNotNull()).select("ListingKey", "MlsStatus", "ClosePrice", "CloseDate", *LOAD_ORDER)
        return dedup.dedup_keep_last(narrow).select(
            "ListingKey", F.col("MlsStatus").alias(f"{side}_status"), F.col("ClosePrice").alias(f"{side}_price"),
            parse_iso_date(F.col("CloseDate")).alias(f"{side}_date"), F.col("SourceFile").alias(f"{side}_file"))

    periods = files.select(F.col("file_path").alias("listing_file"), "period")
    both = latest(listings, "listing").join(latest(sales, "sale"), "ListingKey", "full").join(periods, "listing_file", "left")
    listed, sold = F.col("listing_file").isNotNull(), F.col("sale_file").isNotNull()
    closed = flag(F.col("listing_status") == "Closed")
    issues = {
        "sale missing": closed & ~sold,
        "listing missing": sold & ~listed,
        "price differs": F.col("listing_price") != F.col("sale_price"),
        "date differs": F.col("listing_date") != F.col("sale_date"),
        "still open": listed & ~closed & (F.col("period") > month_label(F.col("sale_date"))),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in issues.items()]))
    return both.select("ListingKey", F.explode(found).alias("issue"), "listing_status", "listing_price", "sale_price",
                       "listing_file", "sale_file")


def reconcile_feeds(spark: SparkSession, root: str) -> DataFrame:
    return contradictions(read_feed(spark, root, "listing"), read_feed(spark, root, "sold"), read_extract_files(spark, root))


def _months(label: Column) -> Column:
    """Months since the year 0 of a ``yyyy-MM`` label."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


def complete_sales(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Sales reported per closing month, and how many to expect once the late reports are in.

    A sale counts where it was first reported. Factor ``k`` is how much a month's sales grow by the
    reports that come ``k`` months after it, measured over all months old enough to tell; a
    month's expected sales are those reported times the factors that still lie ahead of it.
    """
    known = clean.filter_property_type(sales).where(F.col("ListingKey").isNotNull()).select(
        "ListingKey", *LOAD_ORDER, month_label(parse_iso_date(F.col("CloseDate"))).alias("YrMo")).where("YrMo IS NOT NULL")
    known = known.join(files.select(F.col("file_path").alias("SourceFile"), "period"), "SourceFile")
    first = known.groupBy("ListingKey").agg(F.min(F.struct(*LOAD_ORDER, "YrMo", "period")).alias("sale")).select("sale.*")
    lag = F.greatest(_months(F.col("period")) - _months(F.col("YrMo")), F.lit(0))
    # From here on one row per closing month and lag: a few thousand, however many sales there are.
    counts = materialize(first.groupBy("YrMo", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"), F.max("period").alias("period")), "lags")
    age = (counts.agg(F.max(_months(F.col("period")))).scalar() - _months(F.col("YrMo"))).alias("age")
    aged = counts.select("YrMo", "lag", "n", age)
    steps = aged.where("age > 0").select("lag", "n", F.explode(F.sequence(F.lit(1), F.col("age"))).alias("k"))
    factors = steps.groupBy("k").agg(F.sum(F.when(F.col("lag") <= F.col("k"), F.col("n")).otherwise(0)).alias("later"),
                                     F.sum(F.when(F.col("lag") < F.col("k"), F.col("n")).otherwise(0)).alias("earlier"))
    growth = F.when(F.col("earlier") > 0, F.col("later") / F.col("earlier")).otherwise(1.0)
    ahead = factors.select((F.col("k") - 1).alias("age"), F.product(growth).over(Window.orderBy(F.desc("k"))).alias("ahead"))
    months = aged.groupBy("YrMo", F.greatest("age", F.lit(0)).alias("age")).agg(F.sum("n").alias("reported"))
    return months.join(ahead, "age", "left").select(
        "YrMo", "reported", (F.col("reported") * F.coalesce("ahead", F.lit(1.0))).alias("expected"))


def sales_completeness(spark: SparkSession, root: str) -> DataFrame:
    return complete_sales(read_feed(spark, root, "sold"), read_extract_files(spark, root))

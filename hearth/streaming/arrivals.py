"""Streaming jobs over the arrival times of feed files.

A feed row arrives when its source file lands, as the register of landed files says; rows of files
that the register lacks never arrive. Both jobs keep their progress and state in the checkpoint
folder, append each result once through the file sink, and drop state that time has made useless.

* ``alert_silent_listings``: open listings that no file has mentioned for a while.
* ``match_listing_sales``: listings paired with their sales, whichever arrives first.

Files must be landed in order of arrival. A run takes everything that has landed since the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.streaming.jobs import _run

ARRIVAL = "landed_at"
OPEN_STATUSES = ("Active", "ComingSoon", "ActiveUnderContract", "Pending")
#: Days of silence that raise an alert, and days between a listing and a sale that belong together.
SILENT_DAYS, MATCH_DAYS = 60, 365

_ROW_FIELDS = {"ListingKey": T.LongType(), "SourceFile": T.StringType(), "SourceLine": T.IntegerType()}
_STATUS = {"MlsStatus": T.StringType()}


def arriving_rows(spark: SparkSession, landing: str, fields: dict[str, T.DataType], files: DataFrame, late_by: str) -> DataFrame:
    """Stream the named fields of landed feed rows with the time at which their file arrived.

    ``files`` holds ``file_path`` and ``landed_at``; a path listed twice counts from its first
    arrival. ``late_by`` is how far behind the newest arrival a file may still be landed.
    """
    arrivals = (files.where(F.col(ARRIVAL).isNotNull())
                .groupBy(F.col("file_path").alias("SourceFile")).agg(F.min(ARRIVAL).alias(ARRIVAL)))
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    return rows.join(arrivals, "SourceFile").withWatermark(ARRIVAL, late_by)


def silent_listings(arrived: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """One row per listing and arrival that no other followed within ``days``, if it was then open.

    Arrivals of a key at most ``days`` apart form one session, which ends when the silence has
    lasted long enough; an arrival at that very moment still belongs to it. On a stream the alert is
    raised as soon as any file arrives that late. The status is that of the session's last row in
    load order. Rows without a key raise no alert, but their arrival moves time on.
    """
    session = F.session_window(ARRIVAL, f"{24 * days} hours")
    # The key's null check sits inside the aggregate: as a filter it would run before the watermark
    # and hide those arrivals from it.
    status = F.when(F.col("ListingKey").isNotNull(), F.col("MlsStatus"))
    last = F.max_by(F.struct(status.alias("MlsStatus"), "SourceFile"), F.struct(ARRIVAL, "SourceFile", "SourceLine"))
    return (arrived.groupBy("ListingKey", session).agg(F.max(ARRIVAL).alias("last_landed_at"), last.alias("last"))
            .where(F.col("last.MlsStatus").isin(*OPEN_STATUSES))
            .select("ListingKey", "last_landed_at", F.col("session_window.end").alias("alert_at"), "last.MlsStatus", "last.SourceFile"))


def listing_sales(listings: DataFrame, sales: DataFrame, days: int = MATCH_DAYS) -> DataFrame:
    """Pairs of a listing row and a sold row of one key that arrived at most ``days`` apart.

    A line delivered twice counts once. Rows without a key match nothing.
    """
    offers = (listings.where(F.col("ListingKey").isNotNull()).dropDuplicates()
              .select("ListingKey", F.col("SourceFile").alias("listing_file"), F.col("SourceLine").alias("listing_line"),
                      "MlsStatus", "ListPrice", F.col(ARRIVAL).alias("listed")))
    closings = (sales.where(F.col("ListingKey").isNotNull()).dropDuplicates()
                .select(F.col("ListingKey").alias("sold_key"), F.col("SourceFile").alias("sale_file"),
                        F.col("SourceLine").alias("sale_line"), "ClosePrice", "CloseDate", F.col(ARRIVAL).alias("sold")))
    reach = F.expr(f"INTERVAL '{24 * days}' HOUR")
    near = (F.col("sold") >= F.col("listed") - reach) & (F.col("sold") <= F.col("listed") + reach)
    return offers.join(closings, (F.col("ListingKey") == F.col("sold_key")) & near).select(
        "ListingKey", "listing_file", "listing_line", "sale_file", "sale_line",
        "MlsStatus", "ListPrice", "ClosePrice", "CloseDate", F.greatest("listed", "sold").alias("matched_at"))


def alert_silent_listings(spark: SparkSession, landing: str, files: DataFrame, out_dir: str, checkpoint: str,
                          days: int = SILENT_DAYS) -> None:
    """Append the alerts that have become due to ``out_dir``, then stop."""
    arrived = arriving_rows(spark, landing, _ROW_FIELDS | _STATUS, files, "0 seconds")
    _append(silent_listings(arrived, days), out_dir, checkpoint)


def match_listing_sales(spark: SparkSession, listing_landing: str, sold_landing: str, files: DataFrame, out_dir: str,
                        checkpoint: str, days: int = MATCH_DAYS, late_by: str = "1 day") -> None:
    """Append the pairs completed by newly landed rows of either feed to ``out_dir``, then stop.

    State holds the rows of the last ``days`` and ``late_by`` only; the feed that lags behind decides.
    """
    offers = _ROW_FIELDS | _STATUS | {"ListPrice": T.DoubleType()}
    closings = _ROW_FIELDS | {"ClosePrice": T.DoubleType(), "CloseDate": T.StringType()}
    pairs = listing_sales(arriving_rows(spark, listing_landing, offers, files, late_by),
                          arriving_rows(spark, sold_landing, closings, files, late_by), days)
    _append(pairs, out_dir, checkpoint)


def _append(rows: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run(rows.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)

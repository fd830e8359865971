"""Jobs that write tables for the BI tool and the residential extracts.

Each job writes into a fresh folder under the session's shared working folder (see
``hearth.sources.storage.work_dir``) unless given an explicit output folder, and returns a
manifest of what it wrote, read back from the written files.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean, stack
from hearth.plans import listing as listing_jobs
from hearth.plans import sold as sold_jobs
from hearth.sources import sinks
from hearth.sources.storage import new_path
from hearth.sources.tables import FEEDS, read_feed, read_rates, with_feed

log = logging.getLogger(__name__)


def _manifest(spark: SparkSession, written: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per written table: name, folder, rows and columns counted from the files."""
    parts = []
    for name, path, df in written:
        back = sinks.read_csv_table(spark, path, sinks.csv_ready(df).schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows",
            F.lit(len(back.columns)).alias("columns")))
    return stack.union_by_name(parts)


def residential_extract_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return with_feed(clean.filter_property_type(read_feed(spark, root, feed)), feed)


def residential_extract(spark: SparkSession, root: str) -> DataFrame:
    """Residential rows of each feed, each written as its own CSV table with a header.

    Returns both feeds' residential rows, labelled with ``feed``. The row and column counts
    before and after the filter are logged.
    """
    out_dir = new_path(spark, "residential")
    parts = []
    for feed in FEEDS:
        raw = read_feed(spark, root, feed)
        rows = residential_extract_rows(spark, root, feed)
        sinks.write_csv_table(rows, os.path.join(out_dir, feed))
        kept = F.count_if(F.col("PropertyType") == "Residential")
        before, after = raw.agg(F.count(F.lit(1)), kept).first()
        log.info("%s: %d rows and %d columns loaded, %d rows and %d columns written to %s",
                 feed, before, len(raw.columns), after, len(rows.columns), out_dir)
        parts.append(rows)
    return stack.union_by_name(parts)


def export_bi_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the final cleaned sales and listings as header-first CSV tables for the BI tool."""
    out_dir = out_dir or new_path(spark, "bi")
    rates = read_rates(spark, root)
    tables = [("sold_flagged", sold_jobs.sold_flagged_rows(read_feed(spark, root, "sold"), rates)),
              ("listing_clean", listing_jobs.listing_clean_rows(read_feed(spark, root, "listing"), rates))]
    written = []
    for name, df in tables:
        path = sinks.write_csv_table(df, os.path.join(out_dir, name))
        written.append((name, path, df))
    return _manifest(spark, written)

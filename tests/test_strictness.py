"""Bad input stops a job instead of shrinking or changing its result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hearth.operators import clean, features
from hearth.plans import listing, sold
from hearth.sources import sinks
from hearth.sources.storage import new_path


@pytest.mark.parametrize("feed, prepare, date", [("sold_feed", sold.prepare_sold, "CloseDate"),
                                                 ("listing_feed", listing.prepare_listing, "CloseDate")])
def test_bad_date_on_a_row_without_key_fails(spark, data_dir, feed, prepare, date):
    root = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{root}/{feed}.parquet")
    bad = (rows.where("PropertyType = 'Residential'").limit(1)
           .withColumn("ListingKey", F.lit(None).cast("long")).withColumn(date, F.lit("TBD")))
    with pytest.raises(ValueError, match="CloseDate"):
        prepare(rows.unionByName(bad), spark.read.parquet(f"{root}/mortgage_rates.parquet"))


def test_audit_finds_sparse_columns(spark):
    df = spark.createDataFrame([(i, i if i < 1 else None, "2024-01-02") for i in range(11)],
                               "a int, b int, CloseDate string")
    assert clean.audit_columns(df) == ["b"]


def test_days_between_text_moments_round_down(spark):
    df = spark.createDataFrame([("2024-01-02T12:00:00", "2024-01-02T00:00:00", "2024-01-04")],
                               "ListingContractDate string, PurchaseContractDate string, CloseDate string")
    row = features.stage_days(df).first()
    assert (row.ListingToContractDays, row.ContractToCloseDays) == (-1, 2)


def test_damaged_commit_markers_stop_the_next_batch(spark):
    table = new_path(spark, "damaged")
    assert sinks.current_table(spark, table) is None
    sinks.replace_table(spark.range(3), table, version=0)
    folder = f"{table}/commits/v=0".removeprefix("file:")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"damaged")
        elif name.endswith(".crc"):
            os.remove(f"{folder}/{name}")
    with pytest.raises(Exception, match="(?i)parquet|footer|corrupt"):
        sinks.current_table(spark, table)

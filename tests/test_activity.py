"""Activity reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from hearth.operators.dedup import find_duplicates
from hearth.plans.activity import office_shares, price_changes, supply_by_month
from hearth.sources.sinks import publish


def test_price_changes(spark):
    rows = [(1, "f1", 2, 100.0), (1, "f2", 2, 100.0), (1, "f3", 2, 80.0), (1, "f3", 2, 80.0), (1, "f4", 2, 120.0),
            (1, "f5", 2, 0.0), (2, "f1", 3, 50.0), (None, "f1", 4, 1.0), (None, "f2", 4, 2.0)]
    table = spark.createDataFrame([(*r, "Active", "Residential") for r in rows],
                                  "ListingKey long, SourceFile string, SourceLine int, ListPrice double, MlsStatus string, PropertyType string")
    found = price_changes(table).orderBy("change_no").collect()
    assert [tuple(r) for r in found] == [
        (1, "f3", 2, "Active", 100.0, 80.0, -20.0, 1, -20.0), (1, "f4", 2, "Active", 80.0, 120.0, 50.0, 2, 20.0)]


def test_supply(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    rows = [("A", "Active", day(1, 5), None, None, day(1, 6)), ("A", "Closed", day(1, 31), day(2, 9), day(3, 1), None),
            ("A", "Expired", day(2, 1), None, None, day(2, 20)), ("A", "Closed", day(2, 1), None, None, None),
            ("B", "Active", day(3, 1), None, None, None), (None, "Active", day(6, 1), None, None, None)]
    table = spark.createDataFrame(rows, "CountyOrParish string, MlsStatus string, ListingContractDate timestamp_ntz, "
                                  "PurchaseContractDate timestamp_ntz, CloseDate timestamp_ntz, ContractStatusChangeDate timestamp_ntz")
    found = {(r[0], r[1]): tuple(r)[2:] for r in supply_by_month(table).collect()}
    assert found == {("A", "2024-01"): (2, 0, None), ("A", "2024-02"): (1, 0, None), ("A", "2024-03"): (1, 1, 1.0),
                     ("B", "2024-01"): (0, 0, None), ("B", "2024-02"): (0, 0, None), ("B", "2024-03"): (1, 0, None)}


def test_office_shares(spark):
    rows = [("A", 2024, 60.0, "x", "x"), ("A", 2024, 40.0, "y", None), ("A", 2024, 40.0, "z", None), (None, 2024, 1.0, "x", "y")]
    table = spark.createDataFrame(rows, "CountyOrParish string, Year int, ClosePrice double, ListOfficeName string, BuyerOfficeName string")
    found = sorted(tuple(r)[2:] for r in office_shares(table).collect())
    assert found == [("x", 1, 1, 120.0, 0.6, 1), ("y", 1, 0, 40.0, 0.2, 2), ("z", 1, 0, 40.0, 0.2, 2)]


def test_null_keys_repeat_without_a_join(spark):
    rows = [(None, "f", 1), (None, "f", 2), (None, "f", 2), (5, "f", 3), (5, "f", 3), (6, "f", 4)]
    table = spark.createDataFrame(rows, "ListingKey long, SourceFile string, SourceLine int")
    assert sorted(map(str, (tuple(r) for r in find_duplicates(table).collect()))) == sorted(map(str, [(None, "f", 2), (None, "f", 2), (5, "f", 3)]))


def test_published_rows_are_also_csv(spark, caplog):
    with caplog.at_level("INFO"):
        rows = publish(spark.createDataFrame([(1, "a,b"), (2, None)], "k int, t string"), "sample")
    path = caplog.messages[-1].split(" written to ")[1]
    back = spark.read.option("header", True).csv(path)
    assert rows.count() == back.count() == 2 and back.columns == ["k", "t"]
    assert {r.t for r in back.collect()} == {"a,b", None}

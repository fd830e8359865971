"""Jobs over arrival times on a few made-up rows, landed in two steps with a restart between them."""

from datetime import datetime, timedelta

from hearth.sources.storage import new_path
from hearth.streaming import arrivals

START = datetime(2024, 1, 1)
DAYS = {"a": 0, "b": 60, "c": 121, "d": 181, "e": 366, "f": None}
LISTING = "ListingKey long, MlsStatus string, ListPrice double, SourceFile string, SourceLine int"
SOLD = "ListingKey long, ClosePrice double, CloseDate string, SourceFile string, SourceLine int"


def register(spark):
    rows = [(name, None if day is None else START + timedelta(days=day)) for name, day in DAYS.items()]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp")


def land(spark, rows, schema, folder, step):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{step}")


def test_alerts_are_raised_once_when_due(spark):
    landing, out, checkpoint = (new_path(spark, name) for name in ("landing", "alerts", "checkpoint"))
    first = [
        (1, "Active", 1.0, "a", 2), (1, "Pending", 1.0, "b", 2),  # the second comes just in time
        (2, "Active", 1.0, "a", 3), (2, "Closed", 1.0, "a", 4),  # closed by the file's last row
        (3, "Active", 1.0, "a", 5), (3, "Active", 1.0, "a", 5),  # a line delivered twice
        (4, "active", 1.0, "a", 6), (None, "Active", 1.0, "a", 7), (7, "Active", 1.0, "f", 2),
    ]
    second = [(3, "ComingSoon", 1.0, "c", 2), (None, "Active", 1.0, "d", 2), (5, "Active", 1.0, "d", 3)]
    found = []
    for step, rows in enumerate((first, second)):
        land(spark, rows, LISTING, landing, step)
        arrivals.alert_silent_listings(spark, landing, register(spark), out, checkpoint)
        found.append(sorted((r.ListingKey, (r.last_landed_at - START).days, (r.alert_at - START).days, r.MlsStatus, r.SourceFile)
                            for r in spark.read.parquet(out).collect()))
    early = [(3, 0, 60, "Active", "a")]
    assert found == [early, sorted([*early, (1, 60, 120, "Pending", "b"), (3, 121, 181, "ComingSoon", "c")])]


def test_pairs_need_one_key_and_near_arrivals(spark):
    listings, sales, out, checkpoint = (new_path(spark, name) for name in ("listings", "sales", "pairs", "checkpoint"))
    steps = [
        ([(1, "Active", 9.0, "a", 2), (1, "Active", 9.0, "a", 2), (2, None, None, "a", 3), (None, "Active", 1.0, "a", 4)],
         [(3, 5.0, "2024-01-01", "a", 2), (None, 5.0, None, "a", 3)]),
        ([(1, "Closed", 9.0, "b", 2), (3, "Closed", 7.0, "b", 3)],
         [(1, 8.0, "TBD", "e", 2), (2, 8.0, None, "d", 2), (2, 8.5, None, "d", 3)]),
    ]
    found = []
    for step, (offers, closings) in enumerate(steps):
        land(spark, offers, LISTING, listings, step)
        land(spark, closings, SOLD, sales, step)
        arrivals.match_listing_sales(spark, listings, sales, register(spark), out, checkpoint)
        found.append(sorted((r.ListingKey, r.listing_file, r.listing_line, r.sale_file, r.sale_line, (r.matched_at - START).days)
                            for r in spark.read.parquet(out).collect()))
    # The first listing arrived 366 days before its sale, a day too many.
    assert found == [[], [(1, "b", 2, "e", 2, 366), (2, "a", 3, "d", 2, 181), (2, "a", 3, "d", 3, 181), (3, "b", 3, "a", 2, 60)]]

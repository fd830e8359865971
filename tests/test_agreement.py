"""Feed checks and relisted homes against direct computations over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from hearth.plans.agreement import complete_sales, contradictions
from hearth.plans.relisted import find_relisted

FEED = "ListingKey long, MlsStatus string, ClosePrice double, CloseDate string, SourceFile string, SourceLine int"
FILES = "file_path string, period string"


def test_feeds_that_contradict_each_other(spark):
    listings = [
        (1, "Closed", 5.0, "2024-01-05", "a", 1), (2, "Closed", 5.0, "2024-01-05", "a", 2), (3, "Pending", None, None, "a", 3),
        (3, "Active", None, None, "b", 1), (5, "Pending", None, "TBD", "a", 5), (6, "closed", 7.0, "2024-01-06", "x", 1),
        (None, "Closed", 1.0, None, "a", 7)]
    sales = [(1, "Closed", 5.0, "2024-01-05", "s", 1), (3, "Closed", 9.0, "2024-01-31", "s", 2), (4, "Closed", 9.0, None, "s", 3),
             (5, "Closed", 9.0, "2024-01-31", "s", 4), (6, "Closed", 8.0, "2024-01-07", "s", 5), (None, "Closed", 1.0, None, "s", 6)]
    found = contradictions(spark.createDataFrame(listings, FEED), spark.createDataFrame(sales, FEED),
                           spark.createDataFrame([("a", "2024-01"), ("b", "2024-02"), ("s", "2024-02")], FILES))
    assert {tuple(r) for r in found.collect()} == {
        (2, "sale missing", "Closed", 5.0, None, "a", None), (4, "listing missing", None, None, 9.0, None, "s"),
        (3, "still open", "Active", None, 9.0, "b", "s"), (6, "price differs", "closed", 7.0, 8.0, "x", "s"),
        (6, "date differs", "closed", 7.0, 8.0, "x", "s")}


def test_expected_sales_of_recent_months(spark):
    pick = random.Random(4)
    label = lambda m: f"{m // 12}-{m % 12 + 1:02d}"
    start = 2023 * 12
    files = [(f"f{m - start:02d}", label(m)) for m in range(start, start + 9)]
    rows = [(pick.choice([None, *range(200)]), pick.choice(["Residential"] * 9 + ["Land"]), pick.choice([f"{label(start + pick.randrange(-2, 11))}-03"] * 9 + ["TBD"]),
             f"f{pick.randrange(10):02d}", line) for line in range(400)]
    first = {}
    for key, kind, date, file, line in sorted(rows, key=lambda r: r[3:]):
        if key is not None and kind == "Residential" and date != "TBD" and file in dict(files):
            first.setdefault(key, (int(date[:4]) * 12 + int(date[5:7]) - 1, start + int(file[1:])))
    lags = [(m, max(f - m, 0)) for m, f in first.values()]
    latest = max(f for _, f in first.values())

    def factor(k):
        old = [lag for m, lag in lags if latest - m >= k]
        return sum(lag <= k for lag in old) / sum(lag < k for lag in old) if any(lag < k for lag in old) else 1

    sales = spark.createDataFrame(rows + rows[:50], "ListingKey long, PropertyType string, CloseDate string, SourceFile string, SourceLine int")
    found = {r.YrMo: (r.reported, r.expected) for r in complete_sales(sales, spark.createDataFrame(files, FILES)).collect()}
    reported = Counter(m for m, _ in lags)
    assert found == {label(m): (n, pytest.approx(n * math.prod(factor(k) for k in range(1, 30) if k > latest - m))) for m, n in reported.items()}


def test_relisted_homes_are_those_of_all_pairs(spark):
    pick = random.Random(5)
    rows = []
    for key in range(500):
        place = pick.randrange(12)
        rows.append((pick.choice([None, *[key] * 30]), pick.choice(["Active", "Closed"]), float(key), pick.choice(["Condo", None, "House", "House"]),
                     3.0, pick.choice([2.0, 2.0, None]), pick.choice([None, 1990.0, 1990.0, 2001.0]), pick.choice([1000.0, 1015.0, 1020.0, 1021.0, 1040.0]),
                     pick.choice([None, 0.0, *[34 + place * 0.0003 + pick.uniform(0, 0.0005)] * 30]), -118 + pick.uniform(0, 0.0012),
                     pick.choice([None, *[dt.datetime(2024, 1, 1) + dt.timedelta(pick.randrange(60))] * 30])))

    def metres(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in row[8:10]] for row in (a, b)]
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))

    def same(a, b):
        return (None not in a[3:6] and a[3:6] == b[3:6] and (None in (a[6], b[6]) or a[6] == b[6])
                and abs(a[7] - b[7]) <= 0.02 * max(a[7], b[7]) and metres(a, b) <= 50)

    known = [r for r in rows if r[0] is not None and r[8] and r[10]]
    expected = {}
    for a in known:
        earlier = [b for b in known if b[10] < a[10] and same(a, b)]
        if earlier:
            b = max(earlier, key=lambda r: (r[10], r[0]))
            expected[a[0]] = (a[2], b[0], b[1], b[2], (a[10] - b[10]).days)
    homes = spark.createDataFrame(rows, "ListingKey long, MlsStatus string, ListPrice double, PropertySubType string, BedroomsTotal double, "
                                  "BathroomsTotalInteger double, YearBuilt double, LivingArea double, Latitude double, Longitude double, "
                                  "ListingContractDate timestamp_ntz")
    found = find_relisted(homes).collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in found} == expected

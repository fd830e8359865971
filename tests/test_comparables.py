"""Comparable sales against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest

from hearth.plans.comparables import estimate_prices

HOMES = ("ListingKey long, City string, ListPrice double, PropertySubType string, LivingArea double, ListingContractDate timestamp_ntz, "
         "CloseDate timestamp_ntz, PricePerSqFt double, Latitude double, Longitude double")


def kilometres(a, b):
    x, y = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in (map(math.radians, h[8:]) for h in (a, b)))
    return 6371 * 2 * math.asin(math.dist(x, y) / 2)


def is_comparable(home, sale):
    return (home[0] != sale[0] and home[3] is not None and home[3] == sale[3] and 4 * home[4] <= 5 * sale[4] <= 6 * home[4]
            and 1 <= (home[5] - sale[6]).days <= 365 and None not in home[8:] + sale[8:] and kilometres(home, sale) <= 2)


def test_estimates_match_all_pairs(spark):
    pick = random.Random(3)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(pick.randrange(500))

    def home(key):
        lat, lon = pick.choice([(34.0, -118.2), (60.0, 180.0), (0.0, 0.0)])
        lat, lon = lat + pick.uniform(-0.03, 0.03), lon + pick.uniform(-0.04, 0.04)
        place = (lat, lon - 360 if lon > 180 else lon) if key % 20 else (None, None)
        return (key, "A", 1.0, pick.choice(["Condo", "House", None]), float(pick.randrange(800, 1500, 50)), day(), day(), pick.uniform(100, 900), *place)

    homes, sales = [home(k) for k in range(150)], [home(k) for k in range(100, 1500)]
    found = estimate_prices(spark.createDataFrame(homes, HOMES), spark.createDataFrame(sales, HOMES)).collect()
    assert len(found) == len(homes) and any(r.comparables > 2 for r in found)
    for row, subject in zip(sorted(found), homes):
        prices = [s[7] for s in sales if is_comparable(subject, s)]
        middle = median(prices) if prices else None
        assert (row.ListingKey, row.comparables) == (subject[0], len(prices))
        assert (row.median_price_per_sqft, row.estimated_price) == ((pytest.approx(middle), pytest.approx(middle * subject[4])) if prices else (None, None))


def test_sales_of_one_place_are_spread_by_age(spark):
    """Sales meet listings by period too, so one dense cell isn't one join key."""
    day = dt.datetime(2024, 6, 1)
    home = (1, "A", 1.0, "Condo", 1000.0, day, day, 500.0, 34.0, -118.0)
    sales = [(k, *home[1:6], day - dt.timedelta(k), float(k), 34.0, -118.0) for k in range(2, 1500)]
    found = estimate_prices(spark.createDataFrame([home], HOMES), spark.createDataFrame(sales, HOMES))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_period" in next(line for line in plan.splitlines() if "Join Inner" in line)
    assert (found.first().comparables, found.first().median_price_per_sqft) == (364, 183.5)

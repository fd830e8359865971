"""Market analysis jobs against direct computations over small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from hearth.operators.quadtree import split_cells
from hearth.plans import analysis

near = lambda x: None if x is None else pytest.approx(x, rel=1e-9)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_rate_in_force_on_the_day(spark):
    day = lambda n: dt.date(2024, 1, 4) + dt.timedelta(n)
    readings = [(day(0), 5.0), (day(7), None), (day(14), 6.0), (day(21), 7.0), (day(28), None)]
    signed = [None, *(dt.datetime.combine(day(n), dt.time(h)) for n in (-3, 0, 6, 7, 13, 14, 20, 21, 400) for h in (0, 23))]
    sales = table(spark, [(k, d, 1.0) for k, d in enumerate(signed)],
                  "ListingKey long, PurchaseContractDate timestamp_ntz, rate_30yr_fixed double")
    found = analysis.contract_rates(sales, table(spark, readings, "observation_date date, MORTGAGE30US double")).collect()
    assert len(found) == len(signed)
    for row in found:
        when = signed[row.ListingKey]
        known = [r for r in readings if when and r[1] is not None and r[0] <= when.date()]
        assert (row.rate_date, row.contract_rate) == (known[-1] if known else (None, None))


HOMES = ("CountyOrParish string, YrMo string, Year int, ClosePrice double, LivingArea double, YearBuilt double, "
         "BedroomsTotal double, BathroomsTotalInteger double")


def homes(count, pick, baths=lambda pick: float(pick.randrange(1, 4))):
    rows = []
    for _ in range(count):
        year = pick.choice([2023, 2024])
        rows.append((pick.choice("ABC"), f"{year}-0{pick.randrange(1, 5)}", year, pick.uniform(1e5, 2e6), pick.uniform(500, 5000),
                     float(pick.randrange(1950, 2025)), float(pick.randrange(1, 6)), baths(pick)))
    return rows


def test_price_index_is_the_least_squares_fit(spark):
    rows = homes(300, random.Random(1))
    cells = sorted({r[:2] for r in rows})
    x = np.array([[math.log(r[4]), r[2] - r[5], r[6], r[7]] for r in rows])
    design = np.hstack([np.array([[r[:2] == c for c in cells] for r in rows], float), x])
    fit = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0]
    price = {c: math.exp(e + fit[len(cells):] @ x.mean(0)) for c, e in zip(cells, fit)}
    found = {(r[0], r[1]): r for r in analysis.index_prices(table(spark, rows, HOMES)).collect()}
    assert sorted(found) == cells
    for cell, row in found.items():
        first = price[min(c for c in cells if c[0] == cell[0])]
        assert row.sales == sum(r[:2] == cell for r in rows)
        assert (row.adjusted_price, row.price_index) == (pytest.approx(price[cell], rel=1e-7), pytest.approx(100 * price[cell] / first, rel=1e-7))
    # Another unit of area changes nothing.
    metric = {(r[0], r[1]): r.price_index for r in analysis.index_prices(
        table(spark, [(*r[:4], r[4] * 0.0929, *r[5:]) for r in rows], HOMES)).collect()}
    assert all(metric[c] == pytest.approx(r.price_index, rel=1e-7) for c, r in found.items())


@pytest.mark.parametrize("rows", [
    homes(60, random.Random(2), baths=lambda pick: 2.0),
    [(*r[:7], 3 * r[6] + 1) for r in homes(60, random.Random(3))],
    homes(1, random.Random(4)),
])
def test_price_index_without_a_single_fit_is_null(spark, rows):
    found = analysis.index_prices(table(spark, rows, HOMES)).collect()
    assert found and all(r.sales and r.adjusted_price is None and r.price_index is None for r in found)


def test_unsold_share(spark):
    pick = random.Random(5)
    status = ["Active", "Pending", "Closed", "Expired", "ActiveUnderContract", "closed"]
    rows = [(pick.choice(["A", "B", None]), pick.choice([None, -1.0, *map(float, range(12))]), pick.choice(status)) for _ in range(200)]
    rows += [("C", 5.0, "Closed"), ("D", 5.0, "Active")]
    expected = []
    for county in "ABCD":
        own, share = [r for r in rows if r[0] == county and r[1] is not None and r[1] >= 0], 1.0
        for days in sorted({r[1] for r in own}):
            risk, sold = sum(r[1] >= days for r in own), sum(r[1] == days and r[2] in analysis.FOUND_BUYER for r in own)
            if sold:
                share *= 1 - sold / risk
                expected.append((county, days, risk, sold, near(share)))
    found = analysis.buyer_curve(table(spark, rows, "CountyOrParish string, DaysOnMarket double, MlsStatus string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_totals_of_every_level(spark):
    pick = random.Random(6)
    rows = [(pick.choice(["CA", "ca", None]), pick.choice(["X", None]), pick.choice(["1", "2", None]), float(pick.randrange(100, 120)),
             pick.uniform(1, 9), pick.choice([None, 3.0, 8.0])) for _ in range(80)]
    groups = defaultdict(list)
    for r in rows:
        for level, depth in (("all", 0), ("state", 1), ("county", 2), ("area", 3)):
            groups[(level, *r[:depth], *[None] * (3 - depth))].append(r[3:])
    found = analysis.total_sales(table(spark, rows, "StateOrProvince string, CountyOrParish string, MLSAreaMajor string, "
                                                    "ClosePrice double, PricePerSqFt double, DaysOnMarket double")).collect()
    assert len(found) == len(groups)
    for row in found:
        prices, per_foot, days = zip(*groups[tuple(row[:4])])
        days = [d for d in days if d is not None]
        assert tuple(row[4:]) == (len(prices), near(sum(prices)), near(median(prices)), near(median(per_foot)), near(mean(days)) if days else None)


def cells_of(places, most_rows, most_splits):
    """Cells by splitting one by one."""
    open_, done = [((-90.0, -180.0, 90.0, 180.0), 0, places)], {}
    while open_:
        (south, west, north, east), depth, held = open_.pop()
        if len(held) <= most_rows or depth == most_splits:
            done.update({(south, west, north, east): held} if held else {})
            continue
        y, x = (south + north) / 2, (west + east) / 2
        for a, b in ((south, y), (y, north)):
            for c, d in ((west, x), (x, east)):
                part = [p for p in held if a <= p[0] < b + (b == p[0] == 90) and c <= p[1] < d + (d == p[1] == 180)]
                open_.append(((a, c, b, d), depth + 1, part))
    return done


@pytest.mark.parametrize("most_splits", [24, 5])
def test_cells_split_where_many_rows_are(spark, most_splits):
    pick = random.Random(7)
    edge = 180 * 12345 / 2**15 - 90
    places = [(34 + pick.gauss(0, 0.1), -118 + pick.gauss(0, 0.1)) for _ in range(300)]
    places += [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (90.0, -180.0), (edge, 1.0), (math.nextafter(edge, -90), 1.0), (edge, 1.0)]
    places += [(33.5, -117.5)] * 20 + [(math.nextafter(34.0, 0), -118.0)] * 7
    off = [(None, 1.0), (91.0, 0.0), (0.0, None), (0.0, -180.5)]
    found = split_cells(table(spark, places + off, "Latitude double, Longitude double"), 10, most_splits).collect()
    held = defaultdict(list)
    for r in found:
        held[r.south, r.west, r.north, r.east].append((r.Latitude, r.Longitude))
    expected = cells_of(places, 10, most_splits)
    assert {k: sorted(v) for k, v in held.items()} == {k: sorted(v) for k, v in expected.items()}


def test_influence_solves_its_equation(spark):
    pick = random.Random(8)
    names = ["a", "b", "c", "d", "e", "A", "idle", None]
    votes = [(pick.choice(names[:6] + [None]), pick.choice(names)) for _ in range(60)]
    found = analysis.rank_offices(table(spark, votes, "ListOfficeName string, BuyerOfficeName string")).collect()
    votes = [v for v in votes if None not in v and v[0] != v[1]]
    nodes, given, got = sorted({x for v in votes for x in v}), Counter(v[0] for v in votes), Counter(v[1] for v in votes)
    size = len(nodes)
    flow = np.full((size, size), 0.0)
    for j, voter in enumerate(nodes):
        for i, choice in enumerate(nodes):
            flow[i, j] = votes.count((voter, choice)) / given[voter] if given[voter] else 1 / size
    exact = np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15 / size))
    assert sorted(map(tuple, found)) == [(n, given[n], got[n], pytest.approx(x, rel=1e-4)) for n, x in zip(nodes, exact)]
    assert analysis.rank_offices(table(spark, [], "ListOfficeName string, BuyerOfficeName string")).count() == 0


def test_rolling_medians_rank(spark):
    pick = random.Random(9)
    months = [f"{y}-{m:02}" for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows = [("big", pick.choice(months[3:30]), float(pick.randrange(10**6)), pick.uniform(1, 9)) for _ in range(60_000)]
    rows += [("small", "2021-02", 5.0, 1.0), ("small", "2022-01", 7.0, 2.0), ("late", "2023-12", 1.0, 1.0), (None, "2020-01", 1.0, 1.0)]
    found = analysis.yearly_medians(table(spark, rows, "CountyOrParish string, YrMo string, ClosePrice double, PricePerSqFt double")).collect()
    by_month = defaultdict(list)
    for county, month, *prices in rows:
        by_month[county, month].append(prices)
    expected = {}
    months = months[1:]
    for county in ("big", "small", "late"):
        for i, month in enumerate(months):
            held = [p for m in months[max(0, i - 11): i + 1] for p in by_month.get((county, m), [])]
            if held:
                expected[county, month] = held
    assert {(r.CountyOrParish, r.YrMo): r.sales for r in found} == {k: len(v) for k, v in expected.items()}
    for r in found:
        for column, value in enumerate((r.median_close_price, r.median_price_per_sqft)):
            ordered = sorted(p[column] for p in expected[r.CountyOrParish, r.YrMo])
            assert value in ordered
            first, last, middle = ordered.index(value) + 1, len(ordered) - ordered[::-1].index(value), (len(ordered) + 1) / 2
            allowed = max(1, 0.01 * len(ordered))
            assert first - allowed <= middle <= last + allowed

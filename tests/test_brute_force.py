"""Jobs without reference SQL, checked against straightforward Python over the same tables."""

from __future__ import annotations

import csv
import io
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from hearth.functions import NULL_TOKENS
from hearth.plans import feeds, reports, sold

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def python_parse(root):
    """Records and bad files of the landed extracts, parsed with Python's csv module."""
    lines = pdf(root, "extract_lines").sort_values(["file_path", "line_no"])
    records, bad = [], {}
    for path, group in lines.groupby("file_path"):
        text = "\n".join(group["line"])
        unclosed = text.count('"') % 2 == 1
        rows = list(csv.reader(io.StringIO(text, newline="")))
        header = rows[0]
        seen = Counter()
        names = []
        for h in header:
            names.append(h if seen[h] == 0 else f"{h}_{seen[h]}")
            seen[h] += 1
        data = [r for r in rows[1:] if r != []]
        longer = [i + 1 for i, r in enumerate(data) if len(r) > len(header)]
        if longer or unclosed:
            bad[path] = (longer[0] if longer else None, len(header))
            continue
        base = os.path.basename(path)
        feed = "sold" if base.startswith("CRMLSSold") else (
            "listing" if base.startswith("CRMLSListing") else None)
        for i, r in enumerate(data):
            rec = {"file_path": path, "feed": feed, "record_no": i + 1}
            for n, v in zip(names, r):
                rec[n] = None if v in NULL_TOKENS else v
            records.append(rec)
    return records, bad


def _number(text, integer):
    if text is None:
        return None
    t = text.strip()
    try:
        return int(t) if integer and t.lstrip("+-").isdigit() else (
            None if integer else (float(t) if t.replace(".", "", 1).lstrip("+-").isdigit() else None))
    except ValueError:
        return None


def test_profiles(spark, root):
    for feed, table in (("listing", "listing_feed"), ("sold", "sold_feed")):
        raw = pdf(root, table)
        res = raw[raw["PropertyType"] == "Residential"]
        prof = {r.column_name: r for r in reports.schema_profile(spark, root).collect()
                if r.feed == feed}
        assert [prof[c].position for c in raw.columns] == list(range(1, len(raw.columns) + 1))
        assert all(prof[c].non_null == raw[c].notna().sum() and prof[c].rows == len(raw)
                   for c in raw.columns)
        nulls = {r.column_name: r for r in reports.null_report(spark, root).collect()
                 if r.feed == feed}
        for c in res.columns:
            assert nulls[c].Counts == res[c].isna().sum()
            assert nulls[c].Percentage == pytest.approx(100 * res[c].isna().sum() / len(res))
        high = {r.column_name for r in reports.high_missing_columns(spark, root).collect()
                if r.feed == feed}
        assert high == {c for c in res.columns if 100 * res[c].isna().sum() / len(res) > 90}
        decisions = {r.column_name: r.kept for r in feeds.sparse_column_decisions(spark, root)
                     .collect() if r.feed == feed}
        assert decisions == {c: res[c].notna().sum() >= 0.1 * len(res) for c in res.columns}


def test_density_curve_exact(spark, root):
    got = defaultdict(dict)
    for r in reports.density_curve(spark, root).collect():
        got[(r.feed, r.column_name)][r.point] = (r.x, r.y)
    binned = defaultdict(dict)
    for r in reports.binned_density_curve(spark, root).collect():
        binned[(r.feed, r.column_name)][r.point] = r.y
    for feed, table in (("listing", "listing_feed"), ("sold", "sold_feed")):
        raw = pdf(root, table)
        res = raw[raw["PropertyType"] == "Residential"]
        for c in ["ClosePrice", "ListPrice", "LivingArea", "DaysOnMarket", "YearBuilt"]:
            v = res[c].dropna().to_numpy(dtype=float)
            n, s, lo, hi = len(v), v.std(ddof=1), v.min(), v.max()
            h = s * n ** (-0.2)
            xs = lo + np.arange(200) * (hi - lo) / 199
            ys = (np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1)
                  / (n * h * math.sqrt(2 * math.pi)) * n * (hi - lo) / 50)
            curve = got[(feed, c)]
            assert np.allclose([curve[i][0] for i in range(200)], xs)
            assert np.allclose([curve[i][1] for i in range(200)], ys, rtol=1e-9, atol=1e-12)
            approx = binned[(feed, c)]
            assert max(abs(approx[i] - ys[i]) for i in range(200)) <= 0.005 * ys.max()


def _within_rank(value, values, target_rank, tol):
    s = np.sort(values)
    ranks = np.nonzero(s == value)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target_rank)) <= tol


def test_approximate_medians_and_fences(spark, root):
    rows = sold.sold_flagged(spark, root).select("PropertySubType", "ClosePrice",
                                                 "PricePerSqFt").toPandas()
    exact = {r.PropertySubType: r for r in sold.sold_by_subtype(spark, root).collect()}
    approx = {r.PropertySubType: r for r in sold.approx_sold_by_subtype(spark, root).collect()}
    assert set(exact) == set(approx)
    for key, r in approx.items():
        assert r.ListingKey == exact[key].ListingKey
        assert r.DaysOnMarket == pytest.approx(exact[key].DaysOnMarket)
        group = rows[rows["PropertySubType"] == key]
        for c in ("ClosePrice", "PricePerSqFt"):
            v = group[c].dropna().to_numpy()
            if len(v):
                assert _within_rank(r[c], v, (len(v) + 1) / 2, max(1, 0.01 * len(v)))
    for r in reports.approx_iqr_bounds(spark, root).collect():
        if r.q1 is None:
            continue
        table = sold.sold_flagged if r.feed == "sold" else None
        if table is None:
            continue
        v = table(spark, root).select(r.column_name).toPandas()[r.column_name].dropna().to_numpy()
        for q, value in ((0.25, r.q1), (0.75, r.q3)):
            assert _within_rank(value, v, (len(v) - 1) * q + 1, max(1, 0.01 * len(v)))
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_load_rank_and_previews(spark, root):
    ranked = feeds.stack_listing_then_sold(spark, root).select(
        "load_rank", "SourceFile", "SourceLine", "ListPrice_1").toPandas()
    assert sorted(ranked["load_rank"]) == list(range(1, len(ranked) + 1))
    listing_n = len(pdf(root, "listing_feed"))
    ordered = ranked.sort_values("load_rank")
    assert ordered["ListPrice_1"].iloc[listing_n:].isna().all()
    first = ordered.iloc[:listing_n]
    assert list(zip(first["SourceFile"], first["SourceLine"])) == sorted(
        zip(first["SourceFile"], first["SourceLine"]))
    preview = feeds.feed_preview(spark, root).toPandas()
    for feed, table in (("listing", "listing_feed"), ("sold", "sold_feed")):
        want = pdf(root, table).sort_values(["SourceFile", "SourceLine"]).head(5)
        got = preview[preview["feed"] == feed]
        assert list(zip(got["SourceFile"], got["SourceLine"])) == list(
            zip(want["SourceFile"], want["SourceLine"]))


def test_duplicates_and_funnel(spark, root):
    dups = feeds.duplicate_listing_rows(spark, root).groupBy("feed").count().collect()
    for r in dups:
        table = pdf(root, f"{r.feed}_feed")
        assert r["count"] + table["ListingKey"].nunique(dropna=False) == len(table)
    funnel = {(r.feed, r.stage): (r.rows, r.columns) for r in reports.stage_funnel(spark, root).collect()}
    for feed in ("listing", "sold"):
        raw = pdf(root, f"{feed}_feed")
        res = raw[raw["PropertyType"] == "Residential"]
        assert funnel[(feed, "loaded")] == (len(raw), raw.shape[1])
        assert funnel[(feed, "residential")] == (len(res), raw.shape[1])
        kept = sum(res[c].notna().sum() >= 0.1 * len(res) for c in res.columns)
        assert funnel[(feed, "pruned")] == (len(res), kept)

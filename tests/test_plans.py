"""Physical plan shapes: broadcast rate join, map-side dedup limit, pruned scans, no Python."""

from __future__ import annotations

import os

import pytest

from hearth.plans import feeds, market, reports, sold

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rate_join_broadcasts_and_scans_are_pruned(spark, root, capsys):
    text = plan_text(feeds.feed_month_rate(spark, root), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<ListingKey:bigint,ListingContractDate:string,SourceFile:string," \
           "SourceLine:int>" in text


def test_dedup_limits_each_key_before_the_shuffle(spark, root, capsys):
    text = plan_text(feeds.latest_row_per_listing(spark, root), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_residential_filter_reaches_the_scan(spark, root, capsys):
    text = plan_text(reports.histogram_bins(spark, root), capsys)
    assert "PushedFilters: [IsNotNull(PropertyType), EqualTo(PropertyType,Residential)]" in text


@pytest.mark.parametrize("job", [sold.sold_flagged, sold.sold_by_city, market.market_metrics,
                                 reports.density_curve])
def test_no_python_in_plans(spark, root, capsys, job):
    text = plan_text(job(spark, root), capsys)
    assert not any(node in text for node in PYTHON_NODES)

"""Skew-safe exact quantiles agree with Spark's exact percentile."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators import quantiles
from hearth.operators.quantiles import exact_medians, exact_quantiles


def spark_percentiles(df, keys, columns, qs):
    out = {}
    aggs = [F.percentile(F.col(c), list(qs)).alias(c) for c in columns]
    for r in df.groupBy(*keys).agg(*aggs).collect():
        for c in columns:
            if r[c] is None:
                continue
            for q, v in zip(qs, r[c]):
                out[(tuple(r[k] for k in keys), c, q)] = v
    return out


def ours(df, keys, columns, qs, accuracy):
    return {(tuple(r[k] for k in keys), r.column_name, r.q): r.value
            for r in exact_quantiles(df, keys, columns, qs, accuracy).collect()}


@pytest.mark.parametrize("accuracy", [10, 1000, 100_000])
def test_hot_group_ties_and_nulls(spark, accuracy):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        v = float(rng.choice([1, 2, 2, 3, 5, 8])) if i % 7 == 0 else rng.random() * 1000
        rows.append((g, v if i % 11 else None, float(i % 5)))
    rows += [("one", 4.0, None), ("two", 1.0, 2.0), ("two", 3.0, None)]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    qs = (0.25, 0.5, 0.75)
    want = spark_percentiles(df, ["g"], ["v", "w"], qs)
    got = ours(df, ["g"], ["v", "w"], qs, accuracy)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_table_wide_and_real_columns(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "sold_feed.parquet"))
    cols = ["ClosePrice", "LotSizeArea", "YearBuilt", "DaysOnMarket"]
    for keys in ([], ["City"], ["ListOfficeName", "BuyerOfficeName"]):
        want = spark_percentiles(df, keys, cols, (0.25, 0.5, 0.75))
        got = ours(df, keys, cols, (0.25, 0.5, 0.75), 100_000)
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


def test_medians_are_wide(spark):
    df = spark.createDataFrame([("a", 1.0, 10.0), ("a", 2.0, None), ("b", None, 5.0)],
                               "g string, x double, y double")
    got = {r.g: (r.x, r.y) for r in exact_medians(df, ["g"], ["x", "y"]).collect()}
    assert got == {"a": (1.5, 10.0), "b": (None, 5.0)}


def test_sketches_of_many_groups_fit_a_task():
    """A task may hold the sketches of 128 groups at once, at about 40 bytes for each of their entries."""
    assert 128 * 40 * quantiles.ACCURACY <= 64 << 20

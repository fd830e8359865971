"""Hand-computed cases for the operators, on small tables built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators import clean, dedup, features, quality, segments, stack


def test_keep_last_row_then_required_fields(spark):
    df = spark.createDataFrame(
        [(1, "f1", 1, "A"), (1, "f2", 3, None), (None, "f1", 2, "B"), (None, "f2", 1, "C"),
         (2, "f1", 5, "D"), (2, "f1", 5, "D")],
        "ListingKey long, SourceFile string, SourceLine int, City string")
    last = dedup.dedup_keep_last(df)
    rows = {r.ListingKey: r for r in last.collect()}
    assert len(last.collect()) == 3
    assert rows[1].City is None and rows[None].City == "C" and rows[2].City == "D"
    assert [r.ListingKey for r in clean.drop_missing_required(last, ["City"]).collect()
            if r.ListingKey == 1] == []
    # Idempotent and independent of partitioning.
    again = dedup.dedup_keep_last(last.repartition(5))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, last.collect()), key=str)


def test_duplicates_law(spark):
    df = spark.createDataFrame(
        [(1, "f1", 1), (1, "f1", 1), (1, "f2", 1), (None, "f1", 3), (None, "f1", 4), (3, "f9", 9)],
        "ListingKey long, SourceFile string, SourceLine int")
    dups = dedup.find_duplicates(df)
    distinct_keys = df.select("ListingKey").distinct().count()
    assert dups.count() + distinct_keys == df.count()
    assert sorted((r.ListingKey, r.SourceFile, r.SourceLine) for r in dups.collect()
                  if r.ListingKey is not None) == [(1, "f1", 1), (1, "f2", 1)]


def test_duplicates_shuffle_whole_rows_by_key_only(spark, capsys):
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    df = spark.createDataFrame([(1, "f1", 1), (1, "f1", 1)], "ListingKey long, SourceFile string, SourceLine int")
    spark.conf.set(conf, "-1")
    try:
        dedup.find_duplicates(df).explain()
    finally:
        spark.conf.set(conf, before)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("struct(" in line for line in shuffles)


def test_fractional_median_fill(spark):
    df = spark.createDataFrame([(1990.0,), (1991.0,), (None,)], "YearBuilt double")
    assert [r.YearBuilt for r in clean.fill_median(df).collect()] == [1990.0, 1991.0, 1990.5]


def test_sparse_boundary(spark):
    rows = [(i if i < 2 else None, 1 if i == 0 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "a int, b int")
    report = {r.column_name: r for r in clean.sparse_column_report(df).collect()}
    assert report["a"].kept and not report["b"].kept
    assert clean.drop_sparse_columns(df).columns == ["a"]


def test_strict_dates_fail_and_coerce_to_null(spark):
    # Made-up date texts, including invalid ones, for the test.
    df = spark.createDataFrame([("2024-01-05",), ("TBD",), ("2023-02-30",), (None,)],
                               "CloseDate string")
    coerced = [r.CloseDate for r in clean.parse_dates_coerce(df).collect()]
    assert coerced == [dt.datetime(2024, 1, 5), None, None, None]
    with pytest.raises(Exception):
        clean.parse_dates_strict(df).collect()


def test_null_dates_never_flag(spark):
    df = spark.createDataFrame([("2024-01-10", None, "2024-02-01")],
                               "ListingContractDate string, PurchaseContractDate string, CloseDate string")
    r = quality.timeline_flags(quality.flag_contract_before_listing(df)).first()
    assert not r.purchase_after_close_flag and not r.contract_before_listing_flag
    assert not r.listing_after_close_flag


def test_timeline_variants(spark):
    df = spark.createDataFrame([("2024-01-10", "2024-01-05", "2024-02-01")],
                               "ListingContractDate string, PurchaseContractDate string, CloseDate string")
    assert not quality.flag_sold_timeline(df, "close").first().listing_after_close_flag
    assert quality.flag_sold_timeline(df, "contract").first().listing_after_close_flag


def test_state_rule(spark):
    df = spark.createDataFrame([("OR", "97201"), ("AZ", "85001"), (None, None), ("California", None),
                                ("ca", "85001")], "StateOrProvince string, PostalCode string")
    assert [r.is_california for r in quality.flag_in_state(df).collect()] == [
        True, False, False, True, False]


def test_longitude_edges(spark):
    df = spark.createDataFrame([(1.0, 33.0, -124.0, 1.0), (1.0, 33.0, -114.0, 1.0),
                                (1.0, 33.0, -124.25, 1.0), (None, None, None, None),
                                (1.0, 33.0, None, 1.0)],
                               "LivingArea double, Latitude double, Longitude double, DaysOnMarket double")
    kept = [r.Longitude for r in clean.filter_ranges_null_tolerant(df).collect()]
    assert kept == [-124.0, -114.0, None]


def _kde_brute(values, n_points=200, bins=50):
    v = np.asarray(values, dtype=float)
    n, s, lo, hi = len(v), v.std(ddof=1), v.min(), v.max()
    h = s * n ** (-0.2)
    xs = lo + np.arange(n_points) * (hi - lo) / (n_points - 1)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    return xs, dens * n * (hi - lo) / bins


def test_zero_denominator_and_ppsf_choice(spark):
    df = spark.createDataFrame([(100.0, 0.0, 0.0, 50.0)],
                               "ClosePrice double, OriginalListPrice double, LivingArea double, ListPrice double")
    r = features.price_per_sqft(features.price_ratios(df)).first()
    assert r.PriceRatio is None and r.CloseToOriginalListRatio is None and r.PricePerSqFt is None
    listing_only = spark.createDataFrame([(50.0, 10.0)], "ListPrice double, LivingArea double")
    assert features.ppsf(listing_only).first().PPSF == 5.0


def test_whole_days_floor(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 1, 13))],
        "ListingContractDate timestamp_ntz, PurchaseContractDate timestamp_ntz, CloseDate timestamp_ntz")
    r = features.stage_days(df).first()
    assert (r.ListingToContractDays, r.ContractToCloseDays) == (0, -1)


def test_month_fallback(spark):
    df = spark.createDataFrame([(None, "2024-03-02"), (None, None), ("2024-05-01", "2024-03-02")],
                               "CloseDate string, ListingContractDate string")
    assert [r.YrMo for r in features.month_label_fallback(df).collect()] == ["2024-03", None, "2024-05"]


def test_null_group_key_is_dropped(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0, 3.0, 1), (None, 1.0, 2.0, 3.0, 2), ("A", 3.0, None, None, 3)],
                               "PropertySubType string, ClosePrice double, PricePerSqFt double, "
                               "DaysOnMarket double, ListingKey long")
    rows = segments.sold_by_subtype(df).collect()
    assert len(rows) == 1 and rows[0].ClosePrice == 2.0 and rows[0].ListingKey == 2
    assert rows[0].PricePerSqFt == 2.0 and rows[0].DaysOnMarket == 3.0


def test_load_order_numbering(spark):
    listing = spark.createDataFrame([("b", 2), ("a", 3), ("a", 2)], "SourceFile string, SourceLine int")
    sold = spark.createDataFrame([("a", 1)], "SourceFile string, SourceLine int")
    ranked = stack.number_load_order(stack.union_feeds(listing, sold), chunk_lines=2)
    got = sorted((r.load_rank, r.feed_rank, r.SourceFile, r.SourceLine) for r in ranked.collect())
    assert got == [(1, 1, "a", 2), (2, 1, "a", 3), (3, 1, "b", 2), (4, 2, "a", 1)]


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, text in files.items()
            for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_flag_counts_have_every_rule(spark):
    df = spark.createDataFrame([(1,), (None,)], "DaysOnMarket int")
    rows = quality.flag_counts(df, {"neg": F.col("DaysOnMarket") < 0, "null": F.col("DaysOnMarket").isNull()})
    got = {r.rule: (r.violations, r.rows) for r in rows.collect()}
    assert got == {"neg": (0, 2), "null": (1, 2)}


def test_rate_optional_warns_without_series(spark, data_dir, tmp_path):
    import os
    import warnings

    from hearth.plans import feeds, market
    for name in ("listing_feed", "sold_feed"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = feeds.listing_month_rate_optional(spark, str(tmp_path))
        combined = market.market_metrics(spark, str(tmp_path))
    assert "rate_30yr_fixed" not in out.columns and out.count() > 0
    assert "rate_30yr_fixed" not in combined.columns and combined.count() > 0
    assert any("rate series unavailable" in str(w.message) for w in caught)


def test_rate_csv_and_month_key(spark, tmp_path):
    from hearth.functions import month_key
    from hearth.operators import enrich
    # Made-up weekly readings, one of them missing.
    (tmp_path / "rates.csv").write_text("observation_date,MORTGAGE30US\n2024-01-04,6.5\n"
                                        "2024-01-11,6.7\n2024-02-01,\n")
    rates = enrich.read_rate_csv(spark, str(tmp_path / "rates.csv"))
    got = {r.year_month: r.rate_30yr_fixed for r in enrich.monthly_rate_avg(rates).collect()}
    assert got == {"2024-01": pytest.approx(6.6), "2024-02": None}
    keys = rates.select(month_key(F.col("date")).alias("m")).distinct().collect()
    assert sorted(r.m for r in keys) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]

"""Estimates within their stated error, samples, split points and JDBC range predicates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.operators.profiling import (approx_distinct_per_column, approx_distinct_per_day, arrival_lag_quantiles,
                                        sample, split_points, top_keys)
from sluice.plans.extracts import read_key_ranges
from sluice.sources.jdbc import range_predicates


def _txn(spark, d):
    return spark.read.parquet(os.path.join(d, "txn_log.parquet"))


def test_approx_distinct_per_day_within_error(spark, mid_dir):
    txn = _txn(spark, mid_dir)
    est = {r.day: r.approx_accounts for r in approx_distinct_per_day(txn).collect()}
    exact = {r.day: r.n for r in txn.where("created_at IS NOT NULL").groupBy(F.to_date("created_at").alias("day"))
             .agg(F.countDistinct("account_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_column_distinct_exact_when_small(spark, mid_dir):
    txn = _txn(spark, mid_dir)
    est = {r.column_name: r.approx_distinct for r in approx_distinct_per_column(txn).collect()}
    exact = txn.agg(*[F.countDistinct(c).alias(c) for c in txn.columns]).collect()[0].asDict()
    for c, n in exact.items():
        assert est[c] == n if n < 100 else abs(est[c] - n) <= 0.05 * n


def test_lag_quantiles_within_error(spark, mid_dir):
    txn = _txn(spark, mid_dir).where("created_at IS NOT NULL")
    got = {r.month: (r.p50_seconds, r.p90_seconds) for r in arrival_lag_quantiles(txn).collect()}
    pdf = txn.select(F.trunc(F.to_date("created_at"), "month").alias("m"),
                     ((F.col("inserted_at") - F.col("created_at")).cast("decimal(38,6)").cast("double")).alias("lag")
                     ).toPandas()
    for m, g in pdf.groupby("m"):
        lags = sorted(g["lag"])
        n = len(lags)
        for q, est in zip((0.5, 0.9), got[m]):
            exact = lags[max(0, -(-int(q * n * 1000000) // 1000000) - 1)]
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_split_points_balance_rows(spark, mid_dir):
    txn = _txn(spark, mid_dir)
    bounds = split_points(txn, "txn_id", 16)
    total = txn.count()
    for i, b in enumerate(bounds, start=1):
        below = txn.where(F.col("txn_id") < b).count()
        assert abs(below - i * total / 16) <= 0.01 * total


def test_key_ranges_read_every_row_once(spark, mid_dir):
    txn = _txn(spark, mid_dir)
    odd = spark.createDataFrame([(None,)], "txn_id bigint")
    df = txn.select("txn_id").unionByName(odd)
    parts = read_key_ranges(df, "txn_id", split_points(txn, "txn_id", 16))
    assert parts.count() == df.count()
    assert parts.groupBy("txn_id").count().subtract(df.groupBy("txn_id").count()).count() == 0


def test_jdbc_range_predicates_cover_all_values(spark):
    df = spark.createDataFrame([(None,), (-5,), (0,), (10,), (10,), (99,), (1000,)], "k bigint")
    preds = range_predicates("k", [10, 0, 99])
    assert len(preds) == 4
    counts = [df.where(F.expr(p.replace("`", "`"))).count() for p in preds]
    assert sum(counts) == df.count() and counts == [2, 1, 2, 2]


def test_top_keys_and_sample(spark, mid_dir):
    txn = _txn(spark, mid_dir)
    top = top_keys(txn, "merchant_id", 3).collect()
    assert [r.rank for r in top] == [1, 2, 3] and top[0].merchant_id == 9007
    s1 = sample(txn, 0.01, 7).collect()
    s2 = sample(txn, 0.01, 7).collect()
    n = txn.count()
    assert sorted(map(tuple, s1), key=repr) == sorted(map(tuple, s2), key=repr)
    assert abs(len(s1) - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_incomplete_tail_is_dropped_before_forecasting(spark):
    import datetime as dt

    from sluice.operators.profiling import complete_days, volume_forecast

    start = dt.date(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), 100) for i in range(60)]
    rows += [(1, start + dt.timedelta(days=60), 30), (1, start + dt.timedelta(days=61), 5)]   # data stops arriving
    daily = spark.createDataFrame(rows, "series bigint, day date, rows bigint")
    assert complete_days(daily).agg({"day": "max"}).collect()[0][0] == start + dt.timedelta(days=59)
    f = volume_forecast(daily, horizon=3).collect()
    assert [r.day for r in f] == [start + dt.timedelta(days=60 + i) for i in range(3)]
    assert all(r.forecast_rows == 100.0 for r in f)

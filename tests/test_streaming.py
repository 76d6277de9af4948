"""Streaming loads over files that arrive in several pieces, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from sluice.operators.versions import KeyedTable, latest_versions
from sluice.streaming.jobs import (dedupe_stream, file_stream, lateness_counts,
                                   lateness_counts_stream, upsert_stream, window_append_stream)

D = dt.datetime


def _split(df, folder, pieces):
    """Write ``df`` as ``pieces`` files in arrival order into ``folder``."""
    ordered = df.withColumn("_n", F.ntile(pieces).over(__import__("pyspark.sql.window", fromlist=["Window"])
                                                       .Window.orderBy("inserted_at")))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def txn(spark, mid_dir):
    return spark.read.parquet(os.path.join(mid_dir, "txn_log.parquet")).where(
        F.col("created_at").isNull() | (F.col("created_at") < F.lit("2024-02-15").cast("timestamp_ntz")))


def test_window_append_survives_restart(spark, txn, workdir):
    src = workdir + "/in"
    _split(txn.where("inserted_at < '2024-01-20'"), src, 3)
    schema = txn.schema
    args = (workdir + "/out", workdir + "/ck", "created_at", D(2024, 1, 10), D(2024, 1, 11))
    window_append_stream(file_stream(spark, src, schema=schema), *args).awaitTermination()
    _split(txn.where("inserted_at >= '2024-01-20'"), src, 2)
    window_append_stream(file_stream(spark, src, schema=schema), *args).awaitTermination()
    window_append_stream(file_stream(spark, src, schema=schema), *args).awaitTermination()
    expect = txn.where("created_at BETWEEN '2024-01-10' AND '2024-01-11'")
    assert bag(spark.read.parquet(workdir + "/out").collect()) == bag(expect.collect())


def test_dedupe_upsert_lateness_match_batch(spark, txn, workdir):
    src = workdir + "/in"
    _split(txn, src, 4)
    s = lambda: file_stream(spark, src, schema=txn.schema)
    dedupe_stream(s(), workdir + "/dedupe", workdir + "/ck1").awaitTermination()
    assert bag(spark.read.parquet(workdir + "/dedupe").drop("batch_id", "arrival_day").collect()) == bag(txn.distinct().collect())

    table = KeyedTable(spark, workdir + "/keyed")
    upsert_stream(s(), table, workdir + "/ck2").awaitTermination()
    assert bag(table.read().collect()) == bag(latest_versions(txn).collect())

    lateness_counts_stream(s(), workdir + "/late", workdir + "/ck3").awaitTermination()
    day = F.to_date("created_at")
    on_time = F.col("inserted_at") <= (day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(2)))
    expect = (txn.where("created_at IS NOT NULL").groupBy(day.alias("day"))
              .agg(F.count(F.when(on_time, True)).alias("on_time_rows"),
                   F.count(F.when(~on_time, True)).alias("dropped_rows")))
    assert bag(lateness_counts(spark, workdir + "/late").collect()) == bag(expect.collect())


def test_dedupe_and_upsert_resume_after_restart(spark, txn, workdir):
    src = workdir + "/in"
    early = txn.where("inserted_at < '2024-01-25'")
    _split(early, src, 2)
    s = lambda: file_stream(spark, src, schema=txn.schema)
    table = KeyedTable(spark, workdir + "/keyed")
    dedupe_stream(s(), workdir + "/dedupe", workdir + "/ck1").awaitTermination()
    upsert_stream(s(), table, workdir + "/ck2").awaitTermination()
    _split(txn.where("inserted_at >= '2024-01-25'"), src, 2)      # more files arrive while stopped
    for _ in range(2):                                             # restart, then restart again with nothing new
        dedupe_stream(s(), workdir + "/dedupe", workdir + "/ck1").awaitTermination()
        upsert_stream(s(), table, workdir + "/ck2").awaitTermination()
    assert bag(spark.read.parquet(workdir + "/dedupe").drop("batch_id", "arrival_day").collect()) == bag(txn.distinct().collect())
    assert bag(table.read().collect()) == bag(latest_versions(txn).collect())

"""Parquet targets: overwrite, append, replayed partitions, drift and compaction."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from sluice.sinks.parquet import (append, check_drift, compact, drift_report, overwrite, read_with_drift,
                                  replace_partitions, write_daily_partitions)

D = dt.datetime


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(i, D(2024, 6, 1 + i % 3, i), None if i % 4 else "n") for i in range(12)],
                                 "id bigint, ts timestamp_ntz, note string")


def test_overwrite_replaces_and_creates(spark, rows, workdir):
    path = workdir + "/t"
    assert overwrite(rows.limit(3), path) == 3
    assert overwrite(rows, path) == 12
    assert overwrite(rows, path) == 12
    assert bag(spark.read.parquet(path).collect()) == bag(rows.collect())


def test_append_keeps_earlier_rows_and_duplicates(spark, rows, workdir):
    path = workdir + "/t"
    append(rows, path)
    append(rows.where("id < 2"), path)
    assert spark.read.parquet(path).count() == 14


def test_replay_replaces_only_its_partition(spark, rows, workdir):
    path = workdir + "/t"
    write_daily_partitions(rows, path, "ts", D(2024, 6, 1), 3)
    before = spark.read.parquet(path).count()
    replay = rows.where(F.to_date("ts") == F.lit("2024-06-02").cast("date")).withColumn("load_date", F.to_date("ts"))
    replace_partitions(replay, path, ["load_date"])
    replace_partitions(replay.limit(0), path, ["load_date"])
    assert spark.read.parquet(path).count() == before == 12


def test_drift_report_statuses():
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    t = StructType([StructField("a", LongType()), StructField("B", StringType()), StructField("c", LongType())])
    i = StructType([StructField("A", LongType()), StructField("b", LongType()), StructField("d", StringType())])
    assert drift_report(t, i) == [("a", "bigint", "bigint", "same"), ("b", "string", "bigint", "changed"),
                                  ("c", "bigint", None, "missing"), ("d", None, "string", "added")]


def test_drift_check_and_union_read(spark, rows, workdir):
    path = workdir + "/t"
    append(rows.select("id", "note"), path)
    incoming = rows.select(F.col("id").alias("key"), "ts")
    report = {r.column_name: r.status for r in check_drift(spark, path, incoming).collect()}
    assert report == {"id": "missing", "note": "missing", "key": "added", "ts": "added"}
    append(incoming, path)
    merged = read_with_drift(spark, path, ["id", "note", "key", "ts"])
    assert merged.columns == ["id", "note", "key", "ts"] and merged.count() == 24
    assert merged.where("id IS NULL AND key IS NOT NULL").count() == 12


def test_compaction_keeps_rows_and_cuts_files(spark, rows, workdir):
    path = workdir + "/t"
    for i in range(12):
        append(rows.where(F.col("id") == i), path)
    before = bag(spark.read.parquet(path).collect())
    result = compact(spark, path)
    assert result.files_before >= 12 and result.files_after == 1
    assert bag(spark.read.parquet(path).collect()) == before
    assert os.path.isdir(result.replaced_folder)


def test_compaction_bounds_rows_per_file(spark, rows, workdir):
    path = workdir + "/t"
    append(rows, path)
    result = compact(spark, path, max_rows_per_file=5)
    per_file = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert 3 <= result.files_after <= 4 and all(r["count"] <= 5 for r in per_file)


def test_compaction_keeps_partition_layout(spark, rows, workdir):
    path = workdir + "/t"
    for day in (1, 2, 3):
        write_daily_partitions(rows, path, "ts", D(2024, 6, day), 1)
        write_daily_partitions(rows, path, "ts", D(2024, 6, day), 1)   # replays add no rows
    before = bag(spark.read.parquet(path).collect())
    compact(spark, path)
    after = spark.read.parquet(path)
    assert "load_date" in after.columns and bag(after.collect()) == before
    # Only partition folders and bookkeeping files (_SUCCESS and its checksum) at the top.
    assert all(name.startswith(("load_date=", "_", ".")) for name in os.listdir(path))
    assert len([n for n in os.listdir(path) if n.startswith("load_date=")]) == 3

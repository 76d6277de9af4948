"""Loads add up, fail loudly and survive odd cursors; small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators.windows import CLOSED, HALF_OPEN, LEFT_OPEN, in_window, successive_windows
from sluice.plans import loads, runs
from sluice.sinks.parquet import compact
from sluice.sources.tables import TableFolder
from sluice.streaming.jobs import dedupe_stream

NOW = dt.datetime(2025, 1, 2)


def _plan(loader, t, *ids):
    return loader.plan(t("etl_jobs"), t("conn_profiles"), None, list(ids))


def test_run_then_catch_up_keeps_all_rows(spark, small_dir):
    loader, t, _ = runs.make_loader(spark, small_dir, "layout", use_mappings=False)
    first = loader.run(_plan(loader, t, 101), NOW)[0].rows
    job = _plan(loader, t, 101)[0]
    later = sum(r[4] for r in runs.catch_up(loader, job, NOW))
    loader.flush()
    assert first and later
    assert loader.read_target(job).count() == first + later


def test_jobs_sharing_target_and_start_keep_both(spark, small_dir):
    loader, t, _ = runs.make_loader(spark, small_dir, "shared", use_mappings=False, on_replay="replace")
    a, b = _plan(loader, t, 101, 104)
    b.location, b.hdfs_file_name, b.start = a.location, a.hdfs_file_name, a.start
    rows = [o.rows for o in loader.run([a, b], NOW)]
    assert loader.read_target(a).count() == sum(rows)


def test_empty_replay_removes_old_rows(spark, small_dir):
    loader, t, _ = runs.make_loader(spark, small_dir, "replay", use_mappings=False, on_replay="replace")
    job = _plan(loader, t, 101)[0]
    df = loader.extract(job, loads.WINDOW)
    assert loader._write(job, loads.WINDOW, df) > 0
    assert loader._write(job, loads.WINDOW, df.limit(0)) == 0
    assert loader.read_target(job, df.schema).count() == 0


def test_failed_write_raises_with_its_message(spark, small_dir, monkeypatch):
    def full(*a, **k):
        raise OSError("disk full")

    monkeypatch.setattr(loads, "write_counted", full)
    for load in (runs.load_window, runs.load_window_mapped):
        with pytest.raises(loads.LoadError, match="disk full"):
            load(spark, small_dir)


@pytest.mark.parametrize("bounds", [CLOSED, HALF_OPEN, LEFT_OPEN])
def test_date_cursor_matches_brute_force(spark, bounds):
    days = [dt.date(2024, 6, 1) + dt.timedelta(days=k) for k in range(10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    start, end = dt.datetime(2024, 6, 1, 12), dt.datetime(2024, 6, 3)

    def inside(d, w):
        t, lo, hi = dt.datetime.combine(d, dt.time()), start + dt.timedelta(days=w), end + dt.timedelta(days=w)
        return (t > lo if bounds == LEFT_OPEN else t >= lo) and (t < hi if bounds == HALF_OPEN else t <= hi)

    assert sorted(r.d for r in in_window(df, "d", start, end, bounds).collect()) == [d for d in days if inside(d, 0)]
    got = sorted((r.d, r.window_no) for r in successive_windows(df, "d", start, end, 5, bounds=bounds).collect())
    assert got == [(d, w) for d in days for w in range(5) if inside(d, w)]


def test_compaction_keeps_columns_of_all_appends(spark, workdir):
    path = f"{workdir}/target"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    spark.createDataFrame([(2, 3.0)], "a int, c double").write.mode("append").parquet(path)
    compact(spark, path)
    assert sorted(spark.read.parquet(path).select("a", "b", "c").collect()) == [(1, "x", None), (2, None, 3.0)]


def test_stream_dedupe_in_any_file_order(spark, small_dir, workdir):
    log = TableFolder(spark, small_dir)("txn_log")
    log.repartition(40).write.parquet(f"{workdir}/log")
    stream = lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 8).parquet(f"{workdir}/log")
    dedupe_stream(stream(), f"{workdir}/out", f"{workdir}/check").awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").select(*log.columns).exceptAll(log.distinct()).count() == 0
    assert spark.read.parquet(f"{workdir}/out").count() == log.distinct().count()

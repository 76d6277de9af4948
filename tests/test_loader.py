"""The loader on a small hand-made catalog: modes, failures, state, replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans.loads import ALL_MODES, FAILED, LOADED, NOT_DUE, NOT_RUN, SKIPPED, Loader
from sluice.plans.state import advance_windows, stamp_runs
from sluice.sources.tables import ParquetSource

D = dt.datetime
JOBS = ("job_id bigint, profile_id bigint, schema_name string, table_name string, location string, "
        "hdfs_file_name string, is_incremental int, incremental_field string, source_updated_at timestamp_ntz, "
        "start_date_time timestamp_ntz, end_date_time timestamp_ntz, execution_date timestamp_ntz")
MAPS = "map_id bigint, etl_table_id bigint, source_field string, destination_field string"
PROFILES = "profile_id bigint, db_host string, db_user string, pwd string, config_db string, jdbc_url string"


@pytest.fixture()
def world(spark, workdir):
    src = workdir + "/src"
    events = [(i, D(2024, 1, 1) + dt.timedelta(hours=6 * i), f"e{i}") for i in range(12)]
    events += [(100, None, "no time"), (3, D(2024, 1, 1, 18), "e3")]  # a NULL cursor and a repeated row
    spark.createDataFrame(events, "id bigint, ts timestamp_ntz, name string").write.parquet(src + "/events.parquet")
    spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string").write.parquet(src + "/dim.parquet")
    # Made-up connection profiles for the test; no real host or credential.
    profiles = spark.createDataFrame([(7, "h", "u", None, None, "jdbc:x://h/"), (8, "h2", "u", None, None, None)],
                                     PROFILES)
    jobs = spark.createDataFrame([
        (40, 7, "s", "events", "mem://t/", "ev", 1, "ts", None, D(2024, 1, 1), D(2024, 1, 2), None),
        (10, 7, "s", "dim", "mem://t/", "dim", 0, None, None, None, None, None),
        (20, 7, "s", "dim", "mem://t/", "dim_snap", 1, None, D(2024, 1, 1, 12), D(2024, 1, 1), D(2024, 1, 2), None),
        (30, 7, "s", "dim", "mem://t/", "dim_snap2", 1, None, D(2023, 1, 1), D(2024, 1, 1), D(2024, 1, 2), None),
        (50, 7, "s", "events", "mem://t/", "ev_mapped", 1, "ts", None, D(2024, 1, 2), D(2024, 1, 3), None),
        (60, 7, "s", "missing", "mem://t/", "m", 0, None, None, None, None, None),
        (70, 7, "s", "dim", "mem://t/", "z", 2, None, None, None, None, None),
        (80, 8, "s", "dim", "mem://t/", "noprofile", 0, None, None, None, None, None),
    ], JOBS)
    maps = spark.createDataFrame([(1, 50, "name", "label"), (2, 50, "ID", "key")], MAPS)
    return src, workdir, jobs, maps, profiles


def make(spark, world, **kw):
    src, work, jobs, maps, profiles = world
    loader = Loader(spark, ParquetSource(spark, src), state_path=work + "/state", target_root=work + "/targets", **kw)
    return loader, jobs, maps, profiles


def test_stop_mode_statuses(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    out = {o.job.job_id: o for o in loader.run(loader.plan(jobs, profiles, maps), D(2024, 3, 1), "stop")}
    assert out[10].status == LOADED and out[10].rows == 2
    assert out[20].status == LOADED and out[20].execution_date == D(2024, 3, 1)
    assert out[30].status == NOT_DUE and out[30].execution_date is None and out[30].start == D(2024, 1, 2)
    assert out[40].status == LOADED and out[40].rows == 6           # hours 0..24 closed, plus the repeat
    assert out[50].status == LOADED
    assert out[60].status == FAILED
    assert out[70].status == NOT_RUN and out[80].status == NOT_RUN


def test_continue_mode_isolates_failures(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    out = {o.job.job_id: o for o in loader.run(loader.plan(jobs, profiles, maps), D(2024, 3, 1), "continue")}
    assert out[60].status == FAILED and out[80].status == FAILED and out[70].status == SKIPPED
    assert out[40].status == LOADED and out[50].status == LOADED


def test_result_does_not_depend_on_other_jobs(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    alone = loader.run(loader.plan(jobs.where("job_id = 50"), profiles, maps), D(2024, 3, 1), "continue")[0]
    loader2, *_ = make(spark, (world[0], world[1] + "/b", jobs, maps, profiles))
    together = {o.job.job_id: o for o in loader2.run(loader2.plan(jobs, profiles, maps), D(2024, 3, 1), "continue")}
    assert (alone.status, alone.rows, alone.start) == (together[50].status, together[50].rows, together[50].start)


def test_mapped_window_and_unmapped_cursor(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    plan = loader.plan(jobs, profiles, maps, [50])
    loader.run(plan, D(2024, 3, 1))
    back = loader.read_target(plan[0])
    assert back.columns == ["label", "key"]
    assert sorted(r.key for r in back.collect()) == [4, 5, 6, 7, 8]


def test_two_runs_load_consecutive_windows(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    for now in (D(2024, 3, 1), D(2024, 3, 2)):
        loader.run(loader.plan(jobs, profiles, maps, [40]), now)
    state = loader.state.rows().orderBy("run_seq").collect()
    assert [(r.run_seq, r.window_start, r.last_run_at) for r in state] == [
        (1, D(2024, 1, 2), D(2024, 3, 1)), (2, D(2024, 1, 3), D(2024, 3, 2))]
    job = loader.plan(jobs, profiles, maps, [40])[0]
    assert sorted(r.id for r in loader.read_target(job).collect()) == [0, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8]


def test_replay_appends_twice_by_default_and_once_when_replacing(spark, world):
    for mode, expected in (("append", 12), ("replace", 6)):
        src, work, jobs, maps, profiles = world
        loader = Loader(spark, ParquetSource(spark, src), state_path=f"{work}/{mode}/state",
                        target_root=f"{work}/{mode}/targets", on_replay=mode)
        job = loader.plan(jobs, profiles, maps, [40])[0]
        loader.run_one(job, D(2024, 3, 1), commit=False)          # stopped before saving state
        out = loader.run(loader.plan(jobs, profiles, maps, [40]), D(2024, 3, 1))[0]
        assert loader.read_target(job).count() == expected
        assert out.replayed == (mode == "replace")
        assert [r.run_seq for r in loader.state.rows().collect()] == [1]


def test_failed_job_keeps_its_window(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    bad = jobs.withColumn("incremental_field", F.when(F.col("job_id") == 40, "nope").otherwise(F.col("incremental_field")))
    out = loader.run(loader.plan(bad, profiles, maps, [40]), D(2024, 3, 1))[0]
    assert out.status == FAILED and out.reason == "missing_cursor"
    assert loader.state.rows().count() == 0


def test_second_due_snapshot_appends_second_copy(spark, world):
    loader, jobs, maps, profiles = make(spark, world, modes=ALL_MODES)
    hit = F.col("job_id") == 20
    j = (jobs.withColumn("end_date_time", F.when(hit, F.lit("2024-01-05").cast("timestamp_ntz"))
                         .otherwise(F.col("end_date_time")))
         .withColumn("source_updated_at", F.when(hit, F.lit("2024-01-03").cast("timestamp_ntz"))
                     .otherwise(F.col("source_updated_at"))))
    for now in (D(2024, 3, 1), D(2024, 3, 2)):
        loader.run(loader.plan(j, profiles, maps, [20]), now)
    job = loader.plan(j, profiles, maps, [20])[0]
    assert loader.read_target(job).count() == 4


def test_advance_and_stamp_keyed_by_id(spark):
    jobs = spark.createDataFrame([(5, D(2024, 2, 28), D(2024, 2, 29, 23, 59, 59), None),
                                  (1, None, D(2024, 1, 2), D(2024, 1, 1)),
                                  (9, D(2024, 7, 2), D(2024, 7, 1), None)],
                                 "job_id bigint, start_date_time timestamp_ntz, end_date_time timestamp_ntz, "
                                 "execution_date timestamp_ntz")
    adv = {r.job_id: (r.start_date_time, r.end_date_time) for r in advance_windows(jobs, [5, 1, 5, 9]).collect()}
    assert adv == {5: (D(2024, 2, 29), D(2024, 3, 1, 23, 59, 59)), 1: (None, D(2024, 1, 3)),
                   9: (D(2024, 7, 3), D(2024, 7, 2))}
    st = {r.job_id: r.execution_date for r in stamp_runs(jobs, [9], D(2025, 1, 2)).collect()}
    assert st == {5: None, 1: D(2024, 1, 1), 9: D(2025, 1, 2)}


def test_empty_target_name_fails_before_writing(spark, world):
    loader, jobs, maps, profiles = make(spark, world)
    j = jobs.withColumn("hdfs_file_name", F.when(F.col("job_id") == 10, F.lit("  ")).otherwise(F.col("hdfs_file_name")))
    out = loader.run(loader.plan(j, profiles, maps, [10]), D(2024, 3, 1))[0]
    assert out.status == FAILED and out.reason == "empty_target"


def test_drift_is_recorded_and_can_stop_an_append(spark, world):
    src, work, jobs, maps, profiles = world
    # Job 50's target first receives rows of another shape: two columns with other types.
    for mode, expect in (("record", LOADED), ("fail", FAILED)):
        loader = Loader(spark, ParquetSource(spark, src), state_path=f"{work}/{mode}/s",
                        target_root=f"{work}/{mode}/t", on_drift=mode)
        job = loader.plan(jobs, profiles, maps, [50])[0]
        spark.createDataFrame([("x", 1)], "label string, key string").write.parquet(loader.target_of(job))
        out = loader.run(loader.plan(jobs, profiles, maps, [50]), D(2024, 3, 1), "continue")[0]
        assert out.status == expect
        assert ("key", "string", "bigint", "changed") in [d[1:] for d in loader.drift]


def test_catalog_without_optional_columns(spark, world):
    src, work, jobs, maps, profiles = world
    # A catalog of full copies only: no window, update-time or run-stamp columns at all.
    full_only = jobs.where("is_incremental = 0").drop("incremental_field", "source_updated_at", "start_date_time",
                                                      "end_date_time", "execution_date")
    loader = Loader(spark, ParquetSource(spark, src), state_path=f"{work}/o/s", target_root=f"{work}/o/t")
    out = {o.job.job_id: o.status for o in loader.run(loader.plan(full_only, profiles, maps), D(2024, 3, 1), "continue")}
    assert out == {10: LOADED, 60: FAILED, 80: FAILED}

"""Properties of loads over the test tables and random hand-made rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import bag
from sluice.operators.windows import CLOSED, HALF_OPEN, LEFT_OPEN, successive_windows
from sluice.plans.extracts import read_key_ranges
from sluice.plans.runs import load_single, make_loader
from sluice.operators.profiling import split_points
from sluice.sources.tables import TableFolder

D = dt.datetime


def test_n_loader_runs_equal_successive_windows(spark, small_dir):
    t = TableFolder(spark, small_dir)
    loader, _, _ = make_loader(spark, small_dir, "property-runs", use_mappings=False)
    first = loader.plan(t("etl_jobs"), t("conn_profiles"), None, [101])[0]
    for day in range(5):
        loader.run(loader.plan(t("etl_jobs"), t("conn_profiles"), None, [101]), D(2025, 1, 2 + day))
    loaded = loader.read_target(first)
    expect = successive_windows(t("txn_log"), "created_at", first.start, first.end, 5).drop("window_no")
    assert bag(loaded.collect()) == bag(expect.collect())
    assert [r.run_seq for r in loader.state.rows().orderBy("run_seq").collect()] == [1, 2, 3, 4, 5]


def test_repeated_full_load_changes_nothing(spark, small_dir):
    loader, _, _ = make_loader(spark, small_dir, "property-full", use_mappings=True)
    _, job, _ = load_single(spark, small_dir, 202, "property-full", loader=loader)
    once = bag(loader.read_target(job).collect())
    load_single(spark, small_dir, 202, "property-full", loader=loader)
    assert bag(loader.read_target(job).collect()) == once
    assert loader.state.rows().count() == 0


def test_key_range_scan_has_a_partition_per_range(spark, small_dir):
    txn = TableFolder(spark, small_dir)("txn_log")
    parts = read_key_ranges(txn, "txn_id", split_points(txn, "txn_id", 16))
    assert parts.rdd.getNumPartitions() >= 16


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    times=st.lists(st.one_of(st.none(), st.datetimes(min_value=D(2024, 5, 30), max_value=D(2024, 6, 8))),
                   min_size=1, max_size=25),
    start_offset_h=st.integers(min_value=-48, max_value=48),
    width_h=st.integers(min_value=0, max_value=80),
    n=st.integers(min_value=1, max_value=6),
    bounds=st.sampled_from([CLOSED, HALF_OPEN, LEFT_OPEN]),
)
def test_successive_windows_match_brute_force(spark, times, start_offset_h, width_h, n, bounds):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id bigint, ts timestamp_ntz")
    start = D(2024, 6, 1) + dt.timedelta(hours=start_offset_h)
    end = start + dt.timedelta(hours=width_h)
    got = bag(successive_windows(df, "ts", start, end, n, bounds=bounds).collect())
    want = []
    for w in range(n):
        s, e = start + dt.timedelta(days=w), end + dt.timedelta(days=w)
        want += [tuple(r) + (w,) for r in times_in(times, s, e, bounds)]
    assert got == bag(want)


def times_in(times, s, e, bounds):
    def inside(t):
        if bounds == HALF_OPEN:
            return s <= t < e
        if bounds == LEFT_OPEN:
            return s < t <= e
        return s <= t <= e
    return [(i, t) for i, t in enumerate(times) if t is not None and inside(t)]


def test_catch_up_resumes_from_committed_state(spark, small_dir):
    from sluice.plans.runs import catch_up

    t = TableFolder(spark, small_dir)
    whole, _, _ = make_loader(spark, small_dir, "catch-whole", use_mappings=False)
    job = whole.plan(t("etl_jobs"), t("conn_profiles"), None, [101])[0]
    all_runs = catch_up(whole, job, D(2024, 8, 1), chunk=10)
    whole.flush()

    parts, _, _ = make_loader(spark, small_dir, "catch-parts", use_mappings=False)
    job = parts.plan(t("etl_jobs"), t("conn_profiles"), None, [101])[0]
    first = catch_up(parts, job, D(2024, 7, 1), chunk=7)
    parts.flush()
    resumed = parts.plan(t("etl_jobs"), t("conn_profiles"), None, [101])[0]   # a restart reads committed state
    rest = catch_up(parts, resumed, D(2024, 8, 1), chunk=7)
    parts.flush()
    assert first + rest == all_runs
    assert bag(parts.read_target(resumed).collect()) == bag(whole.read_target(job).collect())

"""Window selection on hand-made rows, including boundary, NULL and sub-second cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bag
from sluice.operators.windows import CLOSED, HALF_OPEN, in_window, successive_windows, times_loaded

D = dt.datetime
SCHEMA = "id bigint, ts timestamp_ntz, note string"


@pytest.fixture()
def rows(spark):
    data = [
        (1, D(2024, 6, 1, 0, 0), "midnight start"),
        (2, D(2024, 6, 1, 12, 0), "mid day"),
        (3, D(2024, 6, 1, 23, 59, 59, 407119), "last fractional second"),
        (4, D(2024, 6, 2, 0, 0), "midnight end"),
        (5, None, "no cursor"),
        (5, None, "no cursor"),
        (6, D(2024, 6, 3, 0, 0), "third midnight"),
        (6, D(2024, 6, 3, 0, 0), "third midnight"),
        (7, D(2024, 5, 31, 23, 59, 59), "before"),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_closed_window_keeps_both_midnights(rows):
    got = sorted(r.id for r in in_window(rows, "ts", D(2024, 6, 1), D(2024, 6, 2)).collect())
    assert got == [1, 2, 3, 4]


def test_half_open_window_drops_end(rows):
    got = sorted(r.id for r in in_window(rows, "ts", D(2024, 6, 1), D(2024, 6, 2), HALF_OPEN).collect())
    assert got == [1, 2, 3]


def test_window_ending_last_second_misses_fraction(rows):
    got = sorted(r.id for r in in_window(rows, "ts", D(2024, 6, 1), D(2024, 6, 1, 23, 59, 59)).collect())
    assert got == [1, 2]


def test_reversed_window_is_empty(rows):
    assert in_window(rows, "ts", D(2024, 6, 2), D(2024, 6, 1)).count() == 0


def test_null_bound_is_rejected(rows):
    with pytest.raises(ValueError):
        in_window(rows, "ts", None, D(2024, 6, 1))


def brute_force(rows, start, end, n, bounds):
    out = []
    for w in range(n):
        s, e = start + dt.timedelta(days=w), end + dt.timedelta(days=w)
        for r in in_window(rows, "ts", s, e, bounds).collect():
            out.append(tuple(r) + (w,))
    return bag(out)


@pytest.mark.parametrize("bounds", [CLOSED, HALF_OPEN])
def test_successive_windows_equal_separate_runs(rows, bounds):
    got = bag(successive_windows(rows, "ts", D(2024, 6, 1), D(2024, 6, 2), 3, bounds=bounds).collect())
    assert got == brute_force(rows, D(2024, 6, 1), D(2024, 6, 2), 3, bounds)


def test_successive_wide_windows_overlap(rows):
    # Three-day windows stepping one day: a row sits in up to three of them.
    got = bag(successive_windows(rows, "ts", D(2024, 5, 30), D(2024, 6, 2), 4).collect())
    assert got == brute_force(rows, D(2024, 5, 30), D(2024, 6, 2), 4, CLOSED)


def test_successive_windows_with_odd_start(rows):
    got = bag(successive_windows(rows, "ts", D(2024, 5, 31, 12), D(2024, 6, 1, 0, 0, 0, 1), 4).collect())
    assert got == brute_force(rows, D(2024, 5, 31, 12), D(2024, 6, 1, 0, 0, 0, 1), 4, CLOSED)


def test_times_loaded_counts_boundary_rows_twice(rows):
    t = times_loaded(rows, "ts", D(2024, 6, 1), D(2024, 6, 2), 3)
    twice = sorted((r.id, r.times_loaded) for r in t.where(F.col("times_loaded") > 1).collect())
    assert twice == [(4, 2), (6, 2), (6, 2)]


def test_window_filter_reaches_the_scan(spark, rows, workdir):
    rows.write.parquet(workdir + "/t")
    plan = in_window(spark.read.parquet(workdir + "/t"), "ts", D(2024, 6, 1), D(2024, 6, 2))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan

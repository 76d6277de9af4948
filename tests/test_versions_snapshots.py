"""Latest versions, exact repeats, state as of a time, merges and snapshot history."""

from __future__ import annotations

import datetime as dt
import decimal

from helpers import bag
from sluice.functions.ordering import greatest_row
from sluice.operators.snapshots import diff_copies, validity_intervals
from sluice.operators.versions import KeyedTable, exact_duplicates, latest_versions, merge_latest, state_as_of

D = dt.datetime
SCHEMA = "txn_id bigint, status string, updated_at timestamp_ntz, inserted_at timestamp_ntz, memo string"


def test_greatest_row_orders_nulls_lowest_and_text_by_code_point(spark):
    rows = [
        (1, "z", None, D(2024, 1, 1), None),
        (1, "b", D(2024, 1, 2), D(2024, 1, 1), "x"),
        (1, "b", D(2024, 1, 2), D(2024, 1, 1), "X"),      # 'x' > 'X' by code point
        (2, "p", None, D(2024, 1, 3), "é"),
        (2, "p", None, D(2024, 1, 3), "z"),               # 'é' (U+00E9) > 'z'
        (2, "p", None, D(2024, 1, 3), None),              # NULL lowest
        (3, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.txn_id: (r.status, r.memo) for r in latest_versions(df).collect()}
    assert got == {1: ("b", "x"), 2: ("p", "é"), 3: (None, None)}


def test_latest_never_mixes_rows(spark):
    rows = [(1, "old", D(2024, 1, 1), D(2024, 1, 5), "m1"), (1, "new", D(2024, 1, 2), D(2024, 1, 2), None)]
    out = latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in out] == [(1, "new", D(2024, 1, 2), D(2024, 1, 2), None)]


def test_exact_repeats_count_and_versions_are_distinct(spark):
    rows = [(1, "a", None, D(2024, 1, 1), None)] * 3 + [(1, "b", None, D(2024, 1, 1), None)]
    out = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.status, r.copies) for r in out] == [("a", 3)]


def test_state_as_of_ignores_later_arrivals(spark):
    rows = [(1, "pending", None, D(2024, 6, 30), None), (1, "settled", D(2024, 7, 2), D(2024, 7, 2), None),
            (2, "late", None, D(2024, 7, 3), None)]
    out = state_as_of(spark.createDataFrame(rows, SCHEMA), D(2024, 7, 1)).collect()
    assert [(r.txn_id, r.status) for r in out] == [(1, "pending")]


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 1), D(2024, 1, 1), None),
                                    (2, "b", D(2024, 1, 5), D(2024, 1, 5), None)], SCHEMA)
    incoming = spark.createDataFrame([(1, "a2", D(2024, 1, 2), D(2024, 1, 2), None),
                                      (2, "b0", D(2024, 1, 1), D(2024, 1, 1), None),
                                      (3, "c", None, D(2024, 1, 3), None)], SCHEMA)
    once = merge_latest(target, incoming)
    twice = merge_latest(once, incoming)
    assert bag(once.collect()) == bag(twice.collect())
    assert {r.txn_id: r.status for r in once.collect()} == {1: "a2", 2: "b", 3: "c"}


def test_keyed_table_replay_changes_nothing(spark, workdir):
    t = KeyedTable(spark, workdir + "/keyed")
    first = spark.createDataFrame([(i, "s", None, D(2024, 1, 1), None) for i in range(20)], SCHEMA)
    t.merge(first)
    upd = spark.createDataFrame([(3, "u", D(2024, 1, 2), D(2024, 1, 2), None), (99, "n", None, D(2024, 1, 2), None)],
                                SCHEMA)
    t.merge(upd)
    before = bag(t.read().collect())
    t.merge(upd)
    assert bag(t.read().collect()) == before
    got = {r.txn_id: r.status for r in t.read().collect()}
    assert len(got) == 21 and got[3] == "u" and got[99] == "n"


def test_snapshot_diff_kinds(spark):
    s = "account_id bigint, balance decimal(18,2), status string, email string"
    m = decimal.Decimal
    old = spark.createDataFrame([(1, m("10"), "active", "a"), (2, m("5"), "active", None), (3, m("1"), "x", "c")], s)
    new = spark.createDataFrame([(1, m("10"), "active", "a"), (2, m("5"), "active", "b"), (4, m("0"), "new", None)], s)
    got = {r.account_id: r.change for r in diff_copies(old, new, ignore=()).collect()}
    assert got == {2: "update", 3: "delete", 4: "insert"}


def test_validity_intervals_break_on_absence_and_change(spark):
    times = [D(2024, 10, 1), D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1)]
    rows = [
        (times[0], 1, "a"), (times[1], 1, "a"), (times[2], 1, "b"), (times[3], 1, "b"),
        (times[0], 2, None), (times[2], 2, None),             # absent in November
        (times[3], 3, "z"),
    ]
    df = spark.createDataFrame(rows, "copy_at timestamp_ntz, account_id bigint, status string")
    out = validity_intervals(df, times, state=("status",))
    got = sorted((r.account_id, r.valid_from, r.valid_to, r.status) for r in out.collect())
    assert got == [
        (1, times[0], times[2], "a"), (1, times[2], None, "b"),
        (2, times[0], times[1], None), (2, times[2], times[3], None),
        (3, times[3], None, "z"),
    ]


def test_greatest_row_multi_key(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 7), (1, 2, 1)], "a int, b int, v int")
    assert sorted(tuple(r) for r in greatest_row(df, ["a", "b"], ["v"]).collect()) == [(1, 1, 7), (1, 2, 1)]

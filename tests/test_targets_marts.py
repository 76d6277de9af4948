"""Targets, totals, as-of states and control tables on small hand-made rows, stopped writers and second runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bag, same_as_sql
from sluice.checksql import expected_sql
from sluice.operators.asof import as_of
from sluice.plans import control, feed, marts, runs
from sluice.plans.catalog import validate_catalog
from sluice.sources.jdbc import JdbcSource, sql_state
from sluice.sources.tables import SourceUnreachable, TableFolder

QUERIES = {"enriched_transactions": marts.enriched_transactions, "refresh_daily_totals": marts.refresh_daily_totals,
           "orphan_references": marts.orphan_references,
           
           "transaction_change_feed": feed.transaction_change_feed, "write_back_control_table": control.write_back_control_table}
day = lambda n, h=0: dt.datetime(2024, 6, n, h)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, mid_dir, duck_mid, name):
    same_as_sql(QUERIES[name](spark, mid_dir), duck_mid, expected_sql(name))


def test_as_of_takes_the_state_of_the_time_also_for_a_split_key(spark):
    rows = [(k, 7 if k % 3 else k, day(1 + k % 20)) for k in range(300)] + [(900, None, day(3)), (901, 7, None)]
    states = [(7, day(5), "a", 1), (7, day(5), "a", 1), (7, day(9), "b", None), (7, day(15), None, 3), (3, day(2), "c", 4), (None, day(1), "x", 5), (7, None, "y", 6)]
    got = as_of(spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"), spark.createDataFrame(states, "k int, since timestamp_ntz, s string, n int"),
                "k", "at", "since", ["s", "n"], least_rows=20)

    def state(k, at):
        known = [s for s in states if s[0] == k and s[1] is not None and at is not None and s[1] <= at] if k is not None else []
        return max(known, key=lambda s: s[1])[2:] if known else (None, None)

    assert bag(got.collect()) == bag((i, k, at, *state(k, at)) for i, k, at in rows)


def _txn(spark, rows):
    schema = ("txn_id bigint, account_id bigint, merchant_id bigint, amount decimal(18,2), currency string, status string, channel string, "
              "created_at timestamp_ntz, updated_at timestamp_ntz, inserted_at timestamp_ntz, memo string")
    from decimal import Decimal
    return spark.createDataFrame([(i, 1, m, None if a is None else Decimal(a), "USD", s, None, c, u, n, None) for i, m, a, s, c, u, n in rows], schema)


def test_totals_refresh_writes_only_days_that_change(spark, workdir):
    old = [(1, 5, 10, "new", day(1), None, day(1)), (2, 5, 20, "new", day(2), None, day(2)), (3, 5, None, "new", None, None, day(2)), (4, 6, 7, "new", day(9), None, day(9))]
    new = [(1, 5, 10, "settled", day(1), day(10), day(10)), (5, 5, 1, "new", day(2), None, day(11)), (4, 6, 7, "new", day(9), None, day(11))]
    totals = marts.DailyTotals(spark, workdir + "/totals")
    totals.refresh(_txn(spark, old))
    both = _txn(spark, old + new)
    assert totals.refresh(both) == 2  # a status moved on day 1, a late row on day 2; the repeated row of day 9 changes nothing
    assert totals.refresh(both) == 0 and totals.table.versions() == [0, 1]
    fresh = marts.DailyTotals(spark, workdir + "/at-once")
    fresh.refresh(both)
    assert bag(totals.read().collect()) == bag(fresh.read().collect())


def test_a_later_export_delivers_only_what_arrived_since(spark, workdir):
    old = [(1, 5, 10, "new", day(1), None, day(1)), (2, 5, 20, "new", day(2), None, day(2))]
    new = [(1, 5, 10, "New", day(1), day(3), day(3)), (1, 5, 10, "New", day(1), day(4), day(4)), (3, 5, None, "new", None, None, day(4))]
    out = feed.ChangeFeed(spark, workdir + "/feed")
    assert out.export(_txn(spark, old)) == 0 and out.export(_txn(spark, old + new + new)) == 1 and out.export(_txn(spark, old + new)) == -1
    got = out.read().select("export_no", "txn_id", "version_no", "change", "changed_columns").collect()
    assert bag(got) == bag([(0, 1, 1, "insert", []), (0, 2, 1, "insert", []), (1, 1, 2, "update", ["status"]), (1, 1, 3, "update", []), (1, 3, 1, "insert", [])])


class Recorder:
    """Stands in for a database connection and its statement; made up for the test."""

    def __init__(self, fail=False):
        self.calls, self.fail = [], fail

    def __getattr__(self, name):
        def call(*args):
            self.calls.append((name, *[str(a) if a is not None else None for a in args]))
            if self.fail and name == "executeBatch":
                raise RuntimeError("deadlock")
            return self
        return call


def test_control_table_is_updated_in_one_transaction(spark):
    updates = spark.createDataFrame([(4, day(2), day(3), None)], "job_id bigint, start_date_time timestamp_ntz, end_date_time timestamp_ntz, execution_date timestamp_ntz")
    table = control.ControlTable(spark, "jdbc:none", {}, "cf.jobs", ["id", "start_date_time", "end_date_time", "execution_date"])
    assert table.statement() == "UPDATE cf.jobs SET `start_date_time` = ?, `end_date_time` = ?, `execution_date` = ? WHERE `id` = ?"
    done, failed = Recorder(), Recorder(fail=True)
    assert table.write(updates, done) == 1
    assert done.calls == [("setAutoCommit", "False"), ("prepareStatement", table.statement()), ("setObject", "1", "2024-06-02T00:00"),
                          ("setObject", "2", "2024-06-03T00:00"), ("setObject", "3", None), ("setLong", "4", "4"), ("addBatch",), ("executeBatch",), ("commit",), ("close",)]
    with pytest.raises(RuntimeError):
        table.write(updates, failed)
    assert [c[0] for c in failed.calls[-3:]] == ["executeBatch", "rollback", "close"]


def test_only_a_missing_table_counts_as_missing(spark):
    class Cause:
        """A driver's error; made up for the test."""

        def __init__(self, state, cause=None):
            self.cause = cause
            if state:
                self.getSQLState = lambda: state

        def getCause(self):
            return self.cause

    error = Exception("wrapped")
    error._origin = Cause(None, Cause("42S02"))
    assert sql_state(error) == "42S02" and sql_state(Exception()) is None
    with pytest.raises(SourceUnreachable):  # a made-up driver that can't be loaded
        JdbcSource(spark, {"driver": "org.example.NoSuchDriver"}).columns("txn_log", "jdbc:none:x")


def test_jobs_with_problems_are_held_out_of_the_plan(spark, small_dir):
    t = TableFolder(spark, small_dir)
    loader, _, _ = runs.make_loader(spark, small_dir, "held-out")
    problems = validate_catalog(t("etl_jobs"), t("conn_profiles"), t("field_maps"), {"txn_log": t("txn_log").columns})
    bad = {r["job_id"] for r in problems.collect()}
    planned = {j.job_id for j in loader.plan(t("etl_jobs"), t("conn_profiles"), t("field_maps"), problems=problems)}
    assert bad and planned and not bad & planned and bad | planned == {r["job_id"] for r in t("etl_jobs").collect()}


def test_catalogs_with_one_id_keep_their_own_state(spark, small_dir):
    jobs = TableFolder(spark, small_dir)("etl_jobs").where("job_id in (101, 301)").withColumn("job_id", F.lit(1).cast("bigint"))
    parts = {"rows": (jobs.where("incremental_field is not null"), None), "tables": (jobs.where("incremental_field is null"), None)}
    got = {r["catalog"]: r for r in runs.run_catalogs(spark, small_dir, parts, TableFolder(spark, small_dir)("conn_profiles")).collect()}
    assert {k: (r["job_id"], r["mode"]) for k, r in got.items()} == {"rows": (1, "window"), "tables": (1, "snapshot")}

"""Erasing deleted accounts, stopped halfway too, and catalogs proposed from a table's data."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import same_as_sql
from sluice.checksql import expected_sql
from sluice.plans import erasure
from sluice.plans.catalog import validate_catalog
from sluice.plans.loads import Loader
from sluice.plans.propose import judge_table, propose_catalog, propose_job_catalog, proposed_maps, target_names
from sluice.sources.tables import SOURCE_TABLES, TableFolder

day = lambda n, h=0: dt.datetime(2024, 6, n, h)


def test_erased_targets_match_sql(spark, mid_dir, duck_mid):
    same_as_sql(erasure.erase_deleted_accounts(spark, mid_dir), duck_mid, expected_sql("erase_deleted_accounts"))


def test_mode_follows_from_how_rows_change(spark):
    judged = lambda rows, schema: judge_table(spark.createDataFrame(rows, schema))
    schema = "id long, made timestamp_ntz, changed timestamp_ntz, nothing string"
    in_place = judged([(k, day(1, k), day(9) if k % 2 else None, None) for k in range(20)], schema)
    assert (in_place["mode"], in_place["key_column"], in_place["start_date_time"]) == ("snapshot", "id", day(9))
    assert [s for s, _ in in_place["fields"]] == ["id", "made", "changed"]
    versions = judged([(k // 2, day(2, k), day(9) if k % 2 else None, None) for k in range(20)], schema)
    assert (versions["mode"], versions["incremental_field"], versions["start_date_time"]) == ("window", "made", day(2))
    steady = judged([(k, day(3, k), None, None) for k in range(20)], schema)
    assert (steady["mode"], steady["incremental_field"]) == ("window", "made")
    assert judged([(k, None, day(3), None) if k else (k, day(1), None, None) for k in range(20)], schema)["mode"] == "full"
    assert judged([(1, "a")], "id long, v string")["mode"] == "full"
    empty = judged([], schema)
    assert (empty["mode"], empty["rows"], len(empty["fields"])) == ("full", 0, 4)


def test_target_names_are_plain_and_differ():
    assert target_names(["txnId", "TXN_ID", "Amount (EUR)", "  "]) == [
        ("txnId", "txn_id"), ("TXN_ID", "txn_id_2"), ("Amount (EUR)", "amount_eur"), ("  ", "column")]


def test_proposed_catalog_is_valid_and_loads(spark, small_dir, workdir):
    proposal = propose_job_catalog(spark, small_dir)
    assert {r.table_name: (r.mode, r.incremental_field) for r in proposal.collect()} == {
        "txn_log": ("window", "inserted_at"), "accounts": ("snapshot", None), "merchants": ("snapshot", None), "acct_snapshots": ("window", "snapshot_at")}
    tables = TableFolder(spark, small_dir)
    maps, profiles = proposed_maps(proposal), tables("conn_profiles")
    assert validate_catalog(proposal, profiles, maps, {t: tables(t).columns for t in SOURCE_TABLES}).count() == 0
    loader = Loader(spark, tables.source(SOURCE_TABLES), state_path=f"{workdir}/state", target_root=f"{workdir}/targets")
    done = loader.run(loader.plan(proposal, profiles, maps), dt.datetime(2025, 1, 1), on_error="stop")
    report = {r["job_id"]: r.asDict() for r in loader.report(done).collect()}
    assert len(report) == 4 and not [r for r in report.values() if r["status"] == "failed"]


def test_no_tables_give_no_jobs(spark):
    assert propose_catalog(spark, {}, "s", "/t").count() == 0

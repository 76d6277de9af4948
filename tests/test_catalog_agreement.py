"""The dry run against a real run, repeated backfills, catalogs in other layouts, merges that stop half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import bag
from sluice.__main__ import main
from sluice.operators.versions import KeyedTable
from sluice.plans import catalog, dryrun, runs
from sluice.sources.tables import TableFolder


def test_dry_run_agrees_with_a_run(spark, small_dir):
    plan = {r.job_id: (r.would_load, r.rows_to_write) for r in dryrun.load_plan_dry_run(spark, small_dir).collect()}
    run = {r.job_id: (r.status == "loaded", r.rows_written) for r in runs.load_catalog_continue_on_error(spark, small_dir).collect()}
    assert plan == run


def test_catalogs_in_other_layouts_give_the_same_plan(spark, small_dir):
    t = TableFolder(spark, small_dir)
    jobs, profiles = t("etl_jobs").where("profile_id = 1"), t("conn_profiles")
    names = {"job_id": "id", "schema_name": "schemaName", "table_name": "tableName"}
    other = profiles.withColumnRenamed("profile_id", "id")
    windows = jobs.where("incremental_field is not null or is_incremental = 0")
    want = {r.job_id: r for r in catalog.normalize_catalog(windows, profiles).drop("source_updated_at").collect()}
    got = {r.job_id: r for r in catalog.normalize_catalog(windows.drop("profile_id").withColumnsRenamed(names), other).drop("source_updated_at").collect()}
    assert want and {k: (r.source_table, r.mode, r.url_prefix, r.cursor_column) for k, r in got.items()} == {
        k: (r.source_table, r.mode, r.url_prefix, r.cursor_column) for k, r in want.items()}
    copies = t("etl_jobs").where("incremental_field is null")
    dated = copies.withColumn("incremental_field", F.col("source_updated_at")).drop("source_updated_at").withColumnsRenamed(names)
    assert bag(catalog.normalize_catalog(dated, other).collect()) == bag(catalog.normalize_catalog(copies, profiles).collect())


def test_merge_that_stops_leaves_the_table(spark, workdir, monkeypatch):
    rows = lambda x: spark.createDataFrame([(1, x, x)], "txn_id long, updated_at int, inserted_at int")
    table = KeyedTable(spark, workdir + "/keyed")
    table.merge(rows(1))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr("sluice.operators.versions.rename_folder", stop)
        table.merge(rows(2), 7)
    assert [tuple(r) for r in table.read().collect()] == [(1, 1, 1)]
    table.merge(rows(2), 7)
    table.merge(rows(3), 7)
    assert [tuple(r) for r in table.folded(workdir + "/new").read().collect()] == [(1, 2, 2)]


def test_cli_catches_up(spark, small_dir, capsys, tmp_path):
    assert main(["run", small_dir, "--catch-up", "--job", "106", "--now", "2024-06-05T00:00:00", "--target-root", str(tmp_path / "t"),
                 "--state", str(tmp_path / "state")]) == 0
    assert "window_start" in capsys.readouterr().out

"""The command line entry point runs the reports and the dry run."""

from __future__ import annotations

from sluice.__main__ import main


def test_cli_run_writes_report(spark, small_dir, capsys, tmp_path):
    state = str(tmp_path / "state")
    assert main(["run", small_dir, "--now", "2025-01-02T00:00:00", "--target-root", str(tmp_path / "t"),
                 "--state", state]) == 0
    report = spark.read.parquet(state + "/reports/run_report")
    assert report.count() > 0 and "loaded" in {r.status for r in report.collect()}

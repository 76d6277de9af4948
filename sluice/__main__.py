"""Command line: run the loader or one of the reports over a folder of tables.

    python -m sluice run      DATA_DIR [--now ISO] [--stop-on-error] [--catch-up] [--target-root DIR] [--state DIR]
                                       [--jdbc PROPS.json [--config-url URL] [--partition TABLE=COLUMN:N]...]
    python -m sluice dry-run  DATA_DIR
    python -m sluice validate DATA_DIR
    python -m sluice report   NAME DATA_DIR [--out DIR]

``DATA_DIR`` holds the config tables (``etl_jobs``, ``field_maps``,
``conn_profiles``, ``load_runs``) and the source tables as Parquet.  With
``--jdbc``, source tables are read from the databases the catalog's
connection profiles name, using the JDBC properties in the given JSON file
(user, password, driver: credentials stay in that file), and with
``--config-url`` the control tables are read from that database too.  The Spark
master and settings come from the usual ``spark-submit`` options or
``SPARK_*`` environment.  Reports print to the console, or are written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from sluice.operators import profiling, quality, snapshots, versions
from sluice.plans import catalog, dryrun, history, runs
from sluice.plans.catalog import WINDOW
from sluice.plans.loads import ALL_MODES, ROW_WINDOW_MODES, SNAPSHOT_MODES, Loader
from sluice.plans.control import ControlTable, state_updates
from sluice.sources.jdbc import JdbcSource
from sluice.sources.tables import SOURCE_TABLES, TableFolder
from sluice.workspace import new_workdir, scale_settings

# Reports available by name from the command line.
REPORTS = {
    "current_job_state": history.current_job_state,
    "failed_run_report": history.failed_run_report,
    "windows_to_reload": history.windows_to_reload,
    "run_duration_stats": history.run_duration_stats,
    "window_gaps_overlaps": history.window_gaps_overlaps,
    "job_freshness_lag": history.job_freshness_lag,
    "reconcile_run_counts": history.reconcile_run_counts,
    "missed_rows_audit": history.missed_rows_audit,
    "daily_window_counts": profiling.daily_window_counts,
    "column_profile": profiling.column_profile_job,
    "top_keys_by_rows": profiling.top_keys_by_rows,
    "volume_anomaly_flags": profiling.volume_anomaly_flags,
    "forecast_load_volume": profiling.forecast_load_volume,
    "exact_duplicate_rows": versions.exact_duplicate_rows,
    "snapshot_copies_count": snapshots.snapshot_copies_count,
    "late_arrival_rows": quality.late_arrival_rows,
    "validate_field_maps": catalog.validate_field_maps_job,
}


# Loader name: the modes it handles, and whether field mappings apply.
LOADERS = {"all": (ALL_MODES, True), "mapped": (ROW_WINDOW_MODES, True), "rows": (ROW_WINDOW_MODES, False),
           "snapshot": (SNAPSHOT_MODES, False)}


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("sluice").getOrCreate()
    cores = spark.sparkContext.defaultParallelism
    for k, v in scale_settings(cores, 0).items():
        if k != "spark.sql.shuffle.partitions":  # follows the input's size, which the caller knows
            spark.conf.set(k, v)
    return spark


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="sluice", description=__doc__.split("\n\n")[0])
    sub = ap.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("run", help="run every catalog job once")
    r.add_argument("data_dir")
    r.add_argument("--now", help="run time (ISO); default: the current time")
    r.add_argument("--stop-on-error", action="store_true", help="stop at the first failing job")
    r.add_argument("--loader", choices=sorted(LOADERS), default="all", help="which jobs a run handles (default: all)")
    r.add_argument("--job", type=int, action="append", help="run this job only (repeatable)")
    r.add_argument("--catch-up", action="store_true", help="run the window jobs again and again until their windows reach the run time")
    r.add_argument("--on-replay", choices=["append", "replace"], default="append",
                   help="replace the rows of a window that was written before, or add to them")
    r.add_argument("--on-drift", choices=["record", "fail"], default="record", help="refuse appends that change a column's type")
    r.add_argument("--target-root", help="re-root catalog targets below this folder")
    r.add_argument("--state", help="state folder; default: a new folder under spark.checkpoint.dir")
    r.add_argument("--jdbc", help="JSON file of JDBC properties; source tables are then read through JDBC")
    r.add_argument("--config-url", help="JDBC URL of the config database holding the control tables")
    r.add_argument("--skip-invalid", action="store_true", help="hold out jobs with any problem that validate lists (file sources)")
    r.add_argument("--write-back", metavar="TABLE", help="after the run, write the new windows into this control table of the config database")
    r.add_argument("--partition", action="append", default=[],
                   help="TABLE=COLUMN:N reads TABLE as N concurrent key ranges of COLUMN (repeatable)")
    d = sub.add_parser("dry-run", help="what a run would do, writing nothing")
    d.add_argument("data_dir")
    v = sub.add_parser("validate", help="list every problem of the catalog")
    v.add_argument("data_dir")
    p = sub.add_parser("report", help="one named report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("data_dir")
    p.add_argument("--out", help="write the report here as Parquet instead of printing it")
    args = ap.parse_args(argv)

    if args.cmd == "run" and (args.skip_invalid and args.jdbc or args.write_back and not args.config_url):
        ap.error("--skip-invalid needs a file source, --write-back a config database")
    spark = _session()
    if args.cmd == "run":
        t = TableFolder(spark, args.data_dir)
        modes, mapped = LOADERS[args.loader]
        state = args.state or new_workdir(spark, "state")
        source = t.source(SOURCE_TABLES)
        if args.jdbc:
            with open(args.jdbc) as fh:
                props = json.load(fh)
            parts = {}
            for spec in args.partition:
                table, rest = spec.split("=", 1)
                column, n = rest.rsplit(":", 1)
                parts[table] = (column, int(n))
            source = JdbcSource(spark, props, partitioning=parts)
            if args.config_url:
                config_url = args.config_url

                def t(name):
                    return source.read(name, config_url)
        loader = Loader(spark, source, state_path=state, target_root=args.target_root, modes=modes,
                        use_mappings=mapped, on_replay=args.on_replay, on_drift=args.on_drift)
        plan = loader.plan(t("etl_jobs"), t("conn_profiles"), t("field_maps") if mapped else None, args.job,
                           catalog.validate_catalog_job(spark, args.data_dir) if args.skip_invalid else None)
        now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now()
        if args.catch_up:
            df = runs.catch_up_jobs(loader, [j for j in plan if loader.mode_of(j) == WINDOW and not loader.failure(j, WINDOW)], now)
        else:
            out = loader.run(plan, now, on_error="stop" if args.stop_on_error else "continue")
            df = loader.report(out, reports_dir=f"{state}/reports")
        if args.write_back:
            ControlTable(spark, args.config_url, props, args.write_back).write(state_updates(loader.state.current()))
    elif args.cmd == "dry-run":
        df = dryrun.load_plan_dry_run(spark, args.data_dir)
    elif args.cmd == "validate":
        df = catalog.validate_catalog_job(spark, args.data_dir)
    else:
        df = REPORTS[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
            return 0
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())

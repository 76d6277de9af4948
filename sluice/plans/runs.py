"""Loader runs over a folder holding the config tables and the source tables.

Each function here takes ``(spark, data_dir)``: ``data_dir`` holds
``etl_jobs``, ``field_maps``, ``conn_profiles`` and the source tables as
Parquet.  Targets and job state are written to a fresh working folder under
the session's shared checkpoint folder (catalog target paths are re-rooted
below it), so a run never touches the catalog's real targets; point
:class:`~sluice.plans.loads.Loader` at a real root to load for real.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import parse_ts
from sluice.operators.mapping import rename_mapped
from sluice.operators.windows import CLOSED, LEFT_OPEN, successive_windows
from sluice.plans.catalog import FULL, WINDOW
from sluice.plans.loads import (
    ALL_MODES,
    FAILED,
    ROW_WINDOW_MODES,
    SNAPSHOT_MODES,
    Job,
    Loader,
    LoadError,
    count_window_rows,
)
from sluice.plans.state import STATE_COLUMNS, advance_windows, stamp_runs
from sluice.sinks.parquet import check_drift, read_with_drift
from sluice.sources.tables import SOURCE_TABLES, TableFolder
from sluice.workspace import new_workdir

DEFAULT_NOW = dt.datetime(2025, 1, 2)


def make_loader(spark: SparkSession, data_dir: str, purpose: str, **kwargs) -> tuple[Loader, TableFolder, str]:
    """A loader over ``data_dir``'s source tables writing into a fresh work folder."""
    tables = TableFolder(spark, data_dir)
    work = new_workdir(spark, purpose)
    loader = Loader(spark, tables.source(SOURCE_TABLES), state_path=f"{work}/state",
                    target_root=f"{work}/targets", **kwargs)
    return loader, tables, work


def _run_catalog(spark, data_dir, purpose, now, modes, use_mappings, on_error) -> DataFrame:
    loader, t, work = make_loader(spark, data_dir, purpose, modes=modes, use_mappings=use_mappings)
    maps = t("field_maps") if use_mappings else None
    plan = loader.plan(t("etl_jobs"), t("conn_profiles"), maps)
    return loader.report(loader.run(plan, parse_ts(now), on_error=on_error), reports_dir=f"{work}/reports")


def selective_load_run(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The mapped loader over the whole catalog: window jobs append their mapped
    rows, full jobs overwrite, windows advance; one report row per job."""
    return _run_catalog(spark, data_dir, "selective-load", now, ROW_WINDOW_MODES, True, "stop")


def row_window_upload_run(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The all-columns loader: like the mapped loader, with mappings ignored."""
    return _run_catalog(spark, data_dir, "row-window-upload", now, ROW_WINDOW_MODES, False, "stop")


def snapshot_upload_run(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The snapshot loader: due snapshot jobs append a whole copy, full jobs
    overwrite, every tested snapshot job advances."""
    return _run_catalog(spark, data_dir, "snapshot-upload", now, SNAPSHOT_MODES, False, "stop")


def load_catalog(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every job in its own mode with mappings; the first failure stops the run."""
    return _run_catalog(spark, data_dir, "load-catalog", now, ALL_MODES, True, "stop")


def load_catalog_continue_on_error(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every job in its own mode with mappings; a failing job affects no other."""
    return _run_catalog(spark, data_dir, "load-catalog-isolated", now, ALL_MODES, True, "continue")


def run_catalogs(spark: SparkSession, data_dir: str, catalogs: dict[str, tuple[DataFrame, DataFrame | None]], profiles: DataFrame,
                 now=DEFAULT_NOW, on_error: str = "continue") -> DataFrame:
    """Run several job catalogs once, each as its tool left it; one report row per catalog and job.

    ``catalogs`` maps a name to its jobs and field mappings (or ``None``).  Layouts are told
    apart by their columns, see :func:`~sluice.plans.catalog.conform_catalog`.  State is kept per catalog, so one id
    in two catalogs means two jobs.  Catalogs run one after another, as their jobs may share targets.
    """
    work = new_workdir(spark, "catalogs")
    source = TableFolder(spark, data_dir).source(SOURCE_TABLES)
    report = None
    for name, (jobs, maps) in catalogs.items():
        loader = Loader(spark, source, state_path=f"{work}/state/{name}", target_root=f"{work}/targets", use_mappings=maps is not None)
        done = loader.run(loader.plan(jobs, profiles, maps), parse_ts(now), on_error=on_error)
        part = loader.report(done, reports_dir=f"{work}/reports/{name}").select(F.lit(name).alias("catalog"), "*")
        report = part if report is None else report.union(part)
    return report


# ---------------------------------------------------------------------------
# Single jobs


def load_single(spark: SparkSession, data_dir: str, job_id: int, purpose: str, now=DEFAULT_NOW,
                use_mappings: bool = True, on_replay: str = "append", loader: Loader | None = None):
    """Run one job and return ``(loader, job, outcome)``; a job that fails raises with its reason.

    A window without one of its bounds holds no rows: nothing is run, and the outcome is ``None``.
    """
    t = TableFolder(spark, data_dir)
    if loader is None:
        loader, _, _ = make_loader(spark, data_dir, purpose, use_mappings=use_mappings, on_replay=on_replay)
    plan = loader.plan(t("etl_jobs"), t("conn_profiles"), t("field_maps") if use_mappings else None, [job_id])
    if not plan:
        raise LoadError(f"no job {job_id} in the catalog")
    if loader.failure(plan[0], loader.mode_of(plan[0])) == "null_bound":
        return loader, plan[0], None
    out = loader.run(plan, parse_ts(now), on_error="stop")[0]
    if out.status == FAILED:
        raise LoadError(f"job {job_id} failed: {out.reason}")
    return loader, plan[0], out


def _target_after(loader: Loader, job: Job) -> DataFrame:
    """The job's target read back; a snapshot that was not due and a
    window without bounds give no rows, in the schema they would write."""
    schema = loader.extract(job, FULL).schema
    return loader.read_target(job, schema)


def load_window_mapped(spark: SparkSession, data_dir: str, job_id: int = 106, now=DEFAULT_NOW) -> DataFrame:
    """Load one window job's mapped rows into an empty target; return the target."""
    loader, job, _ = load_single(spark, data_dir, job_id, "load-window-mapped", now)
    return _target_after(loader, job)


def load_window(spark: SparkSession, data_dir: str, job_id: int = 102, now=DEFAULT_NOW) -> DataFrame:
    """Load one window job with all columns into an empty target; return the target."""
    loader, job, _ = load_single(spark, data_dir, job_id, "load-window", now, use_mappings=False)
    return _target_after(loader, job)


def load_snapshot_if_due(spark: SparkSession, data_dir: str, job_id: int = 301, now=DEFAULT_NOW) -> DataFrame:
    """Load one snapshot job into an empty target: a whole copy when due, nothing otherwise."""
    loader, job, _ = load_single(spark, data_dir, job_id, "load-snapshot", now, use_mappings=False)
    return _target_after(loader, job)


def load_full_mapped_into(spark: SparkSession, data_dir: str, job_id: int, loader: Loader,
                          now=DEFAULT_NOW) -> DataFrame:
    """Load one full job (mapped) with a given loader; return its target."""
    _, job, _ = load_single(spark, data_dir, job_id, "load-full", now, use_mappings=True, loader=loader)
    return loader.read_target(job)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each window job on ``txn_log`` would write in its current window,
    counted while the rows are written."""
    loader, t, work = make_loader(spark, data_dir, "count-rows", use_mappings=False, max_parallel=8)
    plan = [j for j in loader.plan(t("etl_jobs"), t("conn_profiles")) if j.table_name == "txn_log"]
    return count_window_rows(loader, plan, f"{work}/counted")


def persist_job_state(spark: SparkSession, data_dir: str, runs=None) -> DataFrame:
    """Run loads twice and return the append-only state table they leave.

    Run 1 loads jobs 101, 104 and 301; run 2 loads 101 again from its state
    after run 1.  Each load appends one state row after its data is written.
    """
    runs = runs or [(dt.datetime(2025, 1, 2), [101, 104, 301]), (dt.datetime(2025, 1, 3), [101])]
    loader, t, _ = make_loader(spark, data_dir, "persist-state", use_mappings=False)
    for now, ids in runs:
        plan = loader.plan(t("etl_jobs"), t("conn_profiles"), None, ids)
        loader.run(plan, now, on_error="continue")
    return loader.state.rows().select(*STATE_COLUMNS)


def advance_window(spark: SparkSession, data_dir: str, job_ids=(101, 102, 110, 112, 902, 301)) -> DataFrame:
    """The catalog's windows with the listed jobs moved one day on."""
    jobs = TableFolder(spark, data_dir)("etl_jobs")
    return advance_windows(jobs, job_ids).select(
        "job_id", F.col("start_date_time").cast("timestamp_ntz").alias("start_date_time"),
        F.col("end_date_time").cast("timestamp_ntz").alias("end_date_time"))


def stamp_execution(spark: SparkSession, data_dir: str, job_ids=(101, 104, 301), now=DEFAULT_NOW) -> DataFrame:
    """The catalog's run stamps with the listed jobs stamped ``now``."""
    jobs = TableFolder(spark, data_dir)("etl_jobs")
    return stamp_runs(jobs, job_ids, parse_ts(now)).select(
        "job_id", F.col("execution_date").cast("timestamp_ntz").alias("execution_date"))


# ---------------------------------------------------------------------------
# Catch-up and shared targets


def catch_up(loader: Loader, job: Job, now: dt.datetime, chunk: int = 92, bounds: str = CLOSED) -> list[tuple]:
    """Run a window job again and again until its window end reaches ``now``.

    Runs are executed ``chunk`` at a time as one scan and one write: the rows
    of each run's window are tagged with its run number (a row in several
    overlapping windows is written once per window, as separate runs would),
    written into one replayable partition per chunk, and counted per run by
    an observation on the written plan.  After each chunk's write, one state
    row per run is committed, so a restart resumes after the last committed
    run and a replay of an uncommitted chunk overwrites its own partitions.

    Returns ``(job_id, run_no, window_start, window_end, rows_written)`` per run.
    """
    if loader.failure(job, WINDOW) is not None:
        raise LoadError(f"job {job.job_id} cannot run: {loader.failure(job, WINDOW)}")
    step = loader.step
    out = []
    source = loader.source.read(job.table_name, job.source_url)
    while job.end < now:
        remaining = math.ceil((now - job.end) / step)
        n = min(chunk, remaining)
        tagged = successive_windows(source, job.incremental_field, job.start, job.end, n, step, bounds, "_run")
        if loader.use_mappings and job.fields:
            tagged = rename_mapped(tagged, [*job.fields, ("_run", "_run")])
        # The chunk is one write into one folder named by the job and its first window,
        # so replaying an uncommitted chunk replaces exactly what it wrote.
        obs = Observation(f"catchup_{job.job_id}_{uuid.uuid4().hex[:12]}")
        counted = tagged.observe(obs, *[F.count(F.when(F.col("_run") == i, True)).alias(f"r{i}") for i in range(n)])
        (counted.drop("_run").write.mode("overwrite").option("maxRecordsPerFile", "1000000")
         .parquet(loader.load_folder(job, replace=True)))
        counts = obs.get
        state_rows = []
        for i in range(n):
            ws, we = job.start + i * step, job.end + i * step
            run_no = job.run_seq + i + 1
            out.append((job.job_id, run_no, ws, we, int(counts.get(f"r{i}", 0))))
            state_rows.append((job.job_id, run_no, ws + step, we + step, now))
        loader.commit_rows(state_rows)
        job.run_seq += n
        job.start, job.end = job.start + n * step, job.end + n * step
    return out


def catch_up_jobs(loader: Loader, jobs: list[Job], now: dt.datetime, chunk: int = 92) -> DataFrame:
    """:func:`catch_up` for several window jobs; one row per run."""
    rows = []
    # Jobs with distinct targets catch up concurrently; state commits are serialised.
    by_target: dict[str, list[Job]] = {}
    for job in jobs:
        by_target.setdefault(loader.target_of(job), []).append(job)

    def run_group(group):
        return [r for job in group for r in catch_up(loader, job, now, chunk)]

    with ThreadPoolExecutor(max_workers=loader.max_parallel) as pool:
        for part in pool.map(run_group, by_target.values()):
            rows += part
    loader.flush()
    return loader.spark.createDataFrame(rows, "job_id bigint, run_no int, window_start timestamp_ntz, "
                                       "window_end timestamp_ntz, rows_written bigint")


def catch_up_to_now(spark: SparkSession, data_dir: str, job_ids=(101, 104, 105), now=DEFAULT_NOW,
                    chunk: int = 92) -> DataFrame:
    """Run each listed window job until it has caught up to ``now``; one row per run.

    ``chunk`` runs share one scan and one write; state is committed after each chunk.
    """
    loader, t, _ = make_loader(spark, data_dir, "catch-up", use_mappings=False)
    plan = loader.plan(t("etl_jobs"), t("conn_profiles"), None, list(job_ids))
    return catch_up_jobs(loader, plan, parse_ts(now), chunk)


def check_schema_drift(spark: SparkSession, data_dir: str, first_job: int = 101, next_job: int = 111,
                       now=DEFAULT_NOW) -> DataFrame:
    """Drift report for appending ``next_job``'s mapped rows onto the target that
    ``first_job`` loaded (the two share a target path), made before the append."""
    loader, job, _ = load_single(spark, data_dir, first_job, "schema-drift", now)
    t = TableFolder(spark, data_dir)
    nxt = loader.plan(t("etl_jobs"), t("conn_profiles"), t("field_maps"), [next_job])[0]
    if loader.target_of(nxt) != loader.target_of(job):
        raise LoadError("the two jobs do not share a target")
    return check_drift(spark, loader.target_of(job), loader.extract(nxt, loader.mode_of(nxt)))


def read_target_with_drift(spark: SparkSession, data_dir: str, first_job: int = 101, next_job: int = 111,
                           now=DEFAULT_NOW) -> DataFrame:
    """Load two jobs that share a target, then read the target with all columns of both."""
    loader, job, _ = load_single(spark, data_dir, first_job, "read-drift", now)
    first_cols = loader.read_target(job).columns
    load_single(spark, data_dir, next_job, "read-drift", now, loader=loader)
    merged = read_with_drift(spark, loader.target_of(job))
    order = first_cols + [c for c in merged.columns if c not in first_cols]
    return merged.select(*order)


def arrival_watermark_load(spark: SparkSession, data_dir: str, job_id: int = 104, now=DEFAULT_NOW,
                           chunk: int = 92) -> DataFrame:
    """Load a job by arrival watermark: each daily run takes the rows that arrived
    after the previous run's mark, up to and including its own.

    The job's cursor must be an arrival stamp (when the row reached the
    source, like ``inserted_at``), so every row with a stamp up to a mark has
    arrived by the time that mark is taken.  Run ``k`` loads ``(W + (k-1) days,
    W + k days]`` from the job's window start ``W``, until the next mark would lie after ``now``: consecutive runs neither
    overlap nor leave gaps, and a late row lands in the run after it arrives
    instead of being skipped.  One row per run: job, run number, the two
    marks and rows written.
    """
    loader, t, _ = make_loader(spark, data_dir, "arrival-watermark", use_mappings=False)
    job = loader.plan(t("etl_jobs"), t("conn_profiles"), None, [job_id])[0]
    if job.start is None:
        raise LoadError(f"job {job_id} has no starting mark")
    job.end = job.start + loader.step
    out = catch_up(loader, job, parse_ts(now) + dt.timedelta(microseconds=1), chunk, LEFT_OPEN)
    loader.flush()
    return spark.createDataFrame(out, "job_id bigint, run_no int, watermark_from timestamp_ntz, "
                                      "watermark_to timestamp_ntz, rows_written bigint")

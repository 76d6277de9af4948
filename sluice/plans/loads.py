"""The loader: runs catalog jobs as Spark reads and writes.

One run works like this:

1. **Plan.**  The catalog, each job's newest state, its connection profile and
   its field mapping are joined into one row per job and collected once --
   the only collect of a run, bounded by the size of the catalog.
2. **Check.**  Every job is checked before anything is written: profile and
   URL present, table present in the source (names compared exactly), target
   name not empty, cursor column present and bounds set (window jobs), and a
   usable mapping (no unknown column, no repeated target name).
3. **Load.**  Per job one extract -- ``where`` on the window, then one
   ``select`` that keeps and renames the mapped columns, both pushed into the
   source scan -- and one write: append for window and snapshot jobs,
   overwrite for full jobs.  The row count is observed during the write.
4. **Commit.**  After the write, window and snapshot jobs append their moved
   window (and, when they wrote, the run time) to the state table.

Two failure policies exist.  ``stop`` keeps the order of a sequential run: the
first failing job (in job id order) is ``failed`` and every later job
``not_run``.  ``continue`` judges each job on its own row; failures touch no
other job, and independent targets are loaded concurrently.

Modes: ``full`` (flag 0) overwrites; ``window`` (flag 1 with a cursor column)
appends the rows inside ``[start, end]``; ``snapshot`` (flag 1 without one)
appends a whole copy when the source changed inside the window; anything
else is ``skip``.  Each loader flavour names the modes it handles; jobs of
other modes are reported as skipped.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.mapping import MappingError, rename_mapped, resolve_mapping
from sluice.operators.windows import in_window
from sluice.plans.catalog import FULL, SKIP, SNAPSHOT, WINDOW, conform_catalog, conform_maps, conform_profiles, hold_out_invalid
from sluice.plans.state import AttemptLog, StateTable
from sluice.sinks.parquet import DRIFT_SCHEMA, LOAD_PARTITION, drift_report, has_plain_files, write_counted
from sluice.sources.tables import SourceUnreachable
from sluice.workspace import path_exists

# Report statuses.
LOADED, NOT_DUE, SKIPPED, FAILED, NOT_RUN = "loaded", "not_due", "skipped", "failed", "not_run"

REPORT_SCHEMA = ("job_id bigint, mode string, status string, rows_written bigint, target_path string, "
                 "start_date_time timestamp_ntz, end_date_time timestamp_ntz, execution_date timestamp_ntz")
REPORT_COLUMNS = ["job_id", "mode", "status", "rows_written", "target_path", "start_date_time",
                  "end_date_time", "execution_date"]

# Modes each loader flavour handles.
ALL_MODES = frozenset({FULL, WINDOW, SNAPSHOT})
ROW_WINDOW_MODES = frozenset({FULL, WINDOW})
SNAPSHOT_MODES = frozenset({FULL, SNAPSHOT})

# Every append goes into a folder of its own below the target, named by job and window.
WINDOW_PARTITION = LOAD_PARTITION


class LoadError(RuntimeError):
    """A job that cannot be loaded; raised by single-job loads."""


class DriftError(LoadError):
    """An append whose columns would change the type of a column already stored."""


@dataclass
class Job:
    """One planned job: its catalog row with state applied, profile URL and mapping."""

    job_id: int
    profile_id: int | None
    schema_name: str | None
    table_name: str | None
    location: str | None
    hdfs_file_name: str | None
    is_incremental: int | None
    incremental_field: str | None
    source_updated_at: dt.datetime | None
    start: dt.datetime | None
    end: dt.datetime | None
    execution_date: dt.datetime | None
    jdbc_url: str | None
    fields: list[tuple[str, str]] = field(default_factory=list)
    run_seq: int = 0

    @property
    def target_path(self) -> str | None:
        if self.location is None or self.hdfs_file_name is None:
            return None
        return self.location + self.hdfs_file_name

    @property
    def source_url(self) -> str | None:
        if self.jdbc_url is None or self.schema_name is None:
            return None
        return self.jdbc_url + self.schema_name

    @property
    def catalog_mode(self) -> str:
        f, c = self.is_incremental, self.incremental_field
        if f == 0:
            return FULL
        if f == 1:
            return WINDOW if c is not None else SNAPSHOT
        return SKIP

    def is_due(self) -> bool:
        u, s, e = self.source_updated_at, self.start, self.end
        return u is not None and s is not None and e is not None and s <= u <= e


@dataclass
class Outcome:
    job: Job
    mode: str
    status: str
    rows: int = 0
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    execution_date: dt.datetime | None = None
    reason: str | None = None
    replayed: bool = False

    def row(self) -> tuple:
        return (self.job.job_id, self.mode, self.status, self.rows, self.job.target_path,
                self.start, self.end, self.execution_date)


def physical_path(target_path: str, target_root: str | None) -> str:
    """Where a catalog target is written.

    Without a root the catalog path is used as is.  With one, the catalog path
    is re-rooted below it (``hdfs://nn/raw/x`` becomes ``<root>/hdfs/nn/raw/x``),
    which is how a staging or rehearsal run writes the same layout elsewhere.
    """
    if target_root is None:
        return target_path
    if "://" in target_path:
        scheme, rest = target_path.split("://", 1)
        rel = f"{scheme}/{rest}"
    else:
        rel = target_path.lstrip("/")
    return f"{target_root.rstrip('/')}/{rel}"


def _message(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


class Loader:
    """Runs catalog jobs against one source, writing targets and job state.

    ``source`` is a :class:`~sluice.sources.tables.ParquetSource` or a
    :class:`~sluice.sources.jdbc.JdbcSource`.  ``state_path`` holds the
    append-only state table (and the attempt log beside it).  With
    ``on_replay="replace"``, window jobs write one partition per window, so a
    rerun of a window that was written but never committed replaces that
    window's rows instead of appending them again.

    Before each append to an existing target the stored and incoming schemas
    are compared (from file footers).  Differences are kept and written
    beside the run report; with ``on_drift="fail"`` an append that would
    change a stored column's type fails the job before anything is written.
    """

    def __init__(self, spark: SparkSession, source, state_path: str, target_root: str | None = None,
                 modes: frozenset[str] = ALL_MODES, use_mappings: bool = True, on_replay: str = "append",
                 max_parallel: int = 8, step_days: int = 1, on_drift: str = "record"):
        if on_replay not in ("append", "replace"):
            raise ValueError("on_replay is 'append' or 'replace'")
        if on_drift not in ("record", "fail"):
            raise ValueError("on_drift is 'record' or 'fail'")
        self.on_drift = on_drift
        self.drift: list[tuple] = []
        self.spark = spark
        self.source = source
        self.state = StateTable(spark, f"{state_path.rstrip('/')}/job_state")
        self.attempts = AttemptLog(spark, f"{state_path.rstrip('/')}/attempts")
        self.target_root = target_root
        self.modes = modes
        self.use_mappings = use_mappings
        self.on_replay = on_replay
        self.max_parallel = max(1, max_parallel)
        self.step = dt.timedelta(days=step_days)
        # Appends to the shared state and attempt folders are serialised: two
        # concurrent writes into one folder would share its staging directory.
        # State rows are committed by one background thread, in submission
        # order, each after its own job's data write, so the next job's write
        # overlaps the previous job's commit.
        self._state_lock = threading.Lock()
        self._committer = ThreadPoolExecutor(max_workers=1, thread_name_prefix="sluice-state")
        self._pending: list = []
        self._queue_lock = threading.Lock()
        self._queued: list[tuple] = []
        self._columns_cache: dict[tuple, list[str] | None] = {}

    # -- planning ----------------------------------------------------------

    def plan(self, etl_jobs: DataFrame, conn_profiles: DataFrame, field_maps: DataFrame | None = None,
             job_ids: list[int] | None = None, problems: DataFrame | None = None) -> list[Job]:
        """Collect the run plan: one :class:`Job` per catalog row, in job id order.

        With ``problems`` (a validation report) the jobs it names are held out of the run.
        """
        etl_jobs = conform_catalog(etl_jobs)
        if problems is not None:
            etl_jobs = hold_out_invalid(etl_jobs, problems)
        if job_ids is not None:
            etl_jobs = etl_jobs.where(F.col("job_id").isin([int(i) for i in job_ids]))
        jobs = self.state.overlay(etl_jobs, seq_col="run_seq")
        prof = conform_profiles(conn_profiles).select("profile_id", "jdbc_url")
        j = jobs.join(prof, "profile_id", "left")
        if field_maps is not None and self.use_mappings:
            m = (conform_maps(field_maps).groupBy(F.col("etl_table_id").alias("job_id"))
                 .agg(F.array_sort(F.collect_list(F.struct("map_id", "source_field", "destination_field")))
                      .alias("fields")))
            j = j.join(m, "job_id", "left")
        else:
            j = j.withColumn("fields", F.lit(None).cast("array<struct<map_id:bigint,source_field:string,"
                                                         "destination_field:string>>"))
        out = []
        for r in j.orderBy("job_id").collect():
            out.append(Job(
                job_id=r["job_id"], profile_id=r["profile_id"], schema_name=r["schema_name"],
                table_name=r["table_name"], location=r["location"], hdfs_file_name=r["hdfs_file_name"],
                is_incremental=r["is_incremental"], incremental_field=r["incremental_field"],
                source_updated_at=r["source_updated_at"], start=r["start_date_time"], end=r["end_date_time"],
                execution_date=r["execution_date"], jdbc_url=r["jdbc_url"],
                fields=[(f["source_field"], f["destination_field"]) for f in (r["fields"] or [])],
                run_seq=r["run_seq"] or 0,
            ))
        return out

    def mode_of(self, job: Job) -> str:
        m = job.catalog_mode
        return m if m in self.modes else SKIP

    # -- checks ------------------------------------------------------------

    def _columns(self, job: Job) -> list[str] | None:
        key = (job.source_url, job.table_name)
        if key not in self._columns_cache:
            self._columns_cache[key] = self.source.columns(job.table_name, job.source_url)
        return self._columns_cache[key]

    def failure(self, job: Job, mode: str) -> str | None:
        """Why ``job`` cannot load in ``mode``, or ``None``.  Skipped jobs never fail."""
        if mode == SKIP:
            return None
        if job.jdbc_url is None:
            return "missing_profile"
        try:
            cols = self._columns(job)
        except SourceUnreachable as exc:
            return _message(exc)
        if cols is None:
            return "missing_table"
        if job.hdfs_file_name is None or job.hdfs_file_name.strip() == "" or job.location is None:
            return "empty_target"
        if mode == WINDOW:
            if job.incremental_field not in cols:
                return "missing_cursor"
            if job.start is None or job.end is None:
                return "null_bound"
        if self.use_mappings and job.fields:
            try:
                resolve_mapping(cols, job.fields)
            except MappingError:
                return "bad_mapping"
        return None

    # -- one job -----------------------------------------------------------

    def extract(self, job: Job, mode: str) -> DataFrame:
        """The rows ``job`` writes: window filter first, then the mapped columns."""
        df = self.source.read(job.table_name, job.source_url)
        if mode == WINDOW:
            df = in_window(df, job.incremental_field, job.start, job.end)
        if self.use_mappings and job.fields:
            df = rename_mapped(df, job.fields)
        return df

    def target_of(self, job: Job) -> str:
        """The folder this loader writes ``job``'s target to."""
        return physical_path(job.target_path, self.target_root)

    def _check_drift(self, job: Job, path: str, df: DataFrame) -> None:
        if not path_exists(self.spark, path):
            return
        stored = self.spark.read.parquet(path).drop(WINDOW_PARTITION).schema
        diffs = [(job.job_id, *d) for d in drift_report(stored, df.schema) if d[3] != "same"]
        with self._queue_lock:
            self.drift.extend(diffs)
        if self.on_drift == "fail" and any(d[4] == "changed" for d in diffs):
            raise DriftError(f"job {job.job_id} would change column types in {path}")

    def _write(self, job: Job, mode: str, df: DataFrame) -> int:
        path = self.target_of(job)
        if mode == FULL:
            return write_counted(df, path, "overwrite")
        self._check_drift(job, path, df)
        replace = mode == WINDOW and self.on_replay == "replace"
        return write_counted(df, self.load_folder(job, replace), "overwrite" if replace else "append")

    def load_folder(self, job: Job, replace: bool = False) -> str:
        """The folder below ``job``'s target that takes the rows of its current window.

        Normal runs, replays and catch-up share this layout, so they add up, and two
        jobs with one target never touch each other's rows.  Overwriting the folder
        also removes old rows when the window is empty now.  A target that holds plain
        files (a full copy, or appends of other tools) is appended to in that layout;
        replacing part of it is refused.
        """
        path = self.target_of(job)
        if has_plain_files(self.spark, path):
            if replace:
                raise LoadError(f"{path} holds files outside window folders; a window of it cannot be replaced")
            return path
        start = f"{job.start:%Y%m%dT%H%M%S%f}" if job.start else "open"
        return f"{path.rstrip('/')}/{WINDOW_PARTITION}=job{job.job_id}-{start}"

    def commit_rows(self, rows: list[tuple]) -> None:
        """Queue state rows for the background committer (after their data is written).

        The committer writes everything queued since its last write in one
        append, so commits keep up however many jobs finish at once.
        """
        with self._queue_lock:
            self._queued.extend(rows)

        def drain():
            with self._queue_lock:
                batch, self._queued = self._queued, []
            if batch:
                try:
                    with self._state_lock:
                        self.state.append(batch)
                except BaseException:
                    with self._queue_lock:  # the next commit writes these rows too
                        self._queued = batch + self._queued
                    raise

        self._pending.append(self._committer.submit(drain))

    def flush(self) -> None:
        """Wait until every queued state row is committed; re-raise a failed commit."""
        pending, self._pending = self._pending, []
        for f in pending:
            f.result()

    def _commit(self, job: Job, start, end, last_run) -> None:
        self.commit_rows([(job.job_id, job.run_seq + 1, start, end, last_run)])
        job.run_seq += 1

    def run_one(self, job: Job, now: dt.datetime, commit: bool = True) -> Outcome:
        """Load one checked job and commit its state after the write."""
        mode = self.mode_of(job)
        if mode == SNAPSHOT and not job.is_due():
            nxt = (self._shift(job.start), self._shift(job.end))
            if commit:
                self._commit(job, nxt[0], nxt[1], job.execution_date)
            return Outcome(job, mode, NOT_DUE, 0, nxt[0], nxt[1], job.execution_date)
        replayed = False
        if mode == WINDOW and self.on_replay == "replace":
            # An earlier attempt at this very window that never committed: this
            # run replays it, and the window's partition is replaced.
            with self._state_lock:
                replayed = self.attempts.attempted(job.job_id, job.start, job.end)
                self.attempts.record(job.job_id, job.start, job.end, now)
        rows = self._write(job, mode, self.extract(job, mode))
        if mode == FULL:
            return Outcome(job, mode, LOADED, rows, job.start, job.end, job.execution_date)
        nxt = (self._shift(job.start), self._shift(job.end))
        if commit:
            self._commit(job, nxt[0], nxt[1], now)
        return Outcome(job, mode, LOADED, rows, nxt[0], nxt[1], now, replayed=replayed)

    def _shift(self, t):
        return None if t is None else t + self.step

    # -- whole runs --------------------------------------------------------

    def run(self, jobs: list[Job], now: dt.datetime, on_error: str = "stop") -> list[Outcome]:
        """Run ``jobs`` (a plan) once; one outcome per job, in job id order."""
        if on_error not in ("stop", "continue"):
            raise ValueError("on_error is 'stop' or 'continue'")
        jobs = sorted(jobs, key=lambda j: j.job_id)
        checked = [(j, self.mode_of(j), self.failure(j, self.mode_of(j))) for j in jobs]
        try:
            if on_error == "stop":
                return self._run_in_order(checked, now)
            return self._run_isolated(checked, now)
        finally:
            self.flush()

    def _idle(self, job: Job, mode: str, status: str, reason: str | None = None) -> Outcome:
        return Outcome(job, mode, status, 0, job.start, job.end, job.execution_date, reason)

    def _run_in_order(self, checked, now) -> list[Outcome]:
        out: list[Outcome] = []
        stopped = False
        for job, mode, reason in checked:
            if stopped:
                out.append(self._idle(job, mode, NOT_RUN))
            elif mode == SKIP:
                out.append(self._idle(job, mode, SKIPPED))
            elif reason is not None:
                out.append(self._idle(job, mode, FAILED, reason))
                stopped = True
            else:
                try:
                    done = self.run_one(job, now)
                    self.flush()  # a job's state is saved before the next job starts
                    out.append(done)
                except Exception as exc:
                    out.append(self._idle(job, mode, FAILED, _message(exc)))
                    stopped = True
        return out

    def _run_isolated(self, checked, now) -> list[Outcome]:
        results: dict[int, Outcome] = {}
        groups: dict[str, list] = defaultdict(list)
        for job, mode, reason in checked:
            if mode == SKIP:
                results[job.job_id] = self._idle(job, mode, SKIPPED)
            elif reason is not None:
                results[job.job_id] = self._idle(job, mode, FAILED, reason)
            else:
                groups[self.target_of(job)].append((job, mode))

        def run_group(items):
            # Jobs sharing a target write one after another, in job id order.
            done = []
            for job, mode in items:
                try:
                    done.append(self.run_one(job, now))
                except Exception as exc:
                    done.append(self._idle(job, mode, FAILED, _message(exc)))
            return done

        with ThreadPoolExecutor(max_workers=self.max_parallel) as pool:
            for done in pool.map(run_group, groups.values()):
                for o in done:
                    results[o.job.job_id] = o
        return [results[j.job_id] for j, _, _ in checked]

    def report(self, outcomes: list[Outcome], reports_dir: str | None = None) -> DataFrame:
        """One row per job: mode, status, rows written, target path and state after the run.

        With ``reports_dir`` the report is also written there as ``run_report``, and
        the full message of every failed job as ``failures``,
        beside the validation report of the same run.
        """
        df = self.spark.createDataFrame([o.row() for o in outcomes], REPORT_SCHEMA)
        if reports_dir:
            df.coalesce(1).write.mode("overwrite").parquet(f"{reports_dir.rstrip('/')}/run_report")
            failures = [(o.job.job_id, o.reason) for o in outcomes if o.status == FAILED]
            (self.spark.createDataFrame(failures, "job_id bigint, reason string").coalesce(1)
             .write.mode("overwrite").parquet(f"{reports_dir.rstrip('/')}/failures"))
            if self.drift:
                (self.spark.createDataFrame(self.drift, "job_id bigint, " + DRIFT_SCHEMA)
                 .coalesce(1).write.mode("overwrite").parquet(f"{reports_dir.rstrip('/')}/drift"))
        return df

    def read_target(self, job: Job, schema=None) -> DataFrame:
        """Read back what ``job``'s target holds, without the replay partition column."""
        path = self.target_of(job)
        if schema is not None and not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path) if schema is not None else self.spark.read.parquet(path)
        return df.drop(WINDOW_PARTITION) if WINDOW_PARTITION in df.columns else df


def count_window_rows(loader: Loader, jobs: list[Job], scratch: str) -> DataFrame:
    """Rows each window job writes in its current window, counted during the write.

    Counted are incremental jobs whose table exists, whose cursor is a column
    of it and whose bounds are both set; profile, target and mapping do not
    change the count.  The extracts are written under ``scratch``
    concurrently, without moving any state; each count is an observation on
    the written plan, not a second scan of the source.
    """
    spark = loader.spark

    def countable(j: Job) -> bool:
        cols = loader._columns(j) if j.table_name is not None else None
        return (j.is_incremental == 1 and cols is not None and j.incremental_field in cols
                and j.start is not None and j.end is not None)

    todo = [j for j in jobs if countable(j)]

    def one(job):
        df = in_window(loader.source.read(job.table_name, job.source_url), job.incremental_field, job.start, job.end)
        return job.job_id, write_counted(df, f"{scratch.rstrip('/')}/job={job.job_id}", "append")

    with ThreadPoolExecutor(max_workers=loader.max_parallel) as pool:
        rows = list(pool.map(one, todo))
    return spark.createDataFrame(rows, "job_id bigint, rows bigint")


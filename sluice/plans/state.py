"""Job state: load windows, run stamps and the append-only state table.

A window job's only state is its window ``[start, end]`` and the time of its
last incremental run.  After each run both bounds move on by one step of
exactly 24 hours (an interval, so time of day and width are kept).  Neither
Parquet nor JDBC offers an in-place UPDATE that is safe to run while other
readers look, so state changes are appended as rows ``(job_id, run_seq,
window_start, window_end, last_run_at)``; a job's newest row overrides the
window stored in the catalog.  Rows are appended only after the job's data is
written, so a crash between the two leaves the window unmoved.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import shift_days, ts_literal
from sluice.workspace import path_exists

STATE_SCHEMA = "job_id bigint, run_seq int, window_start timestamp_ntz, window_end timestamp_ntz, last_run_at timestamp_ntz"
STATE_COLUMNS = ["job_id", "run_seq", "window_start", "window_end", "last_run_at"]


def advance_windows(jobs: DataFrame, job_ids: Iterable[int], days: int = 1,
                    start_col: str = "start_date_time", end_col: str = "end_date_time") -> DataFrame:
    """Move both bounds of the listed jobs on by ``days`` whole days.

    NULL bounds stay NULL; a reversed window stays reversed; every listed job
    moves once however often it is listed.  Other jobs are unchanged.
    """
    ids = sorted(set(int(i) for i in job_ids))
    hit = F.col("job_id").isin(ids)
    return (jobs.withColumn(start_col, F.when(hit, shift_days(start_col, days)).otherwise(F.col(start_col)))
            .withColumn(end_col, F.when(hit, shift_days(end_col, days)).otherwise(F.col(end_col))))


def stamp_runs(jobs: DataFrame, job_ids: Iterable[int], now: dt.datetime, col: str = "execution_date") -> DataFrame:
    """Set ``col`` to ``now`` on the listed jobs, keyed by job id; others keep theirs."""
    ids = sorted(set(int(i) for i in job_ids))
    dtype = jobs.schema[col].dataType
    return jobs.withColumn(col, F.when(F.col("job_id").isin(ids), ts_literal(now, dtype)).otherwise(F.col(col)))


class StateTable:
    """Append-only job state kept as a Parquet folder.

    Each committed run adds one row per job.  ``current()`` reduces the folder
    to the newest row per job with one aggregate (``max`` over the struct led
    by ``run_seq``), so it stays one pass however long the history grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Whether any state has been committed yet."""
        return path_exists(self.spark, self.path)

    def rows(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)

    def current(self) -> DataFrame:
        """Newest state row per job."""
        r = self.rows()
        best = r.groupBy("job_id").agg(F.max(F.struct("run_seq", "window_start", "window_end", "last_run_at"))
                                       .alias("s"))
        return best.select("job_id", "s.run_seq", "s.window_start", "s.window_end", "s.last_run_at")

    def latest_by_job(self) -> dict[int, tuple]:
        """Newest ``(run_seq, window_start, window_end, last_run_at)`` per job, for a
        run plan.  Bounded by the number of jobs in the catalog."""
        return {r["job_id"]: (r["run_seq"], r["window_start"], r["window_end"], r["last_run_at"])
                for r in self.current().collect()}

    def append(self, rows: list[tuple]) -> None:
        """Commit state rows ``(job_id, run_seq, window_start, window_end, last_run_at)``."""
        if rows:
            self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def overlay(self, jobs: DataFrame, start_col: str = "start_date_time", end_col: str = "end_date_time",
                run_col: str = "execution_date", seq_col: str | None = None) -> DataFrame:
        """The catalog with each job's newest state overriding its window and stamp.

        With ``seq_col``, the job's last committed ``run_seq`` (NULL before its
        first run) is added under that name.
        """
        if not self.exists():
            return jobs if seq_col is None else jobs.withColumn(seq_col, F.lit(None).cast("int"))
        cur = self.current().select(
            "job_id", F.col("window_start").alias("_ws"), F.col("window_end").alias("_we"),
            F.col("last_run_at").alias("_lr"), F.col("run_seq").alias("_seq"), F.lit(True).alias("_has_state"))
        j = jobs.join(cur, "job_id", "left")
        has = F.col("_has_state").isNotNull()
        out = (j.withColumn(start_col, F.when(has, F.col("_ws")).otherwise(F.col(start_col)))
               .withColumn(end_col, F.when(has, F.col("_we")).otherwise(F.col(end_col)))
               .withColumn(run_col, F.when(has, F.col("_lr")).otherwise(F.col(run_col))))
        if seq_col is not None:
            out = out.withColumnRenamed("_seq", seq_col)
        return out.drop("_ws", "_we", "_lr", "_seq", "_has_state")


class AttemptLog:
    """Append-only log of load attempts, written before each window write.

    A job whose newest attempt is for its current window, with no state row
    committing that window, stopped after (or while) writing: its rerun is a
    replay of that window.  The log is partitioned by job, so a lookup reads
    only its own job's attempts however long the history grows.
    """

    SCHEMA = "job_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, started_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def record(self, job_id: int, start, end, now) -> None:
        (self.spark.createDataFrame([(job_id, start, end, now)], self.SCHEMA)
         .write.mode("append").partitionBy("job_id").parquet(self.path))

    def attempted(self, job_id: int, start, end) -> bool:
        if not path_exists(self.spark, self.path):
            return False
        rows = self.spark.read.parquet(self.path)
        hit = rows.where((F.col("job_id") == job_id) & (F.col("window_start") == ts_literal(start))
                         & (F.col("window_end") == ts_literal(end)))
        return hit.limit(1).count() > 0

"""Structured Streaming forms of the loads.

The batch loader runs a window job once per window.  These jobs instead
follow a source folder as files arrive and keep their targets current,
with progress in a checkpoint folder so a stop and restart resumes where it
left off:

* :func:`window_append_stream` -- rows inside a job's window, appended to its
  target through Spark's file sink (exactly once: the sink's log names the
  files each batch committed);
* :func:`lateness_counts_stream` -- rows per business day split into on-time
  and dropped by a fixed allowed lateness; each micro-batch's counts are
  written to their own partition (a replayed batch rewrites only itself) and
  the result is their sum, so it depends on the values, not on batch timing;
* :func:`dedupe_stream` -- exact repeated rows dropped, by comparison with what
  earlier batches wrote for the same arrival days;
* :func:`upsert_stream` -- each batch merged into a keyed table of latest
  versions (:class:`~sluice.operators.versions.KeyedTable`);
* :func:`job_state_stream` -- each job's current load state kept from the run
  log, as one small row per job and batch.

All of them run with ``trigger(availableNow=True)`` by default: process
everything present, then stop; run again later to pick up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.versions import KeyedTable
from sluice.operators.windows import window_condition
from sluice.functions.timeutil import shift_days
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir, path_exists, path_is_dir


def file_stream(spark: SparkSession, folder: str, file_filter: str | None = None, schema=None,
                max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally filtered by name).

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    The schema is fixed up front (from the files present when not given), as
    a stream cannot infer it per batch.
    """
    r = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_filter:
        r = r.option("pathGlobFilter", file_filter)
    if schema is None:
        b = spark.read
        if file_filter:
            b = b.option("pathGlobFilter", file_filter)
        schema = b.parquet(folder).schema
    return r.schema(schema).parquet(folder)


def _run(writer, checkpoint: str, trigger_once: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w
    return w


def window_append_stream(stream: DataFrame, target: str, checkpoint: str, column: str, start, end):
    """Start appending the stream's rows inside ``[start, end]`` to ``target``."""
    rows = stream.where(window_condition(stream, column, start, end))
    q = _run(rows.writeStream.format("parquet").outputMode("append"), checkpoint).start(target)
    return q


def lateness_counts_stream(stream: DataFrame, partials: str, checkpoint: str, cursor: str = "created_at",
                           arrival: str = "inserted_at", allowed_days: int = 1):
    """Start counting on-time and dropped rows per business day.

    A row of day ``d`` is on time when it arrives no later than the end of
    day ``d + allowed_days``.  The classification uses only the row's values,
    so every micro-batch adds its own counts; nothing is held in memory
    between batches, and each batch's counts land in their own partition.
    """
    day = F.to_date(F.col(cursor))
    deadline = shift_days(day.cast("timestamp_ntz"), allowed_days + 1)
    tagged = (stream.where(F.col(cursor).isNotNull())
              .select(day.alias("day"), (F.col(arrival) <= deadline).alias("on_time")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("day").agg(F.count(F.when(F.col("on_time"), True)).alias("on_time_rows"),
                                          F.count(F.when(~F.col("on_time"), True)).alias("dropped_rows"))
        (counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(partials))

    return _run(tagged.writeStream.foreachBatch(write_batch), checkpoint).start()


def lateness_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Per day: on-time and dropped rows, summed over all committed batches."""
    if not path_exists(spark, partials):
        return spark.createDataFrame([], "day date, on_time_rows bigint, dropped_rows bigint")
    p = spark.read.parquet(partials)
    return p.groupBy("day").agg(F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
                                F.sum("dropped_rows").cast("bigint").alias("dropped_rows"))


def dedupe_stream(stream: DataFrame, target: str, checkpoint: str, arrival: str = "inserted_at"):
    """Start writing each distinct row of the stream once, in whatever order files come.

    Exact repeats share their arrival day, so a batch is compared with the rows
    that earlier batches wrote for its own days; the target is the only state.
    Each batch has its own folder, which a replay after a restart overwrites.
    """
    cols = stream.columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().withColumn("arrival_day", F.to_date(arrival))
        if path_exists(spark, target):
            stored = spark.read.parquet(target).where(F.col("batch_id") < batch_id)
            days = rows.select("arrival_day").distinct().withColumnRenamed("arrival_day", "_day")
            stored = stored.join(days, stored["arrival_day"].eqNullSafe(days["_day"]), "left_semi")
            same = [rows[c].eqNullSafe(stored[c]) for c in [*cols, "arrival_day"]]
            rows = rows.join(stored, same, "left_anti")
        rows.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{target}/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint).start()


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str):
    """Start merging each micro-batch into ``table`` (latest version per key)."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint).start()


# ---------------------------------------------------------------------------
# Job state from the run log

def job_state_stream(stream: DataFrame, target: str, checkpoint: str):
    """Start maintaining each job's current state from a stream of run-log rows.

    Each micro-batch adds, per job, its last ok run and its failed runs, in a
    partition of its own that a replay rewrites.
    """
    state = F.lower(F.trim("status"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ok = F.when(state == "ok", F.struct("started_at", "run_id", "window_start", "window_end"))
        failed = F.when(state == "failed", F.struct("started_at", "run_id"))
        (batch.groupBy("job_id").agg(F.max(ok).alias("last"), F.collect_set(failed).alias("failed"))
         .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint).start()


def job_state_table(spark: SparkSession, target: str) -> DataFrame:
    """Each job's current state: its last ok run over all batches, and the distinct failed runs since."""
    jobs = spark.read.parquet(target).groupBy("job_id").agg(
        F.max("last").alias("s"), F.flatten(F.collect_list("failed")).alias("failed"))
    since = F.filter("failed", lambda f: F.col("s").isNull() | (f["started_at"] > F.col("s.started_at")))
    return jobs.select(
        "job_id", F.col("s.run_id").alias("last_ok_run_id"),
        F.col("s.window_start").alias("last_ok_window_start"),
        F.col("s.window_end").alias("last_ok_window_end"),
        shift_days(F.col("s.window_start"), 1).alias("next_window_start"),
        shift_days(F.col("s.window_end"), 1).alias("next_window_end"),
        F.size(F.array_distinct(F.array_compact(F.transform(since, lambda f: f["run_id"])))).cast("bigint").alias("failed_since"))


# ---------------------------------------------------------------------------
# Table-level jobs: follow a table's files in a folder


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Follow table ``table`` of ``data_dir`` as a file stream.

    A table stored as a folder of files is followed as that folder, at most
    ``max_files_per_trigger`` files per micro-batch; a table stored as one
    file is picked out of ``data_dir`` by its name.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if path_is_dir(spark, path):
        return file_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, data_dir, f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_window_append(spark: SparkSession, data_dir: str, job_id: int = 101) -> DataFrame:
    """Follow the transaction files and append the rows of a catalog job's window; return the target."""
    job = TableFolder(spark, data_dir)("etl_jobs").where(F.col("job_id") == job_id).select(
        "incremental_field", "start_date_time", "end_date_time").first()
    if job is None or None in job:
        raise ValueError(f"job {job_id} is no window job with both bounds")
    work = new_workdir(spark, "stream-window")
    rows = table_stream(spark, data_dir, "txn_log")
    _await(window_append_stream(rows, f"{work}/target", f"{work}/checkpoint", *job))
    return spark.read.schema(rows.schema).parquet(f"{work}/target")


def stream_daily_counts_with_lateness(spark: SparkSession, data_dir: str, allowed_days: int = 1) -> DataFrame:
    """Follow the transaction files and count on-time and dropped rows per business day."""
    work = new_workdir(spark, "stream-lateness")
    _await(lateness_counts_stream(table_stream(spark, data_dir, "txn_log"), f"{work}/partials",
                                  f"{work}/checkpoint", allowed_days=allowed_days))
    return lateness_counts(spark, f"{work}/partials")


def stream_dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the transaction files and write each distinct row once; return the target."""
    work = new_workdir(spark, "stream-dedupe")
    rows = table_stream(spark, data_dir, "txn_log")
    _await(dedupe_stream(rows, f"{work}/target", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/target").select(*rows.columns)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the transaction files and keep the latest version per transaction."""
    work = new_workdir(spark, "stream-upsert")
    table = KeyedTable(spark, f"{work}/table")
    _await(upsert_stream(table_stream(spark, data_dir, "txn_log"), table, f"{work}/checkpoint"))
    return table.read()


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the run-log files and keep each job's current load state."""
    work = new_workdir(spark, "stream-job-state")
    _await(job_state_stream(table_stream(spark, data_dir, "load_runs"), f"{work}/state", f"{work}/checkpoint"))
    return job_state_table(spark, f"{work}/state")

"""Dry run of a catalog: what each job would do, without writing anything.

Operators look at this before a run: each job's mode, every problem that
would stop it, whether it would load, and how many rows it would write.
Window counts for all jobs on one source table come from a single scan of
that table, with one conditional count per job (the job list is bounded by
the catalog), so a catalog of many window jobs on one large table still
reads it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import ts_literal
from sluice.operators.windows import qcol
from sluice.plans.catalog import SNAPSHOT, WINDOW, conform_catalog, load_mode, source_columns_of, validate_catalog
from sluice.sources.tables import SOURCE_TABLES, TableFolder

#: Problems that a run reports but loads in spite of.
WARNINGS = ("shared_target", "reversed_window")

DRY_RUN_SCHEMA = "job_id bigint, rows_to_write bigint"


def rows_per_job(spark: SparkSession, jobs: list, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each job would write: window jobs count their window, others their table.

    ``jobs`` holds ``(job_id, mode, table, cursor, start, end, due)`` tuples for
    jobs that would load.  One aggregate per table computes every count.
    """
    out = []
    by_table: dict[str, list] = {}
    for j in jobs:
        by_table.setdefault(j[2], []).append(j)
    for table, js in by_table.items():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_all")]
        for job_id, mode, _, cursor, start, end, _due in js:
            if mode == WINDOW:
                c = qcol(cursor)
                dtype = df.schema[cursor].dataType
                cond = (c >= ts_literal(start, dtype)) & (c <= ts_literal(end, dtype))
                aggs.append(F.count(F.when(cond, True)).alias(f"w{job_id}"))
        row = df.agg(*aggs).collect()[0].asDict()
        for job_id, mode, *_ in js:
            out.append((job_id, int(row[f"w{job_id}"] if mode == WINDOW else row["_all"])))
    return spark.createDataFrame(out, DRY_RUN_SCHEMA)


def dry_run(spark: SparkSession, etl_jobs: DataFrame, profiles: DataFrame, field_maps: DataFrame,
            tables: dict[str, DataFrame]) -> DataFrame:
    """Per job: mode, problems, whether it would load, rows it would write, target and window."""
    etl_jobs = conform_catalog(etl_jobs)
    source_columns = {t: df.columns for t, df in tables.items()}
    problems = (validate_catalog(etl_jobs, profiles, field_maps, source_columns)
                .groupBy("job_id").agg(F.array_sort(F.collect_set("problem")).alias("problems")))
    mode = load_mode(F.col("is_incremental"), F.col("incremental_field"))
    due = F.coalesce(F.col("source_updated_at").between(F.col("start_date_time"), F.col("end_date_time")),
                     F.lit(False))
    j = (etl_jobs.join(problems, "job_id", "left")
         .withColumn("mode", mode)
         .withColumn("problems", F.coalesce("problems", F.array().cast("array<string>")))
         .withColumn("would_load", (F.col("mode") != "skip") & (F.size(F.array_except("problems", F.array(*[F.lit(w) for w in WARNINGS]))) == 0)
                     & F.col("location").isNotNull()
                     & ((F.col("mode") != SNAPSHOT) | due)))
    todo = [(r["job_id"], r["mode"], r["table_name"], r["incremental_field"], r["start_date_time"],
             r["end_date_time"], None)
            for r in j.where("would_load").select("job_id", "mode", "table_name", "incremental_field",
                                                  "start_date_time", "end_date_time").collect()]
    counts = rows_per_job(spark, todo, tables)
    return (j.join(counts, "job_id", "left").select(
        "job_id", "mode", "problems", "would_load",
        F.coalesce("rows_to_write", F.lit(0)).cast("bigint").alias("rows_to_write"),
        F.concat("location", "hdfs_file_name").alias("target_path"),
        F.col("start_date_time").cast("timestamp_ntz").alias("window_start"),
        F.col("end_date_time").cast("timestamp_ntz").alias("window_end")))


def load_plan_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a whole-catalog run over ``data_dir`` would do, job by job, writing nothing."""
    t = TableFolder(spark, data_dir)
    present = source_columns_of(spark, data_dir)
    tables = {name: t(name) for name in SOURCE_TABLES if name in present}
    return dry_run(spark, t("etl_jobs"), t("conn_profiles"), t("field_maps"), tables)

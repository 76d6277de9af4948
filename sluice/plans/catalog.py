"""The job catalog as a plan: one normalised row per copy job.

The config database holds three control tables:

* ``etl_jobs`` -- one row per copy job: source (profile, schema, table),
  target (``location`` + ``hdfs_file_name``, joined with no separator), the
  incremental flag, the cursor column, the source's last update time and the
  load window ``[start_date_time, end_date_time]`` (both bounds inclusive);
* ``field_maps`` -- per job, source columns to keep and their target names;
* ``conn_profiles`` -- connection profiles; ``jdbc_url`` is a URL prefix to
  which the schema name is appended.

Everything here is a DataFrame transform over those tables.  They are small
(one row per job, profile or mapping), so their joins are left to Spark: small
Parquet and in-memory tables are broadcast by its own size estimate, and AQE
turns the rest into broadcasts from measured sizes at run time.  The loaders
collect the resulting plan once per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.functions.names import norm_name
from sluice.sources.tables import SOURCE_TABLES, TableFolder

# Load modes.
FULL, WINDOW, SNAPSHOT, SKIP = "full", "window", "snapshot", "skip"

PLAN_COLUMNS = [
    "job_id", "connection_id", "source_schema", "source_table", "target_prefix", "target_name",
    "is_incremental", "cursor_column", "source_updated_at", "window_start", "window_end",
    "last_run_at", "url_prefix", "mode",
]


# Catalog columns a job may leave out, with the type they take when absent.
OPTIONAL_JOB_COLUMNS = {
    "incremental_field": "string",
    "source_updated_at": "timestamp_ntz",
    "start_date_time": "timestamp_ntz",
    "end_date_time": "timestamp_ntz",
    "execution_date": "timestamp_ntz",
}


#: Other names of catalog columns.
JOB_NAMES = {"id": "job_id", "schemaName": "schema_name", "tableName": "table_name"}


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({a: b for a, b in names.items() if a in df.columns and b not in df.columns})


def conform_profiles(profiles: DataFrame) -> DataFrame:
    """Connection profiles keyed by ``profile_id``, which may be called ``id``."""
    return _renamed(profiles, {"id": "profile_id"})


def conform_maps(field_maps: DataFrame) -> DataFrame:
    """Field mappings with ``map_id``, which may be called ``id`` or be absent (then in the order of their names)."""
    out = _renamed(field_maps, {"id": "map_id"})
    return out if "map_id" in out.columns else out.withColumn("map_id", F.lit(None).cast("bigint"))


def conform_catalog(etl_jobs: DataFrame) -> DataFrame:
    """The job catalog with every optional column present (NULL where a catalog has none).

    A catalog that only copies whole tables needs no window columns, and one
    without snapshot jobs no ``source_updated_at``; the loader reads them all.
    Catalogs of other tools are taken as they are: columns named as in
    ``JOB_NAMES``, an ``incremental_field`` that holds the table's last update time
    instead of a column name (its jobs are snapshot jobs), and no ``profile_id``
    where all jobs use profile 1.
    """
    out = _renamed(etl_jobs, JOB_NAMES)
    if "incremental_field" in out.columns and out.schema["incremental_field"].dataType.typeName().startswith(("timestamp", "date")):
        out = out.withColumn("source_updated_at", F.col("incremental_field").cast("timestamp_ntz")).drop("incremental_field")
    if "profile_id" not in out.columns:
        out = out.withColumn("profile_id", F.lit(1).cast("bigint"))
    for name, dtype in OPTIONAL_JOB_COLUMNS.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def load_mode(flag: Column, cursor: Column) -> Column:
    """full for flag 0; window for flag 1 with a cursor column; snapshot for
    flag 1 without one; skip for any other flag, NULL included."""
    return (F.when(flag == 0, F.lit(FULL))
            .when((flag == 1) & cursor.isNotNull(), F.lit(WINDOW))
            .when(flag == 1, F.lit(SNAPSHOT))
            .otherwise(F.lit(SKIP)))


def route_load_mode(jobs: DataFrame) -> DataFrame:
    """``job_id, mode`` for every catalog row."""
    return jobs.select("job_id", load_mode(F.col("is_incremental"), F.col("incremental_field")).alias("mode"))


def attach_profiles(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join each job to its profile's host and URL prefix; no credentials."""
    p = conform_profiles(profiles).select("profile_id", "db_host", "jdbc_url")
    return jobs.join(p, on="profile_id", how="left")


def lookup_connection(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``job_id, profile_id, db_host, jdbc_url``; NULLs when the profile is missing."""
    return attach_profiles(jobs, profiles).select("job_id", "profile_id", "db_host", "jdbc_url")


def normalize_catalog(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The job plan: catalog columns under stable names, plus URL prefix and mode.

    Text stays exactly as stored (spaces and case included).
    """
    j = attach_profiles(conform_catalog(jobs), profiles)
    return j.select(
        "job_id",
        F.col("profile_id").alias("connection_id"),
        F.col("schema_name").alias("source_schema"),
        F.col("table_name").alias("source_table"),
        F.col("location").alias("target_prefix"),
        F.col("hdfs_file_name").alias("target_name"),
        "is_incremental",
        F.col("incremental_field").alias("cursor_column"),
        F.col("source_updated_at").cast("timestamp_ntz").alias("source_updated_at"),
        F.col("start_date_time").cast("timestamp_ntz").alias("window_start"),
        F.col("end_date_time").cast("timestamp_ntz").alias("window_end"),
        F.col("execution_date").cast("timestamp_ntz").alias("last_run_at"),
        F.col("jdbc_url").alias("url_prefix"),
        load_mode(F.col("is_incremental"), F.col("incremental_field")).alias("mode"),
    )


def resolve_locations(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Target path, source URL and qualified table name, from catalog text as stored.

    ``concat`` is NULL when any part is NULL, which is the wanted result for a
    missing profile or a NULL part.
    """
    j = attach_profiles(jobs, profiles)
    return j.select(
        "job_id",
        F.concat("location", "hdfs_file_name").alias("target_path"),
        F.concat("jdbc_url", "schema_name").alias("source_url"),
        F.concat("schema_name", F.lit("."), "table_name").alias("qualified_table"),
    )


def filter_due(jobs: DataFrame) -> DataFrame:
    """Jobs whose source changed inside their own window (all bounds inclusive).

    A NULL in any of the three values excludes the job; the flag is not read.
    """
    return jobs.where(F.col("source_updated_at").between(F.col("start_date_time"), F.col("end_date_time")))


def gather_mappings(jobs: DataFrame, field_maps: DataFrame) -> DataFrame:
    """One row per job: its mapping pairs ordered by ``map_id``, and their count.

    A job's list is bounded by the width of its source table.  Rows of jobs
    not in the catalog disappear with the left join.
    """
    per_job = (conform_maps(field_maps).groupBy("etl_table_id")
               .agg(F.array_sort(F.collect_list(F.struct("map_id", "source_field", "destination_field")))
                    .alias("_m")))
    pairs = F.transform(F.col("_m"), lambda m: F.struct(m["source_field"].alias("source_field"),
                                                        m["destination_field"].alias("destination_field")))
    joined = jobs.select("job_id").join(per_job, jobs["job_id"] == per_job["etl_table_id"], "left")
    fields = F.coalesce(pairs, F.array().cast("array<struct<source_field:string,destination_field:string>>"))
    return joined.select("job_id", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


# ---------------------------------------------------------------------------
# Validation

def _source_columns_frame(spark: SparkSession, source_columns: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_key) rows for the known source tables, column names case-folded."""
    rows = [(t, norm_name(c)) for t, cols in source_columns.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_key string")


def validate_field_maps(field_maps: DataFrame, jobs: DataFrame, source_columns: dict[str, list[str]]) -> DataFrame:
    """One row per (map_id, problem) for unusable or conflicting mapping rows.

    Problems: ``unknown_job`` (no such job; nothing else checked),
    ``unknown_source`` (source_field, trimmed and case-folded, names no column
    of the job's existing source table), ``duplicate_destination`` (another
    row of the job has the same destination_field) and ``repeated_pair``
    (another row of the job has the same normalised source and destination).
    Every row of a conflicting group is listed.
    """
    spark = field_maps.sparkSession
    field_maps = conform_maps(field_maps)
    cols = _source_columns_frame(spark, source_columns).withColumn("_col_ok", F.lit(True))
    known_tables = spark.createDataFrame([(t, True) for t in source_columns], "table_name string, _table_ok boolean")
    j = jobs.select(F.col("job_id").alias("etl_table_id"), "table_name", F.lit(True).alias("_is_job"))
    m = field_maps.withColumn("_src", F.lower(F.trim("source_field")))
    m = m.join(j, "etl_table_id", "left")
    m = m.join(known_tables, "table_name", "left")
    m = m.join(cols, (m["table_name"] == cols["table_name"]) & (m["_src"] == cols["column_key"]),
               "left")
    m = m.select(field_maps.columns + ["_src",
                                       F.coalesce("_is_job", F.lit(False)).alias("_is_job"),
                                       F.coalesce("_table_ok", F.lit(False)).alias("_table_ok"),
                                       F.coalesce("_col_ok", F.lit(False)).alias("_col_ok")])
    by_dest = W.partitionBy("etl_table_id", "destination_field")
    by_pair = W.partitionBy("etl_table_id", "_src", "destination_field")
    m = m.withColumn("_n_dest", F.count(F.lit(1)).over(by_dest)).withColumn("_n_pair", F.count(F.lit(1)).over(by_pair))
    problems = F.when(~F.col("_is_job"), F.array(F.lit("unknown_job"))).otherwise(
        F.array_compact(F.array(
            F.when(F.col("_table_ok") & ~F.col("_col_ok"), F.lit("unknown_source")),
            F.when(F.col("_n_dest") > 1, F.lit("duplicate_destination")),
            F.when(F.col("_n_pair") > 1, F.lit("repeated_pair")),
        )))
    return (m.select("map_id", "etl_table_id", F.explode(problems).alias("problem")))


def validate_catalog(jobs: DataFrame, profiles: DataFrame, field_maps: DataFrame,
                     source_columns: dict[str, list[str]]) -> DataFrame:
    """One row per (job_id, problem) that would make a job fail or misbehave.

    ``unknown_mode`` jobs (flag not 0 or 1) get no other check.  Then:
    ``missing_profile``, ``missing_table``, ``missing_cursor``, ``null_bound``,
    ``reversed_window``, ``empty_target``, ``shared_target`` and
    ``bad_mapping``.  Bounds of full jobs are not checked.  Valid jobs have no
    rows, so an anti-join with this frame holds bad jobs out of a run plan.
    """
    spark = jobs.sparkSession
    jobs = conform_catalog(jobs)
    cols = _source_columns_frame(spark, source_columns)
    tables = spark.createDataFrame([(t,) for t in source_columns], "table_name string")
    flag = F.col("is_incremental")
    j = attach_profiles(jobs, profiles)
    j = j.join(tables.withColumn("_table_ok", F.lit(True)), "table_name", "left")
    exact_cols = spark.createDataFrame([(t, c) for t, cs in source_columns.items() for c in cs],
                                       "table_name string, incremental_field string")
    j = j.join(exact_cols.withColumn("_cursor_ok", F.lit(True)),
               ["table_name", "incremental_field"], "left")
    j = j.withColumn("target_path", F.concat("location", "hdfs_file_name"))
    known_mode = flag.isin(0, 1)
    # Shared targets among jobs that have a mode.
    paths = (jobs.where(F.col("is_incremental").isin(0, 1))
             .groupBy(F.concat("location", "hdfs_file_name").alias("target_path"))
             .agg(F.count(F.lit(1)).alias("_n_path")))
    j = j.join(paths, "target_path", "left")
    # Mapping problems per job: an unknown source column or a repeated destination.
    map_problems = (validate_field_maps(field_maps, jobs, source_columns)
                    .where(F.col("problem").isin("unknown_source", "duplicate_destination"))
                    .select(F.col("etl_table_id").alias("job_id")).distinct()
                    .withColumn("_bad_map", F.lit(True)))
    j = j.join(map_problems, "job_id", "left")
    incr = flag == 1
    checks = F.array_compact(F.array(
        F.when(F.col("jdbc_url").isNull(), F.lit("missing_profile")),
        F.when(F.col("_table_ok").isNull(), F.lit("missing_table")),
        F.when(incr & F.col("incremental_field").isNotNull() & F.col("_cursor_ok").isNull(),
               F.lit("missing_cursor")),
        F.when(incr & (F.col("start_date_time").isNull() | F.col("end_date_time").isNull()), F.lit("null_bound")),
        F.when(incr & (F.col("start_date_time") > F.col("end_date_time")), F.lit("reversed_window")),
        F.when(F.col("hdfs_file_name").isNull() | F.col("hdfs_file_name").rlike(r"^\s*$"), F.lit("empty_target")),
        F.when(F.col("_n_path") > 1, F.lit("shared_target")),
        F.when(F.col("_bad_map").isNotNull(), F.lit("bad_mapping")),
    ))
    problems = F.when(~known_mode | flag.isNull(), F.array(F.lit("unknown_mode"))).otherwise(checks)
    return j.select("job_id", F.explode(problems).alias("problem"))


# ---------------------------------------------------------------------------
# Table-level jobs over a folder of config tables

def scan_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised job plan of the catalog in ``data_dir``."""
    t = TableFolder(spark, data_dir)
    return normalize_catalog(t("etl_jobs"), t("conn_profiles"))


def route_load_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog job's load mode (full, window, snapshot or skip)."""
    return route_load_mode(TableFolder(spark, data_dir)("etl_jobs"))


def lookup_connection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with its connection profile's host and URL prefix, without credentials."""
    t = TableFolder(spark, data_dir)
    return lookup_connection(t("etl_jobs"), t("conn_profiles"))


def join_job_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's field mapping as one list ordered by map id, and its length."""
    t = TableFolder(spark, data_dir)
    return gather_mappings(t("etl_jobs"), t("field_maps"))


def resolve_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's target path, source URL and qualified table name, from catalog text as stored."""
    t = TableFolder(spark, data_dir)
    return resolve_locations(t("etl_jobs"), t("conn_profiles"))


def filter_due_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose source table changed inside their own window, with the times compared."""
    jobs = TableFolder(spark, data_dir)("etl_jobs")
    return filter_due(jobs).select("job_id", "table_name", "source_updated_at", "start_date_time", "end_date_time")


def source_columns_of(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES) -> dict[str, list[str]]:
    """Column names of each source table (schema only; no data is read)."""
    src = TableFolder(spark, data_dir).source(tables)
    out = {}
    for t in tables:
        c = src.columns(t)
        if c is not None:
            out[t] = c
    return out


def hold_out_invalid(plan: DataFrame, problems: DataFrame) -> DataFrame:
    """The run plan without the jobs that have any problem (an anti-join on job id)."""
    return plan.join(problems.select("job_id").distinct(), "job_id", "left_anti")


def validate_catalog_job(spark: SparkSession, data_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Check every job before a run.

    Writes the problem report and the run plan with invalid jobs held out
    side by side under ``reports_dir`` (a fresh folder under the shared
    checkpoint folder by default), where a run writes its run report too,
    and returns the problem report read back.
    """
    from sluice.workspace import new_workdir

    t = TableFolder(spark, data_dir)
    problems = validate_catalog(t("etl_jobs"), t("conn_profiles"), t("field_maps"), source_columns_of(spark, data_dir))
    reports = reports_dir or new_workdir(spark, "reports")
    problems.coalesce(1).write.mode("overwrite").parquet(f"{reports}/validation")
    checked = spark.read.parquet(f"{reports}/validation")
    plan = normalize_catalog(t("etl_jobs"), t("conn_profiles"))
    hold_out_invalid(plan, checked).coalesce(1).write.mode("overwrite").parquet(f"{reports}/run_plan")
    return checked


def validate_field_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable or conflicting mapping row, once per problem."""
    t = TableFolder(spark, data_dir)
    return validate_field_maps(t("field_maps"), t("etl_jobs"), source_columns_of(spark, data_dir))


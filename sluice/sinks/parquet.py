"""Parquet targets: overwrite, append, replayable partitions, drift, compaction.

Every write here is one Spark write job.  Row counts come from an
``Observation`` attached to the written plan, so counting costs no second
read of the source.  Files are bounded with ``maxRecordsPerFile`` so that a
large window never produces one huge file per task.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Upper bound on rows per written file; keeps files splittable and task memory flat.
MAX_RECORDS_PER_FILE = 1_000_000


def _writer(df: DataFrame, mode: str, max_records: int = MAX_RECORDS_PER_FILE):
    return df.write.mode(mode).option("maxRecordsPerFile", str(max_records))


def write_counted(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                  dynamic: bool = False) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``mode`` is ``append`` (missing folder created, existing rows kept) or
    ``overwrite`` (earlier contents replaced).  With ``dynamic`` and
    ``partition_by``, an overwrite replaces only the partitions present in
    ``df`` and leaves every other partition as it was.
    """
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    if partition_by:
        # Cluster rows by partition before writing, so each partition gets few
        # files rather than one per task; AQE splits a partition far larger
        # than the others (a hot day) across several writers.
        df = df.hint("rebalance", *partition_by)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = _writer(observed, mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


#: Folder level that keeps the rows of one load apart from those of others.
LOAD_PARTITION = "load_window"


def has_plain_files(spark: SparkSession, path: str) -> bool:
    """Whether data files lie directly in the folder, outside any ``key=value`` folder.

    Spark skips such files as soon as the folder also has ``key=value`` folders, so the
    two layouts must not meet in one target.
    """
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    return any(f.isFile() and not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))


def overwrite(df: DataFrame, path: str) -> int:
    """Replace the folder's contents with ``df``; create the folder if absent."""
    return write_counted(df, path, "overwrite")


def append(df: DataFrame, path: str) -> int:
    """Add ``df``'s rows to the folder, creating it if absent; duplicates kept."""
    return write_counted(df, path, "append")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Write ``df`` partitioned by ``partition_by``, replacing only its own partitions.

    Replaying a window whose rows land in one partition replaces that
    partition and nothing else; an empty replay touches nothing.
    """
    return write_counted(df, path, "overwrite", partition_by=partition_by, dynamic=True)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a target folder; with ``schema`` an empty or absent target reads as no rows."""
    if schema is not None:
        from sluice.workspace import path_exists

        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Schema drift


def drift_report(target: StructType, incoming: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Column-by-column comparison of a stored schema with an incoming one.

    Names are compared ignoring case.  One tuple per name in either schema:
    ``(name in lower case, target type, incoming type, status)``, status being
    ``same``, ``added`` (incoming only), ``missing`` (target only) or
    ``changed`` (both, different types).  Types are Spark type names.
    """
    t = {f.name.lower(): f.dataType.simpleString() for f in target.fields}
    i = {f.name.lower(): f.dataType.simpleString() for f in incoming.fields}
    out = []
    for name in list(t) + [n for n in i if n not in t]:
        tt, it = t.get(name), i.get(name)
        status = "added" if tt is None else "missing" if it is None else "same" if tt == it else "changed"
        out.append((name, tt, it, status))
    return out


DRIFT_SCHEMA = "column_name string, target_type string, incoming_type string, status string"


def check_drift(spark: SparkSession, target_path: str, incoming: DataFrame) -> DataFrame:
    """The drift report of appending ``incoming`` to the folder at ``target_path``.

    Reads only the target's schema (file footers), never its rows.
    """
    stored = spark.read.parquet(target_path).drop(LOAD_PARTITION).schema
    return spark.createDataFrame(drift_report(stored, incoming.schema), DRIFT_SCHEMA)


def read_with_drift(spark: SparkSession, path: str, column_order: list[str] | None = None) -> DataFrame:
    """Read a folder whose appends had different columns: the union of columns by name.

    Rows whose append lacked a column hold NULL in it.  A column whose type
    changed between appends makes the read fail rather than silently cast.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path).drop(LOAD_PARTITION)
    if column_order:
        rest = [c for c in df.columns if c not in column_order]
        df = df.select(*[c for c in column_order if c in df.columns], *rest)
    return df


# ---------------------------------------------------------------------------
# Compaction


@dataclass
class CompactionResult:
    path: str
    files_before: int
    files_after: int
    rows: int
    replaced_folder: str


def partition_columns(path: str, files: list[str]) -> list[str]:
    """Names of the ``key=value`` folders between ``path`` and its data files."""
    if not files:
        return []
    root = path.rstrip("/").split("://")[-1].lstrip("/")
    rel = files[0].split("://")[-1].lstrip("/")
    rel = rel[rel.find(root) + len(root):] if root in rel else rel
    return [seg.split("=", 1)[0] for seg in rel.strip("/").split("/")[:-1] if "=" in seg]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def compact(spark: SparkSession, path: str, max_rows_per_file: int = MAX_RECORDS_PER_FILE,
            target_rows_per_file: int | None = None) -> CompactionResult:
    """Rewrite the folder at ``path`` into few large files without changing its rows.

    The compacted copy is written completely into a sibling folder first.
    Only then is the original folder renamed aside and the copy renamed into
    its place, so readers see either the old files or the new ones, never a
    mix; at most they find the path briefly absent between the two renames.
    The replaced folder is kept, and its path returned, for the owner to drop.

    The row count comes from Parquet footers; the rewrite is one shuffle-free
    pass (``coalesce``) when the folder is already partitioned finely enough,
    else a round-robin ``repartition`` into the computed file count.
    """
    # Appends may have had different columns; all of them are kept.
    src = spark.read.option("mergeSchema", "true").parquet(path)
    files = src.inputFiles()
    files_before = len(files)
    rows = src.count()
    per_file = min(max_rows_per_file, target_rows_per_file or max_rows_per_file)
    n_files = max(1, math.ceil(rows / per_file))
    parts = partition_columns(path, files)
    tag = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.compact-{tag}"
    replaced = f"{path.rstrip('/')}.replaced-{tag}"
    if parts:
        # Keep the folder's partition layout: files are merged within each partition.
        out = src.hint("rebalance", *parts)
        _writer(out, "errorifexists", max_rows_per_file).partitionBy(*parts).parquet(staged)
    else:
        out = src.repartition(n_files) if src.rdd.getNumPartitions() < n_files else src.coalesce(n_files)
        _writer(out, "errorifexists", max_rows_per_file).parquet(staged)
    lost = {f.name for f in src.schema} - {f.name for f in spark.read.option("mergeSchema", "true").parquet(staged).schema}
    if rows and lost:
        raise ValueError(f"the compacted copy of {path} lacks the columns {sorted(lost)}; nothing was replaced")
    fs, hpath, jvm = _fs(spark, path)
    if not fs.rename(hpath, jvm.org.apache.hadoop.fs.Path(replaced)):
        raise OSError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), hpath):
        fs.rename(jvm.org.apache.hadoop.fs.Path(replaced), hpath)
        raise OSError(f"could not move the compacted copy into {path}")
    files_after = len(spark.read.parquet(path).inputFiles())
    return CompactionResult(path, files_before, files_after, rows, replaced)


def write_daily_partitions(df: DataFrame, path: str, column: str, start, days: int,
                           partition_col: str = "load_date") -> int:
    """Load ``days`` half-open daily windows from ``start`` in one write, one
    partition per window day, replacing only those days' partitions."""
    import datetime as _dt

    from sluice.operators.windows import HALF_OPEN, in_window

    end = start + _dt.timedelta(days=days)
    rows = in_window(df, column, start, end, HALF_OPEN).withColumn(partition_col, F.to_date(F.col(column)))
    return replace_partitions(rows, path, [partition_col])

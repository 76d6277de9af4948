"""A first job catalog for a database that isn't loaded yet, judged from the data of its tables.

Load mode and time column of a table follow from how its rows come in:

* rows that stay as they are, or whose changes come in as further rows, are loaded by
  ``window``, on the time column that is nearly always set and most seldom earlier than the
  other times of its row (the arrival stamp, where there is one);
* rows that change in place have no such column: whoever loaded them by window would miss the
  changes.  Their table is copied whole (``snapshot``) when it changed;
* a table whose times are missing too often is replaced each time (``full``).

A table whose rows all have a key of their own can change in place; one that repeats every
column's values is a log of versions or copies.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.sketch import approx_distinct
from sluice.operators.windows import qcol
from sluice.plans.catalog import FULL, SNAPSHOT, WINDOW
from sluice.sources.tables import SOURCE_TABLES, TableFolder

#: Share of rows a window load may miss before another mode is proposed.
MISSED = 0.001
DAY = dt.timedelta(days=1)
PROPOSAL = """job_id bigint, profile_id bigint, schema_name string, table_name string, location string, hdfs_file_name string,
    is_incremental int, incremental_field string, source_updated_at timestamp_ntz, start_date_time timestamp_ntz, end_date_time timestamp_ntz,
    execution_date timestamp_ntz, mode string, key_column string, rows bigint, unset_rows bigint, changed_rows bigint,
    fields array<struct<source_field string, destination_field string>>"""


def target_names(columns: list[str]) -> list[tuple[str, str]]:
    """``(source, target)`` names; targets are lower case with underscores, and no two are equal."""
    out: dict[str, str] = {}
    for column in columns:
        words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", column.strip())
        base = name = re.sub(r"\W+", "_", words).strip("_").lower() or "column"
        n = 1
        while name in out.values():
            n += 1
            name = f"{base}_{n}"
        out[column] = name
    return list(out.items())


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def _row_key(df: DataFrame, rows: int, distinct: dict[str, int]) -> str | None:
    """The first column with another value in every row.

    Only columns whose estimate comes near the number of rows are counted by value.
    """
    for name, estimate in distinct.items():
        if estimate >= 0.95 * rows and df.groupBy(qcol(name)).count().where(F.col("count") > 1).isEmpty():
            return name
    return None


def judge_table(df: DataFrame) -> dict:
    """What the data of one table says: the catalog columns and evidence of ``PROPOSAL`` that depend on it.

    One pass gives one row of counts, and one more per column that may be a key.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    times = [c for c, t in kinds.items() if isinstance(t, (T.TimestampNTZType, T.TimestampType))]
    ids = [c for c, t in kinds.items() if isinstance(t, (T.IntegerType, T.LongType, T.StringType))]
    at = {c: qcol(c).cast("timestamp_ntz") for c in times}
    later = {c: F.coalesce(F.greatest(F.lit(None).cast("timestamp_ntz"), *[at[o] for o in times if o != c]) > at[c], F.lit(False))
             if len(times) > 1 else F.lit(False) for c in times}
    seen = df.agg(F.count(F.lit(1)).alias("rows"), F.struct(F.lit(0), *[F.count(qcol(c)) for c in df.columns]).alias("set"),
                  F.struct(F.lit(0), *[approx_distinct(qcol(c), kinds[c]) for c in ids]).alias("distinct"),
                  F.struct(F.lit(0), *[F.struct(_count(later[c]), F.min(at[c]), F.max(at[c])) for c in times]).alias("times")).first()
    rows, filled = seen["rows"], dict(zip(df.columns, seen["set"][1:]))
    spans = dict(zip(times, seen["times"][1:]))
    # A column without any value can't be judged or mapped; an empty table is mapped whole.
    found = {"rows": rows, "mode": FULL, "is_incremental": 0, "fields": target_names([c for c in df.columns if filled[c] or not rows])}
    usable = [c for c in times if rows and rows - filled[c] <= MISSED * rows]
    found["key_column"] = _row_key(df, rows, dict(zip(ids, seen["distinct"][1:]))) if rows else None
    if not usable:
        return found
    cursor = min(usable, key=lambda c: (spans[c][0], rows - filled[c]))
    changed, first, _ = spans[cursor]
    last = max(s[2] for s in spans.values() if s[2] is not None)
    in_place = found["key_column"] is not None and changed > MISSED * rows
    start = dt.datetime.combine((last if in_place else first).date(), dt.time())
    return found | {"mode": SNAPSHOT if in_place else WINDOW, "is_incremental": 1, "incremental_field": None if in_place else cursor,
                    "source_updated_at": last, "start_date_time": start, "end_date_time": start + DAY,
                    "unset_rows": rows - filled[cursor], "changed_rows": changed}


def propose_catalog(spark: SparkSession, tables: dict[str, DataFrame], schema_name: str, location: str, profile_id: int = 1) -> DataFrame:
    """One job per table in the layout of the job catalog, with its field mappings and the evidence.

    ``key_column`` has another value in every row; ``unset_rows`` lack the time column judged, and
    ``changed_rows`` have a later time beside it.  The first window is the first day with rows, or for
    snapshots the day of the last change.  Each job writes to ``location`` followed by its table's name.
    """
    names = [f.split()[0] for f in re.sub(r"<.*>", "", PROPOSAL).split(",")]
    jobs = []
    for number, (table, df) in enumerate(tables.items(), 1):
        job = judge_table(df) | {"job_id": number, "profile_id": profile_id, "schema_name": schema_name, "table_name": table,
                                 "location": location.rstrip("/") + "/", "hdfs_file_name": table}
        jobs.append(tuple(job.get(n) for n in names))
    return spark.createDataFrame(jobs, PROPOSAL)


def proposed_maps(proposal: DataFrame) -> DataFrame:
    """The field mapping table of a proposal."""
    each = proposal.select(F.col("job_id").alias("etl_table_id"), F.posexplode("fields").alias("_n", "_f"))
    return each.select((F.col("etl_table_id") * 10_000 + F.col("_n")).alias("map_id"), "etl_table_id", "_f.*")


def propose_job_catalog(spark: SparkSession, data_dir: str, schema_name: str = "payments", location: str = "/data/payments") -> DataFrame:
    """A proposed job for each source table."""
    t = TableFolder(spark, data_dir)
    return propose_catalog(spark, {name: t(name) for name in SOURCE_TABLES}, schema_name, location)

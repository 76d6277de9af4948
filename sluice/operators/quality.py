"""Row-level checks before and after a window load.

* quarantine: split source rows into loadable rows and rows missing the
  cursor, amount or account, each quarantined row once per reason;
* late arrivals: rows that reached the source long after their business
  time, which a window load run soon after the window closes misses;
* boundary duplicates: rows that closed midnight-to-midnight windows load
  more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import parse_ts, seconds_between
from sluice.operators.windows import CLOSED, qcol, times_loaded
from sluice.sinks.parquet import read_back, write_counted
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir

# (reason, column that must not be NULL) for a row to be loadable.
REQUIRED = (("null_cursor", "created_at"), ("null_amount", "amount"), ("null_account", "account_id"))


def quarantine_reasons(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Every row with an array of the reasons that make it unloadable (empty if none)."""
    reasons = F.array_compact(F.array(*[F.when(qcol(c).isNull(), F.lit(r)) for r, c in required]))
    return df.withColumn("_reasons", reasons)


def split_loadable(df: DataFrame, required=REQUIRED) -> tuple[DataFrame, DataFrame]:
    """``(loadable, quarantine)``: together they hold every source row.

    The quarantine holds one row per (row, reason), with a ``reason`` column.
    Both are filters of one tagged plan, pushed down to the scan as NULL tests.
    """
    any_null = F.lit(False)
    for _, c in required:
        any_null = any_null | qcol(c).isNull()
    loadable = df.where(~any_null)
    tagged = quarantine_reasons(df.where(any_null), required)
    quarantine = tagged.select(*[qcol(c) for c in df.columns], F.explode("_reasons").alias("reason"))
    return loadable, quarantine


def late_rows(df: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=2), cursor: str = "created_at",
              arrival: str = "inserted_at") -> DataFrame:
    """Rows whose arrival is more than ``lateness`` after their cursor time."""
    secs = int(lateness.total_seconds())
    c = F.col(cursor)
    late = df.where(c.isNotNull() & (F.col(arrival) > c + F.make_dt_interval(secs=F.lit(secs))))
    return late.select("txn_id", "merchant_id", cursor, arrival, seconds_between(arrival, cursor).alias("lag_seconds"))


# ---------------------------------------------------------------------------
# Table-level jobs


def quarantine_unloadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loadable rows to a target and quarantined rows to a separate folder;
    return the quarantine read back."""
    txn = TableFolder(spark, data_dir)("txn_log")
    loadable, quarantine = split_loadable(txn)
    work = new_workdir(spark, "quarantine")
    write_counted(loadable, f"{work}/target", "append")
    write_counted(quarantine, f"{work}/quarantine", "append")
    return read_back(spark, f"{work}/quarantine", quarantine.schema)


def late_arrival_rows(spark: SparkSession, data_dir: str, hours: int = 2) -> DataFrame:
    """Rows that reached the source more than ``hours`` after their business time."""
    return late_rows(TableFolder(spark, data_dir)("txn_log"), dt.timedelta(hours=hours))


def boundary_duplicate_rows(spark: SparkSession, data_dir: str, start=dt.datetime(2024, 6, 1),
                            end=dt.datetime(2024, 6, 2), n: int = 30) -> DataFrame:
    """Source rows that ``n`` closed daily windows load more than once."""
    txn = TableFolder(spark, data_dir)("txn_log")
    t = times_loaded(txn, "created_at", parse_ts(start), parse_ts(end), n, bounds=CLOSED)
    return t.where(F.col("times_loaded") >= 2).select("txn_id", "created_at", "times_loaded")

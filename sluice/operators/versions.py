"""Appended row versions: latest version, exact repeats, state as of a time, upserts.

Append-only loads keep every version of a changed transaction and, after a
replay, exact repeats of rows.  These operators turn such a target into
keyed views.  The winning version is the greatest by the leading columns
(``updated_at``, ``inserted_at``) and then by all other columns (see
:mod:`sluice.functions.ordering`), computed with one partially aggregated
``max`` per key: no per-key row lists, so a key with a third of all versions
still reduces to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.ordering import greatest_row
from sluice.functions.timeutil import parse_ts, ts_literal
from sluice.operators.windows import in_window
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir, path_exists, rename_folder

LATEST_ORDER = ("updated_at", "inserted_at")


def latest_versions(df: DataFrame, key: str = "txn_id", leading: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: its greatest version; exact repeats collapse to one."""
    return greatest_row(df, key, leading)


def exact_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times (NULL equal to NULL), with their count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2))


def state_as_of(df: DataFrame, moment: dt.datetime, key: str = "txn_id", arrival: str = "inserted_at") -> DataFrame:
    """Each key's row as the source held it at ``moment``: among versions that had
    arrived by then, the latest arrival, ties broken by the other columns."""
    arrived = df.where(F.col(arrival) <= ts_literal(moment, df.schema[arrival].dataType))
    return greatest_row(arrived, key, [arrival])


def merge_latest(target: DataFrame, incoming: DataFrame, key: str = "txn_id",
                 leading: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Upsert ``incoming`` into ``target`` by key, keeping the greater version.

    A new key is inserted; an existing key takes the incoming row only when it
    is greater.  That is the greatest row of the union, so merging the same
    rows again changes nothing.
    """
    return greatest_row(target.unionByName(incoming), key, leading)


# ---------------------------------------------------------------------------
# Keyed Parquet tables


MERGE_COL = "merge_id"


class KeyedTable:
    """A Parquet folder that holds the latest version of every key.

    A merge adds one folder with the greatest version of each incoming key, and
    reading takes the greatest version over all folders.  So a merge costs what
    comes in, not what is stored.  Its folder is written under a hidden name and
    renamed when complete: readers see all of a merge or nothing, and one that
    stops half-way changes nothing.  A merge whose ``merge_id`` is already there is
    a replay and adds nothing.  After many merges, :meth:`folded` writes the
    current rows as the first merge of a new table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "txn_id", leading: Sequence[str] = LATEST_ORDER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.leading = tuple(leading)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return greatest_row(self.spark.read.parquet(self.path).drop(MERGE_COL), self.key, self.leading)

    def merge(self, incoming: DataFrame, merge_id: int | str | None = None) -> None:
        """Upsert ``incoming`` (any number of versions per key) into the table."""
        target = f"{self.path}/{MERGE_COL}={uuid.uuid4().hex if merge_id is None else merge_id}"
        if path_exists(self.spark, target):
            return
        hidden = f"{self.path}/_merging-{uuid.uuid4().hex}"
        greatest_row(incoming, self.key, self.leading).write.parquet(hidden)
        rename_folder(self.spark, hidden, target)

    def folded(self, path: str) -> KeyedTable:
        """A new table at ``path`` with the current rows in one folder."""
        table = KeyedTable(self.spark, path, self.key, self.leading)
        table.merge(self.read())
        return table


# ---------------------------------------------------------------------------
# Table-level jobs


def dedupe_target_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the appended transaction log to its latest version per transaction."""
    return latest_versions(TableFolder(spark, data_dir)("txn_log"))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the transaction log that occur more than once, with their copy count."""
    return exact_duplicates(TableFolder(spark, data_dir)("txn_log"))


def txn_state_as_of(spark: SparkSession, data_dir: str, moment=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Each transaction as the source held it at ``moment``."""
    return state_as_of(TableFolder(spark, data_dir)("txn_log"), parse_ts(moment))


def upsert_window_into_target(spark: SparkSession, data_dir: str, job_id: int = 103,
                              target_cutoff=dt.datetime(2024, 6, 10)) -> DataFrame:
    """Merge one window job's changed rows into a keyed target and return the target.

    The keyed target is first built from the versions that had arrived before
    ``target_cutoff``; then the rows in the job's window (on its cursor
    column) are merged in.
    """
    t = TableFolder(spark, data_dir)
    txn = t("txn_log")
    job = t("etl_jobs").where(F.col("job_id") == job_id).select(
        "incremental_field", "start_date_time", "end_date_time").collect()[0]
    table = KeyedTable(spark, new_workdir(spark, "upsert") + "/target")
    table.merge(txn.where(F.col("inserted_at") < ts_literal(parse_ts(target_cutoff))))
    window = in_window(txn, job["incremental_field"], job["start_date_time"], job["end_date_time"])
    table.merge(window)
    return table.read()


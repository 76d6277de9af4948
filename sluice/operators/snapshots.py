"""Whole-table copies appended by snapshot jobs: counts, differences, history.

A snapshot job appends a complete copy of its source table each time the
table changed; a ``snapshot_at`` column tells the copies apart.  A replayed
copy may hold some rows twice.  Within one copy an account has one distinct
row, so deduplicating on ``(account_id, snapshot_at)`` is exact.

All comparisons are NULL-safe and exact on text (case and spaces count).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.functions.timeutil import parse_ts, ts_literal
from sluice.sources.tables import TableFolder

ACCOUNT_STATE = ("holder_name", "email", "country", "kyc_level", "balance", "status", "opened_at")


def same_values(left: str, right: str, columns: Sequence[str]) -> Column:
    """NULL-safe equality of ``columns`` between two aliased sides."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def copy_counts(snapshots: DataFrame, copy_col: str = "snapshot_at", key: str = "account_id") -> DataFrame:
    """Per copy: rows, distinct keys, and rows that repeat another row whole."""
    distinct_rows = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(copy_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.countDistinct(key).alias("accounts"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"))


def one_copy(snapshots: DataFrame, at: dt.datetime, copy_col: str = "snapshot_at", key: str = "account_id") -> DataFrame:
    """The copy taken at ``at``, one row per key."""
    dtype = snapshots.schema[copy_col].dataType
    return snapshots.where(F.col(copy_col) == ts_literal(at, dtype)).dropDuplicates([key])


def diff_copies(old: DataFrame, new: DataFrame, key: str = "account_id", ignore: Sequence[str] = ("snapshot_at",)
                ) -> DataFrame:
    """Keys inserted, deleted or updated between two copies, with old and new balance and status."""
    cols = [c for c in old.columns if c not in set(ignore) | {key}]
    j = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    change = (F.when(F.col(f"o.{key}").isNull(), F.lit("insert"))
              .when(F.col(f"n.{key}").isNull(), F.lit("delete"))
              .when(~same_values("o", "n", cols), F.lit("update")))
    return j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), change.alias("change"),
        F.col("o.balance").alias("old_balance"), F.col("n.balance").alias("new_balance"),
        F.col("o.status").alias("old_status"), F.col("n.status").alias("new_status"),
    ).where(F.col("change").isNotNull())


def validity_intervals(copies: DataFrame, copy_times: list[dt.datetime], key: str = "account_id",
                       state: Sequence[str] = ACCOUNT_STATE, copy_col: str = "copy_at") -> DataFrame:
    """Slowly-changing history: one row per maximal run of consecutive copies
    in which a key holds one state.

    ``copies`` holds ``copy_col``, ``key`` and the ``state`` columns, one row
    per key and copy.  ``valid_from`` is the first copy of the run,
    ``valid_to`` the next copy's time (where the key is absent or changed),
    NULL when the run reaches the last copy.  Each key's rows are ordered by
    copy number, so the window per key holds one row per copy.
    """
    spark = copies.sparkSession
    times = sorted(set(copy_times))
    index = spark.createDataFrame([(t, i) for i, t in enumerate(times)], f"{copy_col} timestamp_ntz, _no int")
    nxt = spark.createDataFrame([(i - 1, t) for i, t in enumerate(times) if i > 0], "_no int, _next_at timestamp_ntz")
    # The copy index is a handful of in-memory rows; Spark broadcasts it by its exact size.
    c = copies.join(index, copy_col)
    w = W.partitionBy(key).orderBy("_no")
    prev_state = [F.lag(s).over(w) for s in state]
    same_as_prev = F.lit(True)
    for s, p in zip(state, prev_state):
        same_as_prev = same_as_prev & F.col(s).eqNullSafe(p)
    starts = ((F.lag("_no").over(w) != F.col("_no") - 1) | F.lag("_no").over(w).isNull() | ~same_as_prev)
    c = c.withColumn("_start", starts.cast("int"))
    c = c.withColumn("_run", F.sum("_start").over(w.rowsBetween(W.unboundedPreceding, W.currentRow)))
    runs = c.groupBy(key, "_run").agg(
        F.min(F.struct("_no", copy_col, *state)).alias("_first"), F.max("_no").alias("_last"))
    runs = runs.join(nxt, runs["_last"] == nxt["_no"], "left")
    return runs.select(key, F.col(f"_first.{copy_col}").alias("valid_from"), F.col("_next_at").alias("valid_to"),
                       *[F.col(f"_first.{s}").alias(s) for s in state])


# ---------------------------------------------------------------------------
# Table-level jobs


def snapshot_copies_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accounts and replayed rows per appended copy of the account table."""
    return copy_counts(TableFolder(spark, data_dir)("acct_snapshots"))


def snapshot_diff(spark: SparkSession, data_dir: str, old=dt.datetime(2024, 11, 1, 2), new=dt.datetime(2024, 12, 1, 2)
                  ) -> DataFrame:
    """Accounts inserted, deleted or changed between two copies."""
    s = TableFolder(spark, data_dir)("acct_snapshots")
    return diff_copies(one_copy(s, parse_ts(old)), one_copy(s, parse_ts(new)))


def scd2_account_history(spark: SparkSession, data_dir: str, current_at=dt.datetime(2025, 1, 1)) -> DataFrame:
    """Validity intervals per account from the appended copies plus the current table."""
    t = TableFolder(spark, data_dir)
    snaps = t("acct_snapshots")
    cols = ["account_id", *ACCOUNT_STATE]
    current_at = parse_ts(current_at)
    times = [r[0] for r in snaps.select("snapshot_at").distinct().collect()] + [current_at]
    copies = (snaps.select(F.col("snapshot_at").alias("copy_at"), *cols)
              .unionByName(t("accounts").select(ts_literal(current_at).alias("copy_at"), *cols))
              .dropDuplicates(["copy_at", "account_id"]))
    out = validity_intervals(copies, times)
    return out.select("account_id", "valid_from", "valid_to", "balance", "status", "kyc_level")

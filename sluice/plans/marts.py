"""Tables built from the loaded ones for analysis: enriched transactions, daily totals, missing references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.ordering import version_struct
from sluice.functions.timeutil import parse_ts, ts_literal
from sluice.operators.asof import as_of
from sluice.operators.versions import LATEST_ORDER, latest_versions
from sluice.sinks.parquet import overwrite, read_back
from sluice.sinks.sliced import SlicedTable
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir


def clean_code(column: str) -> Column:
    """A typed-in code without outer white space."""
    return F.trim(F.col(column))


def enrich(txn: DataFrame, merchants: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per transaction in its latest version, with its merchant and the account as it was then.

    The account's state is that of the latest copy taken at or before the transaction, so a later
    state never shows on an earlier transaction.  What has no match keeps NULLs.
    """
    latest = latest_versions(txn).select(
        "txn_id", "created_at", "amount", F.upper(clean_code("currency")).alias("currency"),
        F.lower(clean_code("status")).alias("status"), "merchant_id", "account_id")
    shops = merchants.select("merchant_id", "merchant_name", F.col("category").alias("merchant_category"))
    states = snapshots.select("account_id", "snapshot_at", F.col("country").alias("account_country"),
                              F.col("status").alias("account_status"), "kyc_level")
    out = as_of(latest, states, "account_id", "created_at", "snapshot_at", ["account_country", "account_status", "kyc_level"])
    return out.join(shops, "merchant_id", "left").select(
        "txn_id", "created_at", "amount", "currency", "status", "merchant_id", "merchant_name", "merchant_category",
        "account_id", "account_country", "account_status", "kyc_level")


def enriched_transactions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one clean row per transaction, with merchant and account state, to a target and return it."""
    t = TableFolder(spark, data_dir)
    path = target or new_workdir(spark, "enriched") + "/target"
    overwrite(enrich(t("txn_log"), t("merchants"), t("acct_snapshots")), path)
    return read_back(spark, path)


# ---------------------------------------------------------------------------
# Daily totals

GROUP = ["day", "merchant_id", "currency", "status"]


def _counted(version: Column, sign: int) -> Column:
    """What one version of a transaction adds to (1) or takes from (-1) its group."""
    return F.struct(F.to_date(version["created_at"]).alias("day"), version["merchant_id"].alias("merchant_id"),
                    F.upper(F.trim(version["currency"])).alias("currency"), F.lower(F.trim(version["status"])).alias("status"),
                    F.lit(sign).alias("n"), (F.coalesce(version["amount"], F.lit(0)) * sign).cast("decimal(18,2)").alias("amount"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(F.sum("n").cast("bigint").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


class DailyTotals:
    """Transactions and amounts per day, merchant, currency and status, kept in step with a growing log.

    A refresh looks at the transactions with rows that arrived since the last one.  It takes the
    version that was counted then out of its group and adds the latest one to its own, so late
    rows and changes that move a transaction to another group come out right.  Only the days of those groups
    are written again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SlicedTable(spark, path, ["day"])

    def refresh(self, txn: DataFrame, before: dt.datetime | None = None) -> int:
        """Take in the rows that arrived since the last refresh (and before ``before``); returns the number of days written."""
        mark = self.table.mark()
        rows = txn if before is None else txn.where(F.col("inserted_at") < ts_literal(before))
        new = rows if mark is None else rows.where(F.col("inserted_at") >= ts_literal(mark))
        last = new.agg(F.max("inserted_at")).first()[0]
        if last is None and mark is not None:
            return 0
        upto = (last + dt.timedelta(microseconds=1)).isoformat(sep=" ") if last else None
        version = version_struct(txn.columns, LATEST_ORDER)
        if mark is None:
            latest = rows.groupBy("txn_id").agg(F.max(version).alias("v"))
            totals = _summed(latest.select(_counted(F.col("v"), 1).alias("p")).select("p.*"))
            self.table.commit(totals, mark=upto)
            return totals.select("day").distinct().count()
        # Both versions of every transaction touched, in one pass over its rows.
        touched = rows.join(new.select("txn_id").distinct(), "txn_id", "left_semi").groupBy("txn_id").agg(
            F.max(version).alias("now"), F.max(F.when(F.col("inserted_at") < ts_literal(mark), version)).alias("then"))
        parts = touched.select(F.explode(F.array(_counted(F.col("now"), 1), F.when(F.col("then").isNotNull(), _counted(F.col("then"), -1)))).alias("p"))
        change = _summed(parts.where("p is not null").select("p.*")).where("transactions <> 0 or total_amount <> 0").cache()
        days = change.select("day").distinct()
        written = days.count()
        if written:
            held = self.table.read().withColumn("_d", F.struct("day")).join(days.select(F.struct("day").alias("_d")), "_d", "left_semi").drop("_d")
            merged = held.unionByName(change).groupBy(*GROUP).agg(F.sum("transactions").alias("transactions"),
                                                                  F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
            self.table.commit(merged.where("transactions > 0"), days, mark=upto)
        change.unpersist()
        return written

    def read(self) -> DataFrame:
        return self.table.read()


def refresh_daily_totals(spark: SparkSession, data_dir: str, built_before="2024-12-01 00:00:00", path: str | None = None) -> DataFrame:
    """Daily totals built from the rows that had arrived before ``built_before``, then refreshed with all since."""
    txn = TableFolder(spark, data_dir)("txn_log")
    totals = DailyTotals(spark, path or new_workdir(spark, "daily-totals") + "/totals")
    totals.refresh(txn, parse_ts(built_before))
    totals.refresh(txn)
    return totals.read()


# ---------------------------------------------------------------------------
# References


def missing_keys(rows: DataFrame, key: str, table: DataFrame, name: str) -> DataFrame:
    """Keys in ``rows`` that ``table`` lacks: how many rows have them, and when the first and last arrived.

    Rows are counted by key first, so a frequent key costs one row a task in the join.
    """
    used = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("inserted_at").alias("first_inserted_at"), F.max("inserted_at").alias("last_inserted_at"))
    held = table.select(F.col(key).alias("key")).distinct()
    return used.join(held, "key", "left_anti").select(F.lit(name).alias("reference"), "key", "rows", "first_inserted_at", "last_inserted_at")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and merchants that transactions refer to but the loaded tables lack.

    ``seen_before`` tells accounts that an earlier copy holds, and that were thus deleted at the
    source, from those never loaded.
    """
    t = TableFolder(spark, data_dir)
    copies = t("acct_snapshots").select(F.col("account_id").alias("key"), F.lit(True).alias("_seen")).distinct()
    accounts = missing_keys(t("txn_log"), "account_id", t("accounts"), "account").join(copies, "key", "left")
    merchants = missing_keys(t("txn_log"), "merchant_id", t("merchants"), "merchant")
    columns = ["reference", "key", "rows", "first_inserted_at", "last_inserted_at"]
    return accounts.select(*columns, F.coalesce("_seen", F.lit(False)).alias("seen_before")).union(
        merchants.select(*columns, F.lit(None).cast("boolean")))

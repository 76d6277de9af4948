"""Erasing what the loaded data holds about accounts that were deleted at the source.

An account is deleted if an earlier copy of the accounts has it and the source doesn't any more.
The copies are therefore both evidence and personal data: they are erased last, so that an
erasure stopped halfway still finds the same accounts when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.targets import WINDOW
from sluice.sinks.sliced import SlicedTable
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir


def deleted_accounts(copies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account ids that ``copies`` have and ``accounts`` lacks, once each."""
    known = copies.where("account_id is not null").select("account_id").distinct()
    return known.join(accounts.select("account_id"), "account_id", "left_anti")


def erase(table: SlicedTable, deleted: DataFrame, per: str) -> int:
    """Take all rows of ``deleted`` accounts out of ``table``; returns their number.

    Other rows stay as they are, repeated ones and those without an account too.  The rows
    removed per value of ``per`` are noted in the same commit as the removal, see
    :meth:`~sluice.sinks.sliced.SlicedTable.notes`.  A table without such rows isn't written.
    """
    rows = table.read()
    removed = rows.select("account_id", per).join(deleted, "account_id", "left_semi").groupBy(per).count().withColumnRenamed("count", "erased_rows")
    removed = removed.cache()
    total = removed.agg({"erased_rows": "sum"}).first()[0] or 0
    if total:
        table.commit(rows.join(deleted, "account_id", "left_anti").select(*rows.columns), notes=removed)
    removed.unpersist()
    return total


def erase_accounts(targets: SlicedTable, copies: SlicedTable, accounts: DataFrame) -> tuple[int, int]:
    """Erase deleted accounts from the targets, then from the account copies; returns the rows removed from each.

    A second run removes nothing; a run after a stopped one does what that one left undone.
    Folders of earlier versions still hold the erased rows.  Those written by the same
    ``SlicedTable`` objects are removed here; the others are listed by
    :meth:`~sluice.sinks.sliced.SlicedTable.superseded` for their owner to delete.
    """
    spark = accounts.sparkSession
    path = new_workdir(spark, "deleted-accounts")
    deleted_accounts(copies.read(), accounts).write.parquet(path)
    deleted = spark.read.parquet(path)
    counts = erase(targets, deleted, "job_id"), erase(copies, deleted, "snapshot_at")
    targets.drop_superseded()
    copies.drop_superseded()
    return counts


def erase_deleted_accounts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All targets after the accounts deleted at the source were erased from them and from the stored account copies."""
    t = TableFolder(spark, data_dir)
    root = path or new_workdir(spark, "erased")
    targets, copies = SlicedTable(spark, f"{root}/targets", WINDOW), SlicedTable(spark, f"{root}/copies", ["snapshot_at"])
    for table, name in ((targets, "target_rows"), (copies, "acct_snapshots")):
        if not table.versions():
            table.commit(t(name))
    erase_accounts(targets, copies, t("accounts"))
    return targets.read()

"""A feed of changes to transactions, for systems that must follow them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.ordering import version_struct
from sluice.functions.timeutil import parse_ts, ts_literal
from sluice.sinks.sliced import SlicedTable
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir

#: Times that every new version has anew; they aren't changes by themselves.
STAMPS = ("updated_at", "inserted_at")


def changes(rows: DataFrame, key: str = "txn_id", arrival: str = "inserted_at") -> DataFrame:
    """Every distinct version with ``version_no``, ``change`` (insert or update) and the names of the ``changed_columns``.

    Versions of a key stand in the order of arrival, then of their other columns; repeats of a row are one version.
    NULL equals NULL, and text is compared exactly.
    """
    order = Window.partitionBy(key).orderBy(version_struct(rows.columns, [arrival], exclude=[key]))
    compared = [c for c in rows.columns if c != key and c not in STAMPS]
    numbered = rows.distinct().withColumns({"version_no": F.row_number().over(order), "_before": F.lag(F.struct(*compared)).over(order)})
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in compared]))
    first = F.col("version_no") == 1
    return numbered.select(*rows.columns, "version_no", F.when(first, "insert").otherwise("update").alias("change"),
                           F.when(first, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"))


class ChangeFeed:
    """Exports of changes in one folder; each delivers what arrived since the last, and appears when complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SlicedTable(spark, path, ["export_no"])

    def export(self, rows: DataFrame, before: dt.datetime | None = None) -> int:
        """Deliver the changes that arrived since the last export (and before ``before``); returns the number of the export, -1 without any."""
        mark = self.table.mark()
        known = rows if before is None else rows.where(F.col("inserted_at") < ts_literal(before))
        new = known if mark is None else known.where(F.col("inserted_at") >= ts_literal(mark))
        last = new.agg(F.max("inserted_at")).first()[0]
        if last is None:
            return -1
        number = len(self.table.versions())
        # Only transactions with new rows are numbered again; their earlier versions were delivered before.
        found = changes(known if mark is None else known.join(new.select("txn_id").distinct(), "txn_id", "left_semi").select(*rows.columns))
        if mark is not None:
            found = found.where(F.col("inserted_at") >= ts_literal(mark))
        slices = rows.sparkSession.createDataFrame([(number,)], "export_no int")
        self.table.commit(found.withColumn("export_no", F.lit(number)), slices if number else None,
                          (last + dt.timedelta(microseconds=1)).isoformat(sep=" "))
        return number

    def read(self) -> DataFrame:
        """All changes delivered so far, with their ``export_no``."""
        return self.table.read()


def transaction_change_feed(spark: SparkSession, data_dir: str, first_before="2024-12-01 00:00:00", path: str | None = None) -> DataFrame:
    """Export the changes to transactions twice, up to ``first_before`` and since; returns all that was delivered."""
    txn = TableFolder(spark, data_dir)("txn_log")
    feed = ChangeFeed(spark, path or new_workdir(spark, "change-feed") + "/feed")
    feed.export(txn, parse_ts(first_before))
    feed.export(txn)
    return feed.read().drop("export_no")

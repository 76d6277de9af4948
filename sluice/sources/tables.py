"""Source tables: where a job's ``schema.table`` is read from.

A source turns the catalog's text (connection URL prefix, schema name, table
name) into a DataFrame.  Two kinds exist:

* :class:`JdbcSource` reads a relational database through Spark's JDBC reader
  (see :mod:`sluice.sources.jdbc`);
* :class:`ParquetSource` reads one Parquet data set per table from a folder,
  which is how staged extracts, replicas and test data are served.

Both resolve a table name exactly as stored: ``TXN_LOG`` or `` accounts`` are
different tables from ``txn_log`` and ``accounts`` and, when absent, fail.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingSourceTable(LookupError):
    """The catalog names a table the source does not have."""


class SourceUnreachable(ConnectionError):
    """The source could not be asked: no connection, no access, a missing driver."""


class ParquetSource:
    """Tables stored as ``<folder>/<table>.parquet``, one data set per table.

    ``tables`` restricts the names the source serves; when omitted, any data
    set present in the folder is served.  The URL prefix is accepted and
    ignored: one folder stands in for every database of the catalog.

    A source instance lists each table's files once and keeps that listing,
    so all jobs of one run read the same files; use a new instance per run.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = None if tables is None else frozenset(tables)
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, url: str | None = None) -> DataFrame:
        if table is None or (self.tables is not None and table not in self.tables):
            raise MissingSourceTable(f"no source table {table!r}")
        if table in self._frames:
            return self._frames[table]
        from sluice.workspace import path_exists

        if not path_exists(self.spark, self.path(table)):
            raise MissingSourceTable(f"no source table {table!r}")
        try:
            df = self.spark.read.parquet(self.path(table))
        except AnalysisException as exc:
            raise MissingSourceTable(f"no source table {table!r}") from exc
        self._frames[table] = df
        return df

    def columns(self, table: str, url: str | None = None) -> list[str] | None:
        """Column names of ``table``, or ``None`` if the source lacks it."""
        try:
            return self.read(table, url).columns
        except MissingSourceTable:
            return None

    def stream_path(self, table: str) -> tuple[str, str]:
        """Folder and file filter to read ``table`` as a file stream."""
        return self.folder, f"{table}.parquet"


class TableFolder:
    """Named Parquet tables in one folder, for the reports that read them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def source(self, tables: Iterable[str] | None = None) -> ParquetSource:
        return ParquetSource(self.spark, self.folder, tables)


# Tables of the payments source databases that the catalog's jobs copy.
SOURCE_TABLES = ("txn_log", "accounts", "merchants", "acct_snapshots")

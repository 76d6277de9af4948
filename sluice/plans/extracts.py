"""Extracts: what a load reads from its source, as DataFrames.

Each function reads from a folder of Parquet tables standing in for the
source database; with a :class:`~sluice.sources.jdbc.JdbcSource` the same
``select``/``where`` plans become the column list and WHERE clause of the
query the database runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import parse_ts
from sluice.operators.mapping import project_mapped, rename_mapped
from sluice.operators.profiling import split_points
from sluice.operators.windows import CLOSED, HALF_OPEN, in_window, qcol, successive_windows, window_condition
from sluice.sources.tables import TableFolder

DAY = dt.timedelta(days=1)


def select_where(df: DataFrame, columns: Sequence[str], condition) -> DataFrame:
    """Chosen columns of rows matching ``condition``: the filter is applied before
    the projection, so it may use columns that are not kept."""
    return df.where(condition).select(*[qcol(c) for c in columns])


def read_key_ranges(df: DataFrame, key: str, bounds: Sequence) -> DataFrame:
    """The table read as one independent scan per key range, unioned.

    Ranges are ``[b(i-1), b(i))``, the first unbounded below (and holding NULL
    keys), the last unbounded above, so every row is read exactly once.  On a
    JDBC source use :meth:`~sluice.sources.jdbc.JdbcSource.read_ranges`, where
    each range becomes its own concurrent database query; on files each range
    filter is pushed to the Parquet reader, which skips row groups outside it.
    """
    k = qcol(key)
    bs = sorted(set(bounds))
    if not bs:
        return df
    parts = [df.where(k.isNull() | (k < F.lit(bs[0])))]
    for lo, hi in zip(bs, bs[1:]):
        parts.append(df.where((k >= F.lit(lo)) & (k < F.lit(hi))))
    parts.append(df.where(k >= F.lit(bs[-1])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def extract_expressions(df: DataFrame, expressions: Sequence[tuple[str, str]]) -> DataFrame:
    """Columns computed by SQL expressions over the source row, one per (expression, name).

    The form a mapping takes when it names computed columns rather than
    plain source columns.  Evaluated by Spark on file sources; on a database
    source the same expressions can be sent in the source query.
    """
    return df.select(*[F.expr(e).alias(name) for e, name in expressions])


def _mapping_of(t: TableFolder, job_id: int) -> list[tuple[str, str]]:
    rows = (t("field_maps").where(F.col("etl_table_id") == job_id).orderBy("map_id")
            .select("source_field", "destination_field").collect())
    return [(r[0], r[1]) for r in rows]


# ---------------------------------------------------------------------------
# Table-level jobs


def scan_jdbc_table(spark: SparkSession, data_dir: str, table: str = "txn_log") -> DataFrame:
    """Every row and column of a source table, with the source's own schema."""
    return TableFolder(spark, data_dir).source().read(table)


def scan_jdbc_query(spark: SparkSession, data_dir: str, merchant_id: int = 9007,
                    start=dt.datetime(2024, 6, 1), end=dt.datetime(2024, 6, 30, 23, 59, 59, 999999)) -> DataFrame:
    """Chosen columns of one merchant's rows in a time range, evaluated at the source."""
    txn = TableFolder(spark, data_dir).source().read("txn_log")
    cond = (F.col("merchant_id") == F.lit(merchant_id)) & window_condition(txn, "created_at", parse_ts(start),
                                                                           parse_ts(end))
    return select_where(txn, ["txn_id", "account_id", "amount", "created_at"], cond)


def partitioned_jdbc_scan(spark: SparkSession, data_dir: str, key: str = "txn_id", ranges: int = 16) -> DataFrame:
    """The whole table read in ``ranges`` key ranges of about equal row count."""
    txn = TableFolder(spark, data_dir).source().read("txn_log")
    return read_key_ranges(txn, key, split_points(txn, key, ranges))


def filter_time_window(spark: SparkSession, data_dir: str, column: str = "created_at",
                       start=dt.datetime(2024, 6, 1), end=dt.datetime(2024, 6, 2)) -> DataFrame:
    """Rows whose time column lies in the closed window."""
    return in_window(TableFolder(spark, data_dir)("txn_log"), column, parse_ts(start), parse_ts(end))


def load_successive_windows(spark: SparkSession, data_dir: str, column: str = "created_at",
                            start=dt.datetime(2024, 6, 1), end=dt.datetime(2024, 6, 2), n: int = 30) -> DataFrame:
    """What ``n`` daily runs of a closed-window job leave in its target."""
    return successive_windows(TableFolder(spark, data_dir)("txn_log"), column, parse_ts(start), parse_ts(end), n,
                              DAY, CLOSED)


def half_open_window_load(spark: SparkSession, data_dir: str, column: str = "created_at",
                          start=dt.datetime(2024, 6, 1), end=dt.datetime(2024, 6, 2), n: int = 30) -> DataFrame:
    """``n`` daily half-open windows: every row in the span loaded exactly once."""
    return successive_windows(TableFolder(spark, data_dir)("txn_log"), column, parse_ts(start), parse_ts(end), n,
                              DAY, HALF_OPEN)


def project_mapped_fields(spark: SparkSession, data_dir: str, job_id: int = 106) -> DataFrame:
    """The transaction log narrowed to the source columns a job's mapping names."""
    t = TableFolder(spark, data_dir)
    return project_mapped(t("txn_log"), _mapping_of(t, job_id))


def rename_mapped_fields(spark: SparkSession, data_dir: str, job_id: int = 114) -> DataFrame:
    """The transaction log through a job's mapping: kept columns under target names."""
    t = TableFolder(spark, data_dir)
    return rename_mapped(t("txn_log"), _mapping_of(t, job_id))


# Computed columns of the query extract: (Spark SQL expression, target name).
QUERY_EXTRACT_COLUMNS = (
    ("txn_id", "txn_id"),
    ("amount", "amount"),
    (r"upper(regexp_replace(currency, '^\\s+|\\s+$', ''))", "currency_code"),
    ("to_date(created_at)", "created_date"),
)


def load_query_extract(spark: SparkSession, data_dir: str, start=dt.datetime(2024, 6, 1),
                       end=dt.datetime(2024, 6, 2)) -> DataFrame:
    """A window loaded through computed columns (expression mappings)."""
    txn = TableFolder(spark, data_dir)("txn_log")
    return extract_expressions(in_window(txn, "created_at", parse_ts(start), parse_ts(end)), QUERY_EXTRACT_COLUMNS)



def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, ranked from 1, for a repeatable preview.

    A top-n (``orderBy`` + ``limit``): each partition keeps its own ``n``
    smallest and only those meet, so the cost does not grow with the table.
    """
    from pyspark.sql import Window as W

    top = df.orderBy(qcol(key)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(W.orderBy(qcol(key))).cast("int"))
    return ranked.select("rank", *[qcol(c) for c in df.columns])


def preview_rows(spark: SparkSession, data_dir: str, table: str = "accounts", key: str = "account_id",
                 n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table by its key."""
    return first_rows(TableFolder(spark, data_dir)(table), key, n)

"""Profiles of loaded tables: volumes, distinct counts, skew, quantiles, samples.

Used to size and monitor loads: how many rows a daily window carries, which
keys are hot enough to skew a split, how late rows arrive, where to cut a key
range so parallel readers get equal shares.  Exact figures use ordinary
aggregates; the cheap estimates use Spark's sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), which merge per-task
partial sketches and never hold a group's rows.  The HLL sketches are Spark's
``hll_sketch_agg``: one compact binary buffer per group (Spark's older
``approx_count_distinct`` keeps one aggregation field per register word,
which at 1% error is thousands of fields per column and slow to compile).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.functions.sketch import approx_distinct
from sluice.functions.timeutil import seconds_between
from sluice.operators.windows import qcol
from sluice.sources.tables import TableFolder

# HLL sketch size: 2**16 registers, about 0.4% standard error per estimate.
HLL_LG_K = 16
# Greenwald-Khanna accuracy for quantiles: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 100_000


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count and exact distinct non-NULL values.

    Each column is counted by value on its own, so its scan reads that column alone
    and each task sends one row per distinct value.
    """
    def one(c: str) -> DataFrame:
        values = df.groupBy(qcol(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                          F.count("v").alias("distinct_values")).select(F.lit(c).alias("column_name"), "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(one, df.columns))


def approx_distinct_per_column(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per column: an HLL sketch estimate of distinct non-NULL values, from one scan."""
    est = df.agg(*[approx_distinct(qcol(f.name), f.dataType, lg_k).cast("bigint").alias(f.name) for f in df.schema.fields])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("approx_distinct")) for c in df.columns])
    return est.select(F.explode(pairs).alias("p")).select("p.*")


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows (ties: smaller key first), with their share.

    The grouped counts are reduced with a per-partition top-k (``orderBy`` +
    ``limit``), so only ``k`` rows per partition meet in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_last()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(W.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_last())))
    return ranked.select(F.col("rank").cast("int"), key, "rows",
                         (F.col("rows") / F.lit(float(total) if total else 1.0)).alias("share"))


def daily_volumes(df: DataFrame, cursor: str = "created_at", key: str = "txn_id", arrival: str = "inserted_at",
                  late_after: str = "INTERVAL 2 HOURS") -> DataFrame:
    """Per calendar day of the cursor: rows, distinct keys, rows exactly at midnight
    (closed daily windows load these twice) and late rows."""
    c = F.col(cursor)
    return (df.where(c.isNotNull()).groupBy(F.to_date(c).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_txn"),
        F.count(F.when(c == F.to_date(c).cast(df.schema[cursor].dataType), True)).alias("midnight_rows"),
        F.count(F.when(F.col(arrival) > c + F.expr(late_after), True)).alias("late_rows")))


def approx_distinct_per_day(df: DataFrame, cursor: str = "created_at", key: str = "account_id",
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day of the cursor: an HLL sketch estimate of distinct keys, from one scan."""
    c = F.col(cursor)
    days = df.where(c.isNotNull()).withColumn("day", F.to_date(c))
    return days.groupBy("day").agg(approx_distinct(F.col(key), df.schema[key].dataType, lg_k).cast("bigint").alias("approx_accounts"))


def arrival_lag_quantiles(df: DataFrame, cursor: str = "created_at", arrival: str = "inserted_at",
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of the cursor: estimated median and 90th percentile of arrival lag in seconds."""
    c = F.col(cursor)
    lag = seconds_between(arrival, cursor)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (df.where(c.isNotNull()).groupBy(F.trunc(F.to_date(c), "month").alias("month"))
            .agg(q.alias("q")).select("month", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds")))


def split_points(df: DataFrame, key: str, n: int, accuracy: int = QUANTILE_ACCURACY) -> list:
    """``n - 1`` key values cutting the rows into ``n`` ranges of about equal size.

    Quantiles of the key's row distribution, so a hot key range gets narrow
    splits and a sparse one wide splits.  One aggregate over the key column.
    """
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(key, probs, accuracy).alias("b")).collect()[0]
    return list(row["b"] or [])


def sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_counts_calendar(df: DataFrame, first_day: dt.date, last_day: dt.date, cursor: str = "created_at") -> DataFrame:
    """Rows per calendar day from ``first_day`` to ``last_day``, 0 for days without rows."""
    spark = df.sparkSession
    c = F.col(cursor)
    counts = (df.where(c.isNotNull()).groupBy(F.to_date(c).alias("day")).agg(F.count(F.lit(1)).alias("rows")))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def volume_anomalies(daily: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count departs from the preceding ``lookback`` days by more than
    ``threshold`` population standard deviations.

    ``daily`` is one row per calendar day (a calendar, so its size is bounded
    by the number of days, not by the data).
    """
    w = W.orderBy("day").rowsBetween(-lookback, -1)
    out = (daily.withColumn("trailing_mean", F.avg("rows").over(w))
           .withColumn("trailing_std", F.stddev_pop("rows").over(w))
           .withColumn("_n", F.count(F.lit(1)).over(w)))
    out = out.where(F.col("_n") == lookback)
    return out.select("day", "rows", "trailing_mean", "trailing_std",
                      (F.abs(F.col("rows") - F.col("trailing_mean")) > F.lit(threshold) * F.col("trailing_std"))
                      .alias("flagged"))


def complete_days(daily: DataFrame, weeks: int = 4, floor: float = 0.5) -> DataFrame:
    """``daily`` without each series' incomplete tail.

    A series ends where the data stops arriving, so its last days can hold a
    fraction of their rows.  A day is complete when it holds at least
    ``floor`` times the mean of the same weekday in the ``weeks`` before it, so a
    quiet weekend stays; days after a series' last complete day are dropped.  Per-series windows hold one row
    per day, so they are bounded by the calendar.
    """
    w = W.partitionBy("series", F.dayofweek("day")).orderBy("day")
    mean_before = F.avg("rows").over(w.rowsBetween(-weeks, -1))
    flagged = daily.withColumn("_ok", F.col("rows") >= F.lit(floor) * F.coalesce(mean_before, F.col("rows")))
    last_ok = flagged.where("_ok").groupBy("series").agg(F.max("day").alias("_last_ok"))
    return flagged.join(last_ok, "series").where(F.col("day") <= F.col("_last_ok")).drop("_ok", "_last_ok")


def volume_forecast(daily: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast rows per day for ``horizon`` days after the last complete day of ``daily``.

    ``daily`` holds ``series, day, rows`` with every calendar day present.
    The forecast for a day is the mean of the same weekday over the last
    ``weeks`` weeks (a seasonal-naive model: loads follow the week), scaled
    to the level of the last seven days.  Low and high are the smallest and
    largest of those same-weekday values, scaled alike.
    """
    daily = complete_days(daily)
    last = daily.groupBy("series").agg(F.max("day").alias("_last"))
    d = daily.join(last, "series")
    span = weeks * 7
    d = d.withColumn("_age", F.datediff("_last", "day"))
    recent = d.where(F.col("_age") < span)
    level = recent.groupBy("series").agg(F.avg("rows").alias("_all"), F.avg(F.when(F.col("_age") < 7, F.col("rows"))).alias("_week"))
    trend = level.select("series", F.when(F.col("_all") > 0, F.col("_week") / F.col("_all")).otherwise(F.lit(1.0)).alias("trend"))
    prof = (recent.groupBy("series", F.dayofweek("day").alias("_dow"))
            .agg(F.avg("rows").alias("_mean"), F.min("rows").alias("_lo"), F.max("rows").alias("_hi")))
    ahead = last.select("series", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                        .alias("day"))
    out = (ahead.withColumn("_dow", F.dayofweek("day")).join(prof, ["series", "_dow"], "left")
           .join(trend, "series", "left"))
    return out.select("series", "day", *[(F.col(c) * F.col("trend")).alias(name) for c, name in
                                         (("_mean", "forecast_rows"), ("_lo", "low_rows"), ("_hi", "high_rows"))])


# ---------------------------------------------------------------------------
# Table-level jobs


def column_profile_job(spark: SparkSession, data_dir: str, table: str = "txn_log") -> DataFrame:
    """NULLs and exact distinct values per column of a table."""
    return column_profile(TableFolder(spark, data_dir)(table))


def approx_column_distinct(spark: SparkSession, data_dir: str, table: str = "txn_log") -> DataFrame:
    """Estimated distinct values per column of a table."""
    return approx_distinct_per_column(TableFolder(spark, data_dir)(table))


def top_keys_by_rows(spark: SparkSession, data_dir: str, key: str = "merchant_id", k: int = 10) -> DataFrame:
    """The keys holding the most rows and their share, to expose skew before splitting a load."""
    return top_keys(TableFolder(spark, data_dir)("txn_log"), key, k)


def daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day: rows, distinct transactions, midnight rows and late rows."""
    return daily_volumes(TableFolder(spark, data_dir)("txn_log"))


def approx_distinct_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active accounts per business day."""
    return approx_distinct_per_day(TableFolder(spark, data_dir)("txn_log"))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of arrival lag per month."""
    return arrival_lag_quantiles(TableFolder(spark, data_dir)("txn_log"))


def partition_bounds_for_parallel_scan(spark: SparkSession, data_dir: str, n: int = 16, key: str = "txn_id"
                                       ) -> DataFrame:
    """Split points on a key that give parallel readers ranges of about equal row count."""
    bounds = split_points(TableFolder(spark, data_dir)("txn_log"), key, n)
    return spark.createDataFrame([(i + 1, int(b)) for i, b in enumerate(bounds)], f"bound_no int, {key} bigint")


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A repeatable Bernoulli sample of the transaction log."""
    return sample(TableFolder(spark, data_dir)("txn_log"), fraction, seed)


def volume_anomaly_flags(spark: SparkSession, data_dir: str, first_day=dt.date(2024, 1, 1),
                         last_day=dt.date(2024, 12, 31)) -> DataFrame:
    """Days whose row count departs sharply from the preceding four weeks."""
    daily = daily_counts_calendar(TableFolder(spark, data_dir)("txn_log"), first_day, last_day)
    return volume_anomalies(daily)


def forecast_load_volume(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Expected rows per day for the next ``horizon`` days of each active window job.

    Active jobs are the catalog's window jobs on ``txn_log`` that have an ok
    run in the run history.  Each job's history is the exact daily volume of
    its cursor column, from its first ok window to its last complete day
    (see :func:`complete_days`); the forecast starts the day after.
    """
    t = TableFolder(spark, data_dir)
    txn = t("txn_log")
    runs = t("load_runs").where(F.lower(F.trim("status")) == "ok").groupBy("job_id").agg(
        F.min("window_start").alias("first_start"))
    jobs = (t("etl_jobs").where((F.col("table_name") == "txn_log") & (F.col("is_incremental") == 1)
                                & F.col("incremental_field").isin(txn.columns))
            .join(runs, "job_id").select("job_id", "incremental_field", "first_start").collect())
    cursors = sorted({j["incremental_field"] for j in jobs})
    if not jobs:
        return spark.createDataFrame([], "job_id bigint, day date, forecast_rows double, low_rows double, "
                                         "high_rows double")
    tagged = txn.select(F.explode(F.array(*[F.struct(F.lit(c).alias("cursor"), F.to_date(c).alias("day"))
                                            for c in cursors])).alias("x")).select("x.*").where(F.col("day").isNotNull())
    per_cursor = tagged.groupBy("cursor", "day").agg(F.count(F.lit(1)).alias("rows"))
    job_df = spark.createDataFrame([(j["job_id"], j["incremental_field"], j["first_start"].date()) for j in jobs],
                                   "series bigint, cursor string, first_day date")
    bounds = per_cursor.groupBy("cursor").agg(F.max("day").alias("last_day"))
    cal = (job_df.join(bounds, "cursor")
           .select("series", "cursor", F.explode(F.sequence("first_day", "last_day")).alias("day")))
    daily = (cal.join(per_cursor, ["cursor", "day"], "left")
             .select("series", "day", F.coalesce("rows", F.lit(0)).alias("rows")))
    f = volume_forecast(daily, horizon)
    return f.select(F.col("series").alias("job_id"), "day", "forecast_rows", "low_rows", "high_rows")


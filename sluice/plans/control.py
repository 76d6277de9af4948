"""Writing windows back into the control table, for tools that read them there.

The loader keeps its own append-only state.  Where other tools follow the control table of
the config database, the new windows and run times are written there too, after the data,
and for all jobs in one transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeutil import shift_days
from sluice.plans.history import clean_runs
from sluice.sinks.sliced import SlicedTable
from sluice.sources.jdbc import quote_ident
from sluice.sources.tables import TableFolder
from sluice.workspace import new_workdir

UPDATED = ["start_date_time", "end_date_time", "execution_date"]


def state_updates(state: DataFrame) -> DataFrame:
    """Current loader state (see :class:`~sluice.plans.state.StateTable`) as control-table updates."""
    return state.select("job_id", F.col("window_start").alias(UPDATED[0]), F.col("window_end").alias(UPDATED[1]), F.col("last_run_at").alias(UPDATED[2]))


def run_updates(etl_jobs: DataFrame, load_runs: DataFrame) -> DataFrame:
    """What the run log says each incremental job's row should hold: the window after its last ok run, and when that ended."""
    last = clean_runs(load_runs).where("state = 'ok'").groupBy("job_id").agg(
        F.max(F.struct("started_at", "run_id", "window_start", "window_end", "finished_at")).alias("r"))
    return etl_jobs.where("is_incremental = 1").select("job_id").join(last, "job_id").select(
        "job_id", shift_days(F.col("r.window_start"), 1).alias(UPDATED[0]), shift_days(F.col("r.window_end"), 1).alias(UPDATED[1]),
        F.coalesce("r.finished_at", "r.started_at").alias(UPDATED[2]))


def changed_jobs(etl_jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """The control-table rows that ``updates`` change, as they are to be; all other columns stay."""
    new = updates.select("job_id", *[F.col(c).alias("_" + c) for c in UPDATED])
    differs = ~F.struct(*UPDATED).eqNullSafe(F.struct(*[F.col("_" + c).alias(c) for c in UPDATED]))
    return etl_jobs.join(new, "job_id").where(differs).select(*[F.col("_" + c).alias(c) if c in UPDATED else c for c in etl_jobs.columns])


class ControlTable:
    """The job table of a config database, updated in place through JDBC.

    ``names`` gives the table's own names of ``job_id`` and the three updated columns, in this order.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], table: str = "etl_jobs",
                 names: Sequence[str] = ("job_id", *UPDATED), quote: str = "`"):
        self.spark, self.url, self.properties, self.table = spark, url, dict(properties), table
        self.names, self.quote = list(names), quote

    def statement(self) -> str:
        key, *rest = [quote_ident(n, self.quote) for n in self.names]
        return f"UPDATE {self.table} SET {', '.join(f'{c} = ?' for c in rest)} WHERE {key} = ?"

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        given = jvm.java.util.Properties()
        for k, v in self.properties.items():
            given.setProperty(k, str(v))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"], True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
        return jvm.java.sql.DriverManager.getConnection(self.url, given)

    def write(self, updates: DataFrame, connection=None) -> int:
        """Apply ``updates`` (``job_id`` and the three columns, one row per job) in one transaction: all or none.

        Times go as local date-times, so no time zone moves them.
        """
        parse = self.spark.sparkContext._jvm.java.time.LocalDateTime.parse
        rows = [(*[None if r[c] is None else r[c].isoformat() for c in UPDATED], r["job_id"]) for r in updates.collect()]
        connection = connection or self._connect()
        try:
            connection.setAutoCommit(False)
            statement = connection.prepareStatement(self.statement())
            for *times, job in rows:
                for k, t in enumerate(times, 1):
                    statement.setObject(k, None if t is None else parse(t))
                statement.setLong(len(times) + 1, job)
                statement.addBatch()
            if rows:
                statement.executeBatch()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
        return len(rows)


def write_back_control_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the control table in step with the run log; returns the table after the write.

    Here the control table is a copy kept as files: changed jobs replace their rows in one commit, others
    aren't written, and writing again changes nothing.  :class:`ControlTable` does the same in a database.
    """
    t = TableFolder(spark, data_dir)
    control = SlicedTable(spark, path or new_workdir(spark, "control") + "/etl_jobs", ["job_id"])
    if not control.versions():
        control.commit(t("etl_jobs"))
    jobs = control.read()
    changed = changed_jobs(jobs, run_updates(jobs, t("load_runs"))).cache()
    if changed.count():
        control.commit(changed, changed)
    changed.unpersist()
    return control.read()

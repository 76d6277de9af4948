"""Relational sources read through Spark's JDBC reader.

The reader is Spark's own; this module only decides *how* to call it:

* a whole table, or a selection written as DataFrame ``select``/``where`` on
  the JDBC relation -- Catalyst turns those into the ``SELECT`` column list
  and ``WHERE`` clause the database evaluates, with identifiers quoted and
  bounds typed, so nothing is pasted into SQL text;
* a source-side query for computed columns (``option("query", ...)``);
* a read split into key ranges, one concurrent database query per range, so
  that no single reader pulls the whole table.  Ranges come either from
  Spark's equal-width stride (``partitionColumn``/``lowerBound``/
  ``upperBound``) or from explicit split points, which stay balanced when the
  key is skewed (see :func:`sluice.operators.profiling.split_points`).

Credentials are passed by the caller in ``properties`` and never stored in a
plan, report or log row.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from sluice.sources.tables import MissingSourceTable, SourceUnreachable


def quote_ident(name: str, quote: str = "`") -> str:
    """Quote an identifier for the database dialect (backticks for MySQL)."""
    return quote + name.replace(quote, quote * 2) + quote


def range_predicates(column: str, bounds: Sequence, quote: str = "`") -> list[str]:
    """WHERE clauses splitting ``column`` at ``bounds`` into ``len(bounds) + 1`` ranges.

    Range ``i`` is ``[b(i-1), b(i))``; the first is unbounded below and also
    takes NULL keys, the last is unbounded above.  Together they hold every
    row exactly once.
    """
    c = quote_ident(column, quote)
    lits = [_sql_literal(b) for b in sorted(set(bounds))]
    if not lits:
        return ["1=1"]
    preds = [f"{c} < {lits[0]} OR {c} IS NULL"]
    for lo, hi in zip(lits, lits[1:]):
        preds.append(f"{c} >= {lo} AND {c} < {hi}")
    preds.append(f"{c} >= {lits[-1]}")
    return preds


def query_for_expressions(table: str, expressions: Sequence[tuple[str, str]], column: str, start, end,
                          quote: str = "`") -> str:
    """``SELECT expr AS name, ... FROM table WHERE column BETWEEN start AND end``.

    Names and the window column are quoted identifiers; the bounds are
    literals in ISO form; the expressions are passed through as SQL, since
    computing them is the point.  NULL bounds are rejected rather than
    written as text.
    """
    if start is None or end is None:
        raise ValueError("a window needs both bounds")
    cols = ", ".join(f"{e} AS {quote_ident(n, quote)}" for e, n in expressions)
    lo, hi = (_sql_literal(b.isoformat(sep=" ") if hasattr(b, "isoformat") else b) for b in (start, end))
    return f"SELECT {cols} FROM {table} WHERE {quote_ident(column, quote)} BETWEEN {lo} AND {hi}"


def _sql_literal(v) -> str:
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("'", "''") + "'"


#: SQL states for a missing table: standard (MySQL, H2), PostgreSQL, Derby, SQL Server.
NO_SUCH_TABLE = {"42S02", "42P01", "42X05", "S0002"}


def sql_state(error: Exception) -> str | None:
    """The SQL state of the first database error among the causes of ``error``."""
    cause = getattr(error, "_origin", None) or getattr(error, "java_exception", None)
    while cause is not None:
        try:
            return cause.getSQLState()
        except (AttributeError, Py4JError):  # not an SQLException
            cause = cause.getCause()
    return None


class JdbcSource:
    """Tables of one or more databases reached through JDBC URL prefixes.

    The catalog stores a URL prefix per connection profile; the schema name is
    appended to it to address one database, as ``jdbc:mysql://host:3306/`` +
    ``payments``.
    """

    def __init__(self, spark: SparkSession, properties: dict[str, str], fetchsize: int = 10_000,
                 prefer_timestamp_ntz: bool = True, partitioning: dict[str, tuple] | None = None):
        """``partitioning`` maps a table name to ``(column, n)`` -- read it as ``n``
        concurrent equal-width ranges of ``column`` between its MIN and MAX -- or to
        ``(column, [split points])`` for explicit, skew-balanced ranges.  Tables
        not listed are read by one query.
        """
        self.spark = spark
        self.properties = dict(properties)
        self.fetchsize = fetchsize
        self.prefer_ntz = prefer_timestamp_ntz
        self.partitioning = dict(partitioning or {})
        # One relation per (url, table) and run: partitioned tables ask the
        # database for their key bounds once, and every job of the run reads
        # the same ranges.  Use a new source per run.
        self._frames: dict[tuple[str, str], DataFrame] = {}

    def options(self, url: str) -> dict[str, str]:
        """Reader options for one database; ``properties`` override the defaults.

        MySQL's driver heeds ``fetchsize`` only with ``useCursorFetch``; without
        it, one executor would hold a whole table in memory.
        """
        cursor = {"useCursorFetch": "true"} if url.startswith("jdbc:mysql:") else {}
        return {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": str(self.prefer_ntz).lower(),
                **cursor, **self.properties}

    def _reader(self, url: str):
        return self.spark.read.format("jdbc").option("url", url).options(**self.options(url))

    def read(self, table: str, url: str | None = None) -> DataFrame:
        """The whole table with the source's own schema; filters and column
        lists applied afterwards are pushed into every partition's query.

        A table listed in ``partitioning`` is read as concurrent key ranges.
        """
        if url is None:
            raise MissingSourceTable("a JDBC read needs the source URL")
        if (url, table) not in self._frames:
            self._frames[(url, table)] = self._load(table, url)
        return self._frames[(url, table)]

    def _load(self, table: str, url: str) -> DataFrame:
        spec = self.partitioning.get(table)
        if spec is None:
            return self._reader(url).option("dbtable", table).load()
        column, parts = spec
        if isinstance(parts, int):
            lo, hi = self.key_bounds(url, table, column)
            if lo is None:
                return self._reader(url).option("dbtable", table).load()
            return self.read_strided(url, table, column, lo, hi, parts)
        return self.read_ranges(url, table, column, parts)

    def key_bounds(self, url: str, table: str, column: str):
        """MIN and MAX of ``column``, computed by the database (two values come back)."""
        q = quote_ident(column)
        row = self.read_query(url, f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}").collect()[0]
        return row["lo"], row["hi"]

    def columns(self, table: str, url: str | None = None) -> list[str] | None:
        """Column names from the table's metadata (no rows read); ``None`` if the database has no such table.

        Any other error, such as a refused password, is raised without the driver's text, which may hold the URL.
        """
        if url is None:
            return None
        try:
            return self._reader(url).option("dbtable", table).load().columns
        except Exception as exc:
            state = sql_state(exc)
            if state in NO_SUCH_TABLE:
                return None
            raise SourceUnreachable(f"table {table}: {type(exc).__name__}, SQL state {state}") from exc

    def read_query(self, url: str, query: str) -> DataFrame:
        """Rows of a query the database evaluates (computed columns, joins)."""
        return self._reader(url).option("query", query).load()

    def read_expressions(self, url: str, table: str, expressions: Sequence[tuple[str, str]], column: str,
                         start, end) -> DataFrame:
        """A window of ``table`` with computed columns, evaluated by the database.

        ``expressions`` are ``(SQL expression in the database's dialect, name)``
        pairs -- the form a mapping takes when it computes columns -- and the
        window is ``start <= column <= end``.
        """
        return self.read_query(url, query_for_expressions(table, expressions, column, start, end))

    def read_strided(self, url: str, table: str, column: str, lower, upper, num_partitions: int) -> DataFrame:
        """Spark's equal-width split of ``column`` into ``num_partitions`` reads.

        ``lower``/``upper`` only set the stride; rows outside them still land
        in the first and last partitions, so nothing is filtered out.
        """
        return (self._reader(url).option("dbtable", table)
                .option("partitionColumn", column)
                .option("lowerBound", str(lower)).option("upperBound", str(upper))
                .option("numPartitions", str(num_partitions)).load())

    def read_ranges(self, url: str, table: str, column: str, bounds: Sequence) -> DataFrame:
        """One concurrent read per key range between explicit split points."""
        return self.spark.read.jdbc(url, table, predicates=range_predicates(column, bounds),
                                    properties=self.options(url))

"""Time-window selection of source rows.

A window job loads the rows whose cursor column lies in ``[start, end]``
(both bounds inclusive, the loader's default), ``[start, end)`` (half-open,
which loads every row at most once across consecutive windows) or
``(start, end]`` (left-open: the watermark form, loading everything after
the last mark up to and including the new one).  After each
run the window moves on by a fixed step, one day by default.

The window filter is a plain ``where`` on the scan, so Catalyst pushes both
bounds into the Parquet or JDBC reader.  What N successive runs leave in a
target is computed in one scan as well: each row's first and last window
number follow from its time by integer arithmetic, and ``sequence`` +
``explode`` emits one copy per window -- no join against a window list and
no per-window pass over the source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from sluice.functions.timeutil import ts_literal

# Window bounds: [start, end], [start, end) and (start, end].
CLOSED, HALF_OPEN, LEFT_OPEN = "closed", "half_open", "left_open"


def qcol(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def _midnight(value, up: bool) -> dt.date:
    """The midnight at or after (``up``) or at or before ``value``."""
    if not isinstance(value, (dt.datetime, dt.date)):
        value = dt.datetime.fromisoformat(str(value))
    if not isinstance(value, dt.datetime):
        return value
    return value.date() + dt.timedelta(days=int(up and value.time() != dt.time.min))


def window_condition(df: DataFrame, column: str, start, end, bounds: str = CLOSED) -> Column:
    """``start <= column <= end`` (or ``< end`` when half-open); NULL never qualifies.

    Bounds are typed to the column's own type, so the comparison stays on the
    raw column and is pushed down to the scan.
    """
    if start is None or end is None:
        raise ValueError("a window needs both bounds")
    dtype = df.schema[column].dataType
    c = qcol(column)
    if isinstance(dtype, DateType):
        # A date is its midnight: bounds inside a day move to the midnight that keeps the comparison true.
        start = _midnight(start, up=bounds != LEFT_OPEN)
        end = _midnight(end, up=bounds == HALF_OPEN)
    lo, hi = ts_literal(start, dtype), ts_literal(end, dtype)
    if bounds == HALF_OPEN:
        return (c >= lo) & (c < hi)
    if bounds == LEFT_OPEN:
        return (c > lo) & (c <= hi)
    return (c >= lo) & (c <= hi)


def in_window(df: DataFrame, column: str, start, end, bounds: str = CLOSED) -> DataFrame:
    """Rows whose ``column`` lies inside the window; all columns kept."""
    return df.where(window_condition(df, column, start, end, bounds))


def _micros_since(col: Column, origin: Column) -> Column:
    """Exact microseconds from ``origin`` to ``col`` as a long."""
    return ((col - origin).cast("decimal(38,6)") * F.lit(1_000_000)).cast("long")


def _floor_div(a: Column, b: int) -> Column:
    """Integer floor division, exact for negative numerators too."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def window_numbers(df: DataFrame, column: str, start, end, n: int, step: dt.timedelta = dt.timedelta(days=1),
                   bounds: str = CLOSED) -> tuple[Column, Column]:
    """First and last window number (clamped to ``0..n-1``) holding each row.

    Window ``w`` is ``[start + w*step, end + w*step]``.  A row at ``t`` is in
    it when ``w <= (t - start)/step`` and ``w >= (t - end)/step`` (strictly
    greater when half-open), which gives the two numbers without enumerating
    windows.  A row in no window gets ``first > last``.
    """
    dtype = df.schema[column].dataType
    c = qcol(column)
    if isinstance(dtype, DateType):
        dtype, c = TimestampNTZType(), c.cast("timestamp_ntz")
    step_us = int(step.total_seconds()) * 1_000_000 + step.microseconds
    if step_us <= 0:
        raise ValueError("the window step must be positive")
    from_start = _micros_since(c, ts_literal(start, dtype))
    from_end = _micros_since(c, ts_literal(end, dtype))
    if bounds == LEFT_OPEN:
        # start + w*step < t  <=>  w <= ceil((t - start)/step) - 1
        last = -_floor_div(-from_start, step_us) - 1
    else:
        last = _floor_div(from_start, step_us)
    if bounds == HALF_OPEN:
        first = _floor_div(from_end, step_us) + 1
    else:
        first = -_floor_div(-from_end, step_us)
    first = F.greatest(first, F.lit(0))
    last = F.least(last, F.lit(n - 1))
    return first.cast("int"), last.cast("int")


def span_condition(df: DataFrame, column: str, start, end, n: int, step: dt.timedelta, bounds: str) -> Column:
    """The union of all N windows, as a pushable range filter."""
    last_end = end + (n - 1) * step
    return window_condition(df, column, start, last_end, bounds)


def successive_windows(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime, n: int,
                       step: dt.timedelta = dt.timedelta(days=1), bounds: str = CLOSED,
                       window_col: str = "window_no") -> DataFrame:
    """What N runs of a window job leave in its target: one row per (row, window).

    All source columns plus ``window_col``.  With closed bounds a row on a
    shared boundary appears once per window holding it; with half-open bounds
    each row appears at most once.  Source repeats multiply as they would.
    """
    first, last = window_numbers(df, column, start, end, n, step, bounds)
    spanned = df.where(span_condition(df, column, start, end, n, step, bounds))
    tagged = spanned.withColumn("_first", first).withColumn("_last", last).where(F.col("_first") <= F.col("_last"))
    return tagged.select(*[qcol(c) for c in df.columns],
                         F.explode(F.sequence("_first", "_last")).alias(window_col))


def times_loaded(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime, n: int,
                 step: dt.timedelta = dt.timedelta(days=1), bounds: str = CLOSED) -> DataFrame:
    """Each source row in the span with ``times_loaded`` = number of windows holding it."""
    first, last = window_numbers(df, column, start, end, n, step, bounds)
    spanned = df.where(span_condition(df, column, start, end, n, step, bounds))
    return spanned.withColumn("times_loaded", (last - first + 1).cast("int")).where(F.col("times_loaded") > 0)

"""Time helpers: typed literals, whole-day steps, exact differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

def ts_literal(value: dt.datetime | dt.date | str, dtype: DataType | None = None) -> Column:
    """A timestamp literal of the column's own type.

    The value goes through its ISO text, so no session or Python time zone
    shifts it, and the cast is folded into a constant that the scan can push
    down.  Casting the bound rather than the column keeps the filter prunable.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise TypeError("window bounds are wall-clock times; pass a naive datetime")
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast(dtype or TimestampNTZType())


def shift_days(col: str | Column, days: int | Column) -> Column:
    """``col`` moved on by whole days of exactly 24 hours, keeping the time of day.

    An interval, not ``date_add``: ``date_add`` would drop the time of day.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.lit(days) if isinstance(days, int) else days
    return c + F.make_dt_interval(n)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, with the microsecond fraction kept exactly."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    # A day-time interval cast to decimal is its length in seconds, exactly,
    # and wall-clock (timestamp_ntz) arithmetic involves no time zone.
    return (a - b).cast("decimal(38,6)").cast("double")


def parse_ts(value: dt.datetime | str | None) -> dt.datetime | None:
    """Accept a datetime or ISO text for parameters."""
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))

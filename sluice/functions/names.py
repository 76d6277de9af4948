"""Name handling: matching catalog text to real column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_name(name: str | None) -> str | None:
    """Key used to match a catalog field name to a column: trimmed, case-folded."""
    if name is None:
        return None
    return name.strip().casefold()


def resolve_column(columns: list[str], field: str | None) -> str | None:
    """The real column that ``field`` names, ignoring case and outer white space.

    Returns ``None`` when no column matches.  An exact match wins over a
    case-folded one, so a table holding both ``Amount`` and ``amount`` still
    resolves each unambiguously.
    """
    if field is None:
        return None
    if field in columns:
        return field
    key = norm_name(field)
    for c in columns:
        if norm_name(c) == key:
            return c
    return None


def normalized_status(col: str | Column) -> Column:
    """Run status compared the way operators type it: trimmed and lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))

"""Total order on row versions, for "latest version wins" reductions.

A transaction may be appended several times as it changes.  The version that
wins is the greatest by a few leading columns (for example ``updated_at`` then
``inserted_at``) and then by every other column in table order, so the choice
never depends on scan order and only exact repeats tie.

Spark orders structs field by field with NULL lowest, and strings by their
UTF-8 bytes, which is code-point order.  ``max(struct(...))`` therefore picks
that row in a single aggregate with map-side partial aggregation: each task
keeps one candidate per key before the shuffle, so a key holding a third of
all rows costs one row per task, not one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_struct(columns: Sequence[str], leading: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Struct of ``leading`` columns, then the rest in table order, for ordering."""
    skip = set(leading) | set(exclude)
    rest = [c for c in columns if c not in skip]
    return F.struct(*[F.col(c) for c in list(leading) + rest])


def greatest_row(df: DataFrame, key: str | Sequence[str], leading: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``leading`` then all other columns.

    All output columns come from that one row; nothing is mixed across rows.
    Column order is that of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    v = version_struct(df.columns, leading, exclude=keys)
    best = df.groupBy(*keys).agg(F.max(v).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best." + c).alias(c) for c in df.columns])

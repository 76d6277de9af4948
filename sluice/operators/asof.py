"""Backward as-of join: every row with the state its key had at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A key with more than one in this many rows is split into pieces of that size.
SHARES = 200
#: Smallest piece of a split key in rows.
LEAST_ROWS = 10_000


def as_of(rows: DataFrame, states: DataFrame, key: str, at: str, since: str, columns: Sequence[str],
          least_rows: int = LEAST_ROWS) -> DataFrame:
    """``rows`` with ``columns`` of the latest of ``states`` of the same ``key`` whose ``since`` is not after ``at``.

    Rows and states of a key are sorted by time together and passed once, the last state
    being carried along; no row meets more than one state, however many there are.  Of several states
    of one time the greatest by ``columns`` counts.  The rows of a frequent key are dealt into
    pieces, each with a copy of the key's states.  Rows without key or time, or
    older than the first state, get NULLs; the former are not shuffled.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    sizes = known.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    limit = max(least_rows, (sizes.agg(F.sum("_rows")).first()[0] or 0) // SHARES)
    # At most SHARES keys are that frequent.
    hot = F.broadcast(sizes.where(F.col("_rows") > limit).select("_key", F.ceil(F.col("_rows") / limit).cast("int").alias("_pieces")))
    pieces = F.coalesce("_pieces", F.lit(1))
    row, state = F.struct(*rows.columns), F.struct(*columns)
    left = known.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), row.alias("_row"),
                        F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType).alias("_state")).join(hot, "_key", "left")
    left = left.withColumn("_piece", F.pmod(F.xxhash64("_row"), pieces).cast("int"))
    right = states.where(F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"),
        F.lit(None).cast(known.select(row.alias("r")).schema["r"].dataType).alias("_row"), state.alias("_state")).join(hot, "_key", "left")
    right = right.withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    passed = Window.partitionBy("_key", "_piece").orderBy("_at", "_kind", "_state").rowsBetween(Window.unboundedPreceding, 0)
    met = left.unionByName(right).withColumn("_state", F.last("_state", ignorenulls=True).over(passed)).where("_kind = 1")
    out = met.select("_row.*", *[F.col("_state")[c].alias(c) for c in columns])
    types = {f.name: f.dataType for f in states.schema}
    rest = rows.where(F.col(key).isNull() | F.col(at).isNull())
    return out.unionByName(rest.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in columns]))

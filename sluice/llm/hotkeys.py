"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows (1 in ``SHARES``) is split, so at most ``SHARES`` keys are.
SHARES = 256
#: Smallest piece of a split key in rows.
LEAST_ROWS = 16


def join_spread(many: DataFrame, one: DataFrame, key: str, by: str, counted: DataFrame | None = None) -> DataFrame:
    """Inner join of ``many`` (any number of rows per ``key``) with ``one`` (one row per ``key``).

    The rows of a frequent key are dealt by ``by`` into pieces, and its row of ``one`` is
    copied to each piece; all pieces together are at most twice ``SHARES``.  ``counted``
    has the keys of ``many`` if those are cheaper to read elsewhere.  NULL keys join nothing.
    """
    keys = (many if counted is None else counted).select(key)
    limit = max(LEAST_ROWS, keys.count() // SHARES)
    hot = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > limit)
    hot = F.broadcast(hot.select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_pieces")))
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = many.join(hot, key, "left").withColumn("_piece", F.pmod(F.xxhash64(by), pieces).cast("int")).drop("_pieces")
    copied = one.join(hot, key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("_pieces")
    return dealt.join(copied, [key, "_piece"]).drop("_piece")

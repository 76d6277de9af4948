"""Positions without a global sort: running totals over hash buckets, and a keyed permutation.

A running total over a whole table would put every row into one task.  Here
rows fall into a fixed number of hash buckets; a window sums inside each bucket
and the (few) bucket totals are summed across.  The order is therefore "bucket,
then key": arbitrary, but the same on every run and for every file layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per group.  The table of bucket totals has at most this many rows per group.
BUCKETS = 2048


def running_total(df: DataFrame, value: str, order: Sequence[str], into: str, group: Sequence[str] = (),
                  buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``into``: the sum of ``value`` over all earlier rows of the same group.

    ``order`` must tell the rows of a group apart, up to rows that are equal
    throughout.  NULL group keys form a group of their own.
    """
    group = list(group)
    keys = [f"_g{k}" for k in range(len(group))]
    df = df.withColumns({k: F.struct(g) for k, g in zip(keys, group)}
                        | {"_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")})
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = df.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_before"))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(totals, [*keys, "_bucket"])
            .withColumn(into, (F.col("_before") + F.col("_inside")).cast("long"))
            .drop(*keys, "_bucket", "_inside", "_before"))


def near_square(n: int) -> tuple[int, int]:
    """``(a, b)`` near the square root of ``n`` with the smallest ``a * b >= n`` found."""
    root = max(1, math.isqrt(n))
    return min(((a, -(-n // a)) for a in range(root, max(1, root - 2000) - 1, -1)), key=lambda p: (p[0] * p[1], -p[0]))


def permuted(number: Column, n: int, seed: int, rounds: int = 4) -> Column:
    """The place of ``number`` (0 to n - 1) under a keyed permutation of 0 to n - 1.

    A Feistel network over an ``a x b`` grid: each round shifts one coordinate by
    a keyed hash of the other, which is reversible whatever the hash.  The grid
    has a few cells more than ``n``; a number that lands on one of those walks on
    along its cycle.  A cycle meets each spare cell at most once, so as many
    steps as there are spare cells always suffice.
    """
    a, b = near_square(n)

    def shift(of: Column, key: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(of, key), F.lit(size).cast("long"))

    def one_round(s: Column, key: Column) -> Column:
        left = F.pmod(s["l"] + shift(s["r"], key, a), F.lit(a).cast("long"))
        return F.struct(left.alias("l"), F.pmod(s["r"] + shift(left, -key, b), F.lit(b).cast("long")).alias("r"))

    keys = F.array(*[F.lit(seed * 1000 + k + 1).cast("long") for k in range(rounds)])

    def once(x: Column) -> Column:
        start = F.struct(F.pmod(x, F.lit(a).cast("long")).alias("l"), F.floor(x / a).cast("long").alias("r"))
        return F.aggregate(keys, start, one_round, lambda s: s["r"] * F.lit(a).cast("long") + s["l"])

    spare = a * b - n
    place = once(number.cast("long"))
    if spare:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), place,
                            lambda x, _: F.when(x >= n, once(x)).otherwise(x))
    return place

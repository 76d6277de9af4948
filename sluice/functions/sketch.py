"""Exact keys for distinct-count sketches.

Spark's HLL sketch aggregate (``hll_sketch_agg``) accepts integers, strings
and bytes.  Other types are mapped to one of those without merging distinct
values: decimals to their unscaled integer, wall-clock timestamps to
microseconds since the epoch (computed without a time zone), dates to days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sketch_key(col: Column, dtype: T.DataType) -> Column:
    """``col`` as an integer, string or binary value that is equal only for equal inputs."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.BooleanType)):
        return col.cast("int")
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
        return (col * F.lit(10 ** dtype.scale)).cast("long")
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return ((col - epoch).cast("decimal(38,6)") * F.lit(1_000_000)).cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col.cast("string")


def approx_distinct(col: Column, dtype: T.DataType, lg_k: int = 16) -> Column:
    """Estimated distinct non-NULL values of ``col``: an HLL sketch per group,
    merged across tasks.  ``lg_k`` 16 gives about 0.4% standard error; small
    counts are exact in the sketch's list mode."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(col, dtype), lg_k))

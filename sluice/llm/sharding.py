"""A reproducible shuffle into shards: every row's shard and slot follow from its number.

Rows get global numbers, a keyed permutation of the numbers is the shuffle, and
place ``p`` means shard ``p mod shards``, slot ``p div shards``.  Row counts of
any two shards differ by at most one, and a reader can compute where a row lies
(or which row lies somewhere) without a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.numbering import permuted, running_total
from sluice.llm.staging import documents, staged


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` (narrow: keys and sizes, not texts) with ``shard`` and gapless ``slot`` columns.

    The result depends on the set of rows, ``shards`` and ``seed`` alone, not on
    files, partitions or cluster.  Equal rows are counted first and numbered as a
    block, so one row repeated many times costs one row per task.  NULLs are
    ordinary values; an empty table gives an empty result.
    """
    columns = rows.columns
    kinds = staged(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), "shard-rows")
    total = kinds.agg(F.sum("_copies")).first()[0] or 0
    numbered = running_total(kinds, "_copies", columns, "_first")
    numbered = numbered.select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias("_n"))
    place = permuted(F.col("_n"), max(total, 1), seed)
    return (numbered.withColumn("_place", place)
            .select(*columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))


def text_keys(text: Column) -> Sequence[Column]:
    """A text's UTF-8 size plus 16 bytes of record header, and its unsigned CRC-32 (NULL: as empty)."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    return [(F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")]


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 1) -> DataFrame:
    """Shard and slot of every document; row counts per shard are at most one apart."""
    docs = documents(spark, data_dir)
    placed = shuffled_shards(docs.select("doc_id", *text_keys(F.col("text"))), shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

"""Rows that the search across components copies, for buckets made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.llm import neardup


def test_few_outsiders_of_a_large_group_copy_few_rows(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 100)

    def rows(members, outside):
        buckets = spark.range(members).select(
            F.lit(1).alias("bucket"), F.col("id").alias("doc_id"), F.when(F.col("id") < outside, F.col("id") + 10**6).otherwise(0).alias("component"),
            F.lit(b"").alias("odd"), F.lit(members).alias("members"), F.lit(outside).alias("outside"), F.lit(0).cast("long").alias("main"))
        return neardup._dealt(buckets).count()

    assert rows(5000, 1) == 5000 + 50 and rows(50_000, 1) == 50_000 + 500
    assert rows(1000, 250) == 3 * 1000 + 10 * 250

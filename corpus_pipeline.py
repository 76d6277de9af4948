"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept:

1. quality rules: rejected documents go
2. near-duplicates: one document of each group stays
3. shared passages: they stay in the earliest document only
4. source mix: documents are repeated or left out to meet the target weights
5. packing: token sequences of 2048 with a steady mixture of sources
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import mixing, neardup, packing, passages, quality
from sluice.llm.staging import documents, staged
from sluice.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    return quality.without_low_quality(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap in 80 percent or more."""
    return neardup.without_near_duplicates(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    return passages.without_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their token ids (``piece``, 16 bits each)."""
    return packing.packed(docs, tokenizer_file(), ["doc_id"])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each stage's result is written before the next begins."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

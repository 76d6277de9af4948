"""Training-order materialisation: token sequences in a keyed random order, as fixed-stride shards.

Documents are strung together and cut into sequences of one length.  Every sequence gets a global slot from a keyed permutation of its number.  A
shard is a range of slots, written in slot order as records of one length, so
slot ``s`` lies in shard ``s div per_shard`` at byte ``(s mod per_shard) * stride``.
A trainer reads sequentially and resumes anywhere with one seek.

Record: ``length`` ids of 16 bits, little-endian, padded with ``pad_id``; then the
two bytes ``END``, which Spark's text writer puts after each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.numbering import permuted
from sluice.llm.staging import documents, staged
from sluice.llm.tokens import tokenized, tokenizer_file
from sluice.workspace import new_workdir

LENGTH = 2048
PER_SHARD = 4096
END = "\x00\n"


def sequences(ids: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """String documents together and cut them into ``record`` (binary) of ``length`` ids with their ``pieces``.

    ``ids`` has ``doc_id`` and ``ids``.  Only the last record of a partition is padded.
    A piece tells which tokens of which document lie where in the record.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[bytes] = []
        pieces: list[list[dict]] = []
        held, inside, size = [], [], 0

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(records, pa.binary()), pa.array(pieces, kind)], ["record", "pieces"])
            records.clear(), pieces.clear()
            return out

        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("offset", pa.int64())]))
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer().to_pybytes()
                at, n = 0, len(data) // 2
                while at < n:
                    take = min(n - at, length - size)
                    held.append(data[2 * at:2 * (at + take)])
                    inside.append({"doc_id": doc, "start": at, "n_tokens": take, "offset": size})
                    at, size = at + take, size + take
                    if size == length:
                        records.append(b"".join(held))
                        pieces.append(inside)
                        held, inside, size = [], [], 0
                if len(records) >= 512:
                    yield flush()
        if size:
            records.append(b"".join(held) + np.full(length - size, pad_id, "<u2").tobytes())
            pieces.append(inside)
        if records:
            yield flush()

    return ids.select("doc_id", "ids").mapInArrow(
        run, "record binary, pieces array<struct<doc_id: long, start: long, n_tokens: long, offset: long>>")


def ordered(rows: DataFrame, seed: int, per_shard: int = PER_SHARD) -> DataFrame:
    """``rows`` with ``slot``, ``shard`` and ``place`` in the shard.

    ``row`` comes from ``monotonically_increasing_id``: the partition in the high
    bits, the place in it in the low 33.  The row counts of the partitions (one
    number each) turn it into a number without gaps, so no row has to move.
    """
    part = F.shiftrightunsigned("row", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.select("_part", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from")), "sequence-counts")
    total = starts.agg(F.sum("_n")).first()[0] or 0
    number = F.col("_from") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.withColumn("_part", part).join(starts.drop("_n"), "_part")
            .withColumn("slot", permuted(number, max(total, 1), seed)).drop("_part", "_from", "row")
            .withColumns({"shard": F.floor(F.col("slot") / per_shard).cast("long"), "place": F.pmod("slot", F.lit(per_shard))}))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write ``record`` in slot order, one file per shard, under ``shard=N`` folders.

    Spark's committer publishes finished files alone, on any file system it can
    write, so a lost executor leaves no half shard.
    """
    shards = (placed.select("shard").agg(F.max("shard")).first()[0] or 0) + 1
    (placed.select("shard", "slot", "record").repartitionById(shards, F.col("shard").cast("int"))
     .sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", END).text(path))


def materialise(docs: DataFrame, tokenizer: str, path: str, seed: int = 1, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), write the shards below ``path`` and return their index.

    The index has one row per piece of a document: ``doc_id, start, n_tokens`` (which
    tokens of the document), ``slot, shard`` (which sequence) and ``byte`` (where the
    piece begins in the shard's file).  NULL and empty texts have the end id alone;
    repeated rows are written once each; an empty table gives an empty index.  The
    order is the same for the same files, split size and ``seed``.
    """
    rows = staged(sequences(tokenized(docs, tokenizer, ["doc_id"]), length).withColumn("row", F.monotonically_increasing_id()), "sequences")
    placed = ordered(rows, seed, per_shard)
    write_shards(placed, path)
    stride = 2 * length + len(END)
    return (placed.select("slot", "shard", "place", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.start", "p.n_tokens", "slot", "shard", (F.col("place") * stride + 2 * F.col("p.offset")).alias("byte")))


def order_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as training shards to the shared folder and return their index."""
    return materialise(documents(spark, data_dir), tokenizer_file(folder=tokenizer_dir), new_workdir(spark, "training-shards"))

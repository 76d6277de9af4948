"""Approximate nearest neighbours by inner product with cross-polytope hashing.

Each table turns the vectors by a fast pseudo-rotation (three rounds of random
signs and a Hadamard transform) and files a vector under the signed axis nearest
to it.  A query looks under its nearest ``probes`` axes in every table, and what it
meets is ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import staged

TABLES, PROBES = 8, 16
#: Candidates per task and bucket; larger buckets are dealt into several.
BLOCK = 32_768


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """``x`` (rows of a power-of-two length) under the pseudo-rotation of ``table``."""
    n = x.shape[1]
    signs = np.random.default_rng(table + 1).choice([-1.0, 1.0], (3, n))
    for s in signs:
        x, h = x * s, 1
        while h < n:
            pairs = x.reshape(len(x), n // (2 * h), 2, h)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            h *= 2
        x = x / np.sqrt(n)
    return x


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row: axis ``k`` is ``2k``, its opposite ``2k + 1``."""
    turned = rotated(x, table)
    both = np.stack([turned, -turned], 2).reshape(len(x), -1)
    if count >= both.shape[1]:
        return np.broadcast_to(np.arange(both.shape[1]), both.shape)
    return np.argpartition(-both, count - 1, axis=1)[:, :count]


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _filed(vectors: DataFrame, keep: list[str], axes: int, top: float, lift: bool) -> DataFrame:
    """One row per table and axis: ``bucket`` and ``keep``, with ``vector`` first in ``keep``.

    With ``lift``, stored vectors get one more coordinate that brings them all to
    length ``top``; the nearest direction is then the largest inner product.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            x = flat.reshape(len(batch), -1)
            if lift:
                rest = np.zeros(len(x)) if axes > 1 else np.sqrt(np.maximum(0, top * top - (x * x).sum(1)))
                x = np.hstack([x, rest[:, None]])
            x = np.pad(x, ((0, 0), (0, (1 << (x.shape[1] - 1).bit_length()) - x.shape[1])))
            for table in range(TABLES):
                found = nearest_axes(x, table, axes)
                rows = np.repeat(np.arange(len(x)), found.shape[1])
                for at in range(0, len(rows), 8192):
                    part = batch.take(pa.array(rows[at:at + 8192]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(table * 65_536 + found.ravel()[at:at + 8192], pa.int32()), *part.columns], ["bucket", *keep])

    return vectors.select(*keep).mapInArrow(run, f"bucket int, {schema}")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= limit)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _search(stored: DataFrame, asked: DataFrame, k: int, probes: int, top: float, lift: bool) -> DataFrame:
    """``query, found``: for each asked vector the best ``k`` stored ones that share a probed bucket."""
    filed = _filed(stored, ["vector", "first"], 1, top, lift)
    sizes = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).select("bucket", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks"))
    sizes = staged(sizes, "bucket-sizes")  # at most tables x axes rows
    filed = filed.join(F.broadcast(sizes), "bucket").withColumn("_block", F.pmod(F.xxhash64("first"), "_blocks").cast("int"))
    asks = (_filed(asked, ["vector", "first"], probes, top, lift).join(F.broadcast(sizes), "bucket")
            .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))

    def rows_of(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), -1)

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, firsts, values = [], [], []
        if len(left) and len(right):
            x, ids = rows_of(left), left["first"].to_numpy()
            q, names = rows_of(right), right["first"].to_numpy()
            for at in range(0, len(q), 256):
                for name, scores in zip(names[at:at + 256], q[at:at + 256] @ x.T):
                    best = _best(scores, ids, k)
                    queries.append(name), firsts.append(ids[best]), values.append(scores[best])
        return pa.table({"query": pa.array(queries, pa.int64()), "ids": pa.array(firsts, pa.list_(pa.int64())),
                         "scores": pa.array(values, pa.list_(pa.float64()))})

    near = (filed.select("bucket", "_block", "vector", "first").groupBy("bucket", "_block")
            .cogroup(asks.select("bucket", "_block", "vector", "first").groupBy("bucket", "_block"))
            .applyInArrow(match, "query long, ids array<long>, scores array<double>"))

    def merge(table: pa.Table) -> pa.Table:
        ids = table["ids"].combine_chunks().flatten().to_numpy()
        scores = table["scores"].combine_chunks().flatten().to_numpy()
        ids, at = np.unique(ids, return_index=True)
        best = _best(scores[at], ids, k)
        return pa.table({"query": table["query"].slice(0, 1), "ids": pa.array([ids[best]], pa.list_(pa.int64())),
                         "scores": pa.array([scores[at][best]], pa.list_(pa.float64()))})

    return near.groupBy("query").applyInArrow(merge, "query long, ids array<long>, scores array<double>")


def nearest(vectors: DataFrame, queries: Column, k: int = 20, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors`` (``vec_id``, ``embedding``) where ``queries`` holds.

    Vectors that are NULL, zero, hold NULL or a non-finite component, or have another
    length than most, take no part, nor do rows without ``vec_id``.  Equal vectors are
    searched once: of each, only the smallest ``k + 1`` ids can be in any answer, and
    those are kept.  A query that meets too few vectors under its axes searches all.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c"), "n").first()
    rows = rows.filter(F.size("vector") == (common["n"] if common else 0))
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.dropDuplicates(["vec_id", "vector"]).withColumn("_row", F.row_number().over(order)).filter(F.col("_row") <= k + 1)
    classes = staged(few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members")).withColumn("first", F.col("members")[0]), "vectors")
    asked = staged(rows.filter(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct()
                   .join(classes.select("vector", "first"), "vector"), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    spread = classes.agg(F.min(length).alias("lo"), F.max(length).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    top, lift = spread["hi"] or 1.0, (spread["hi"] or 0) > 1.001 * (spread["lo"] or 0)
    one_each = asked.select("vector", "first").dropDuplicates(["first"])
    found = staged(_search(classes, one_each, k + 1, probes, top, lift), "neighbours")
    enough = found.filter(F.size("ids") >= min(k + 1, spread["n"]))
    short = one_each.join(enough.select(F.col("query").alias("first")), "first", "left_anti")
    if short.limit(1).count():
        found = enough.union(_search(classes, short, k + 1, 1 << 30, top, lift))
    pairs = (found.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("p"))
             .join(classes.select(F.col("first").alias("_id"), "members"), F.col("p.ids") == F.col("_id"))
             .select("query", F.explode("members").alias("vec_id"), F.col("p.scores").alias("score")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = pairs.withColumn("_row", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("_row") <= k + 1)
    return (asked.select("query_id", "first").join(best, F.col("first") == F.col("query")).filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every id divisible by 20."""
    return nearest(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

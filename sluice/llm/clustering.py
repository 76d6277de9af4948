"""K-means clustering that skips distances by bounds on how far the centroids have moved.

A vector keeps, for every centroid, the distance at its last evaluation and the round
of that evaluation.  Centroids of all rounds are retained, so the bound is loosened by
the length of the centroid's whole displacement since then.  That is never more, and
for a centroid that moves to and fro much less, than the sum of its moves round by round.
Only where the bounds can't tell the nearest centroid apart are distances computed anew.

Vectors and centroids are integers, so distances, sums and ties are exact.  Bounds are floating
point numbers with a margin; what lies within it is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import staged

#: Largest absolute component for which squared distances of any two points fit into 64 bits, for up to 256 components.
MOST = 1 << 26
#: Rounds after which the state is written out, so that a lost executor repeats few rounds.
WRITE_EVERY = 4

STATE = "vec_id long, point binary, cluster int, seen binary, bounds binary"


def points(vectors: DataFrame, size: int, scale: int = 1024) -> DataFrame:
    """``vec_id, point``: every component x of ``embedding`` as the integer floor(scale * x).

    Vectors that are NULL, of another length than ``size`` or hold a NULL or non-finite
    component are left out; so are those with a component beyond ``MOST``, whose
    distances don't fit into 64 bits.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < MOST))  # false for NaN and infinities
    rows = vectors.filter((F.size("embedding") == size) & usable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().astype("<i4")
            data = pa.py_buffer(flat.tobytes())
            offsets = pa.py_buffer(np.arange(0, 4 * len(flat) + 1, 4 * size, dtype="<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.Array.from_buffers(pa.binary(), len(batch), [None, offsets, data])],
                                             ["vec_id", "point"])

    return rows.select(F.col("vec_id").cast("long"), x.alias("_x")).mapInArrow(run, "vec_id long, point binary")


def _table(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def reassigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with every vector at its nearest centroid of the last round of ``history`` (round, centroid, component).

    Ties go to the smaller centroid number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, k = len(history) - 1, history.shape[1]
        moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(2))  # by round of evaluation and centroid
        every = np.arange(k)
        for batch in batches:
            if not len(batch):
                continue
            x = _table(batch.column(1), "<i4", history.shape[2]).astype(np.int64)
            rows = np.arange(len(x))
            nearest = batch.column(2).to_numpy().copy()
            if nearest[0] < 0:  # nothing evaluated yet
                seen, bounds = np.zeros((len(x), k), "<u2"), np.full((len(x), k), np.inf)
                open_ = np.ones((len(x), k), bool)
            else:
                seen, bounds = _table(batch.column(3), "<u2", k).copy(), _table(batch.column(4), "<f8", k).copy()
                loose = moved[seen, every]
                least = bounds - loose
                most = bounds[rows, nearest] + loose[rows, nearest]
                least[rows, nearest] = np.inf
                stale = np.flatnonzero(least.min(1) <= most * (1 + 1e-9) + 1e-6) if k > 1 else rows[:0]
                most[stale] = np.sqrt(((x[stale] - history[-1, nearest[stale]]) ** 2).sum(1))
                open_ = least <= (most * (1 + 1e-9) + 1e-6)[:, None]
                open_[stale, nearest[stale]] = True
            exact = np.full((len(x), k), np.iinfo(np.int64).max)
            for j in range(k):
                which = np.flatnonzero(open_[:, j])
                exact[which, j] = ((x[which] - history[-1, j]) ** 2).sum(1)
                bounds[which, j], seen[which, j] = np.sqrt(exact[which, j]), now
            again = open_.any(1)
            nearest[again] = exact[again].argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nearest, pa.int32()), pa.array([s.tobytes() for s in seen], pa.binary()),
                 pa.array([b.tobytes() for b in bounds], pa.binary())], ["vec_id", "point", "cluster", "seen", "bounds"])

    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, last: np.ndarray) -> np.ndarray:
    """The floor of every cluster's mean; a cluster without vectors keeps its centroid.  The sums come back as k rows a component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(last.shape, np.int64), np.zeros(len(last), np.int64)
        for batch in batches:
            if len(batch):
                x, c = _table(batch.column(0), "<i4", last.shape[1]).astype(np.int64), batch.column(1).to_numpy()
                np.add.at(total, c, x)
                n += np.bincount(c, minlength=len(last))
        cluster, part = np.divmod(np.arange(total.size), last.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, part, total.ravel(), n[cluster])], ["cluster", "part", "total", "n"])

    sums = state.select("point", "cluster").mapInArrow(run, "cluster long, part long, total long, n long")
    means = last.copy()
    for r in sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            means[r["cluster"], r["part"]] = int(r["total"]) // r["n"]
    return means


def kmeans(rows: DataFrame, size: int, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``rows`` (``vec_id, point``, see :func:`points`); returns ``vec_id, cluster, distance`` and the final centroids.

    Centroids start as the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, fewer if there
    are fewer vectors; rows without id never start one.  ``distance`` is squared.  Repeated rows count each.  An empty
    table gives an empty result.  The driver holds the centroids of all rounds and nothing that grows with the rows.
    """
    rows = staged(rows, "points")
    first = (rows.filter("vec_id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "point")
             .limit(k).collect())
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.zeros((0, size), np.int64)
    history = np.array([[np.frombuffer(r["point"], "<i4") for r in first]], np.int64)
    state = rows.select("vec_id", "point", F.lit(-1).alias("cluster"), F.lit(b"").alias("seen"), F.lit(b"").alias("bounds"))
    held = None
    for n in range(1, rounds + 1):
        after = reassigned(state, history)
        state = staged(after, "clusters") if n % WRITE_EVERY == 0 else after.persist()
        history = np.concatenate([history, _means(state, history[-1])[None]])
        if held is not None:
            held.unpersist()
        held = state if n % WRITE_EVERY else None
    state = staged(reassigned(state, history), "clusters")
    if held is not None:
        held.unpersist()
    centroids = history[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, c = _table(batch.column(1), "<i4", size).astype(np.int64), batch.column(2)
                yield pa.RecordBatch.from_arrays([batch.column(0), c, pa.array(((x - centroids[c.to_numpy()]) ** 2).sum(1))],
                                                 ["vec_id", "cluster", "distance"])

    return state.select("vec_id", "point", "cluster").mapInArrow(run, "vec_id long, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all usable ``embeddings`` after ten rounds, with their inertia and a digest of each centroid."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found, centroids = kmeans(points(vectors, 64), 64)
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    per_cluster = spark.createDataFrame(
        [(j, inertia.get(j, 0), sum(inertia.values()), sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for j, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

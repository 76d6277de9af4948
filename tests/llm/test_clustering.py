"""K-means with bounds against plain rounds in Python integers; all vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from sluice.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def plain(vectors, k=8, rounds=10):
    """Every distance in every round."""
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [r[1] for r in seeds]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, p in rows:
            groups[near(p)[1]].append(p)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    found = [(i, *reversed(near(p))) for i, p in rows]
    inertia = [sum(d for _, c, d in found if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia), names[c]) for i, c, d in found), key=repr)


def _vectors(n):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(k, [float(np.float32(m + rng.gauss(0, 0.9))) for m in middles[k % 5]]) for k in range(n)]
    if n > 20:
        rows += [rows[3]] * 4 + [(1001, rows[4][1]), (None, rows[5][1]), (1002, None), (1003, []), (1004, [1.0] * 63), (1005, [None] + [1.0] * 63),
                 (1006, [math.nan] * 64), (1007, [math.inf] + [0.0] * 63), (1008, [0.0] * 64), (1009, [-0.0001] * 64)]
    return rows


@pytest.mark.parametrize("n", [0, 1, 5, 300])
def test_clusters_equal_plain_rounds(spark, workdir, n):
    rows = _vectors(n)
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{workdir}/embeddings.parquet")
    got = sorted((tuple(r) for r in clustering.cluster_embeddings(spark, workdir).collect()), key=repr)
    assert got == plain(rows)


def test_ties_and_empty_clusters(spark):
    """Equal vectors start several centroids: all go to the first, and the others stay as they are."""
    rows = clustering.points(spark.createDataFrame([(k, [1.0, 2.0], "", 0) for k in range(5)] + [(9, [5.0, 5.0], "", 0)], SCHEMA), 2)
    found, centroids = clustering.kmeans(rows, 2, k=6, rounds=2)
    assert {(r["cluster"], r["distance"]) for r in found.filter("vec_id < 9").collect()} == {(min(j for j, c in enumerate(centroids.tolist()) if c == [1024, 2048]), 0)}
    assert len(centroids) == 6


def test_few_distances_are_computed_once_centroids_settle(spark, monkeypatch):
    """A second look after a short move evaluates only vectors between two centroids."""
    rows = clustering.points(spark.createDataFrame([(*r, "", 0) for r in _vectors(20)], SCHEMA), 64)
    first = np.array([[np.frombuffer(r["point"], "<i4") for r in rows.filter("vec_id < 5").orderBy("vec_id").collect()]], np.int64)
    start = rows.selectExpr("vec_id", "point", "-1 cluster", "binary('') seen", "binary('') bounds")
    once = clustering.reassigned(start, first)
    twice = clustering.reassigned(once, np.concatenate([first, first + 1]))
    seen = [np.frombuffer(r["seen"], "<u2") for r in twice.collect()]
    assert len(seen) == 20 and sum(int(s.sum()) for s in seen) < 20

"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets confirm.

A document is its set of word shingles.  MinHash samples are cut into bands;
documents that agree on a band share a bucket.  Where buckets need a closer look,
many more samples are folded into an odd sketch: each flips one bit of a bitmap, so
the bits in which two bitmaps differ tell how many samples differ.  A link counts only after the full shingle
sets confirm it.

Groups of thousands of copies never become pairs:

* Documents with equal sets are one class from the start.
* Each bucket first compares its members with one of them only.  Confirmed links
  are joined into components.
* Only buckets that still hold several components are searched further, across
  components, in blocks of bounded size inside tasks, by bitmaps; what passes is
  confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.hotkeys import join_spread
from sluice.llm.staging import documents, staged
from sluice.llm.wordhash import mix, shingles, text_slices, words

BANDS, ROWS = 21, 6
#: Samples and bits of the odd sketches: a similarity of 85 percent is told to within 0.8 (one standard deviation).
SAMPLES, SKETCH_BITS = 2048, 4096
#: Documents per block when a bucket is searched across components.
BLOCK = 2048

_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FACTOR = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSET = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def _set_of(hashes: np.ndarray, size: int) -> np.ndarray:
    return np.unique(shingles(hashes, size))


def _samples(items: np.ndarray, n: int) -> np.ndarray:
    """The least value of each of ``n`` hash functions over a set."""
    low = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    step = max(16, 65_536 // n)
    for at in range(0, len(short), step):
        np.minimum(low, (short[at:at + step, None] * _FACTOR[:n] + _OFFSET[:n]).min(0), out=low)
    return low


def sketches(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, digest, bands`` of every document.

    ``digest`` names the shingle set; ``bands`` has one key per band.
    Documents without words have 0 shingles and NULL elsewhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, first = words(data, offsets)
                n, digest, bands = [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    items = _set_of(hashes[a:b], size)
                    n.append(len(items))
                    if not len(items):
                        digest.append(None), bands.append(None)
                        continue
                    digest.append(np.array([items.sum(), mix(items ^ np.uint64(0x5DEECE66D)).sum()], np.uint64).tobytes())
                    low = _samples(items, BANDS * ROWS)
                    keys = np.zeros(BANDS, np.uint64)
                    for k in range(ROWS):
                        keys = mix(keys * np.uint64(31) + low[k::ROWS])
                    bands.append(keys.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, items``: the full shingle set as sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, first = words(data, offsets)
                items = [_set_of(hashes[a:b], size).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(items)), pa.array(items, pa.binary())], ["doc_id", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, items binary")


def odd_sketches(sets: DataFrame) -> DataFrame:
    """``doc_id, odd`` from full sets: each MinHash sample flips one bit of the bitmap ``odd``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            odd = []
            for items in batch.column(1):
                low = _samples(np.frombuffer(items.as_buffer(), np.uint64), SAMPLES)
                flips = (mix(low.astype(np.uint64) | place) % np.uint64(SKETCH_BITS)).astype(np.int64)
                odd.append(np.packbits(np.bincount(flips, minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odd, pa.binary())], ["doc_id", "odd"])

    return sets.select("doc_id", "items").mapInArrow(run, "doc_id long, odd binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets overlap in at least ``percent`` of their union."""
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left), bool)
        for k, (x, y) in enumerate(zip(left, right)):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            at = np.searchsorted(x, y)
            both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            out[k] = 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series(out)

    same = F.pandas_udf(overlap, "boolean")
    # One document may stand for a large group and so be the ``a`` of very many pairs.
    pairs = staged(pairs, "pairs")
    joined = (join_spread(pairs, sets.select(F.col("doc_id").alias("a"), F.col("items").alias("_x")), "a", "b")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("_y")), "b"))
    return joined.filter(same("_x", "_y")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a``, ``b``); a component is its smallest node.

    Each round points every node at the smallest node it or its neighbours know,
    and then links those smallest nodes, which halves long chains.  It ends when a
    round changes nothing.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    while True:
        # Larger neighbours of a node move to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("m"))
        large = join_spread(both.filter("b > a"), low, "a", "b").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large, "links")
        # Smaller neighbours of a node, and itself, move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_spread(large, low, "a", "b").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        small = staged(small, "links")
        # Stable once every node hangs on one root and no root hangs on another.
        loose = small.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a").union(
            small.select("a").join(small.select(F.col("b").alias("a")).distinct(), "a", "left_semi")).limit(1).count()
        edges = small
        if not loose:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())


def _dealt(buckets: DataFrame) -> DataFrame:
    """Members of open buckets dealt into blocks: every member on the left, those outside the largest component (``main``) on the right.

    All pairs across components meet in some block.  Members of the largest component are
    copied only if those outside it fill more than a block, so a large group with few outsiders costs a row each.
    """
    down, across = (F.greatest(F.ceil(F.col(c) / BLOCK), F.lit(1)).cast("int") for c in ("members", "outside"))
    mine, columns = F.xxhash64("doc_id"), ["doc_id", "component", "main", "odd"]
    left = buckets.select("bucket", F.pmod(mine, down).cast("int").alias("_i"), F.explode(F.sequence(F.lit(0), across - 1)).alias("_j"),
                          F.lit(True).alias("_left"), *columns)
    right = buckets.filter("component != main").select("bucket", F.explode(F.sequence(F.lit(0), down - 1)).alias("_i"),
                                                       F.pmod(mine, across).cast("int").alias("_j"), F.lit(False).alias("_left"), *columns)
    return left.union(right)


def _across(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket but different components whose bitmaps do not rule out a link.

    ``buckets`` has ``bucket, doc_id, component, odd`` and, per bucket, ``members, outside, main``, see
    :func:`_dealt`.  A task holds one block at a time and emits passing pairs only.
    """
    # Bits that may differ at the least similarity allowed: its expectation and five standard deviations.
    similarity = percent / 100
    differ = SAMPLES * (1 - similarity) + 5 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    most = SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differ)) / 2 + 40

    def run(table: pa.Table) -> pa.Table:
        odd = np.frombuffer(b"".join(table["odd"].to_pylist()), np.uint64).reshape(len(table), -1)
        ids, comps, main, on_left = (table[c].to_numpy() for c in ("doc_id", "component", "main", "_left"))
        left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        a, b = [], []
        for y in right:
            # Two members outside the largest component meet on both sides; one of the meetings counts.
            x = left[(comps[left] != comps[y]) & ((comps[left] == main[left]) | (ids[left] < ids[y]))]
            x = x[np.bitwise_count(odd[x] ^ odd[y]).sum(1) <= most]
            a.append(np.minimum(ids[x], ids[y]))
            b.append(np.maximum(ids[x], ids[y]))
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return _dealt(buckets).groupBy("bucket", "_i", "_j").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``size``-word shingles overlap in at
    least ``percent`` of their union; a component is named by its smallest id, and
    that document is kept.  NULL and empty texts are linked with nothing and kept.
    A pair exactly at 80 (85) percent shares no band once in 600 (20,000) cases and
    is then linked only through others.  Rows that repeat a ``doc_id`` are one
    document to the search; NULL ids stay single.
    """
    marks = staged(sketches(docs, size), "sketches")
    named = marks.filter("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    members = staged(named.select("doc_id", "digest").distinct().join(classes, "digest").select("doc_id", "rep"), "classes")
    reps = named.join(members.filter("doc_id = rep").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "digest"])
    keys = reps.select("doc_id", F.posexplode("bands").alias("_band", "_key")).select("doc_id", F.xxhash64("_band", "_key").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("first")).filter("members > 1")
    buckets = staged(keys.join(shared, "bucket"), "buckets")
    candidates = buckets.select("doc_id").distinct()
    # One way of joining at every size, so that a small run tells what a large one needs.
    sets = staged(shingle_sets(docs.join(candidates.hint("merge"), "doc_id", "left_semi"), size).dropDuplicates(["doc_id"]), "shingle-sets")

    stars = buckets.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(confirmed(stars, sets, percent), "star-links")
    groups = components(links)
    placed = (buckets.join(groups, buckets["doc_id"] == groups["node"], "left")
              .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("_n"))
    split = sizes.groupBy("bucket").agg(F.sum("_n").alias("members"), F.max(F.struct("_n", "component")).alias("_main")).select(
        "bucket", "members", (F.col("members") - F.col("_main._n")).alias("outside"), F.col("_main.component").alias("main")).filter("outside > 0")
    open_buckets = staged(placed.join(split, "bucket"), "open-buckets")
    odd = odd_sketches(sets.join(open_buckets.select("doc_id").distinct(), "doc_id", "left_semi"))
    open_buckets = open_buckets.join(odd, "doc_id")
    more = staged(confirmed(_across(open_buckets, percent).join(stars, ["a", "b"], "left_anti"), sets, percent), "cross-links")
    groups = components(links.union(more).union(members.select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))))
    out = marks.select("doc_id", "n_shingles").join(groups, marks["doc_id"] == groups["node"], "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 percent overlap of five-word shingles."""
    return near_duplicates(documents(spark, data_dir), 85)


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id; all columns stay."""
    gone = near_duplicates(docs, percent).filter(~F.col("kept")).select(F.col("doc_id").alias("_id")).distinct()
    left = docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
    if left.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").limit(1).count():
        left = left.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(left.filter("doc_id is null"))
    return left

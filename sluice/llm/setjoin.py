"""Exact similarity join of documents' shingle sets by an inverted index and relations between sets.

**Index.**  Shingles are ordered from rare to frequent.  Two similar sets agree on a shingle
near the start of both, so only a set's first shingles are indexed, one list per
shingle, with their position in the set.  Before its position ``i`` a set holds ``i``
shingles that a partner lacks (or has met it on already), so a list's entries whose positions sum up
to more than the differences allowed are skipped at once.

**Relations.**  A list isn't compared pair by pair.  Its most central set, the leader, is
compared with every other.  What a set ``x`` differs from its leader ``l`` in (its
difference) then answers for all others: ``x`` and ``y`` differ in exactly what is in one of their
differences and not in both, and in no less than the sizes of the two differences are apart.
Sets close to the leader are linked through it.  Only those far from it are compared further,
by their differences, in blocks of bounded size.

Only a part of all shingles, chosen by their hash, is ordered and indexed.  A set for which
that part may miss a partner (mostly short ones) is also indexed with all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.hotkeys import join_spread
from sluice.llm.neardup import components
from sluice.llm.staging import documents, staged
from sluice.llm.wordhash import mix, shingles, text_slices, words

#: One shingle in this many is indexed.
PART = 4
#: Sets per side of a block when far sets are compared.
BLOCK = 1024
#: Shingles of a leader's followers in one piece of work.
PIECE = 4 << 20


def _digest(items: np.ndarray) -> bytes:
    return np.array([items.sum(), mix(items ^ np.uint64(0x5DEECE66D)).sum()], np.uint64).tobytes()


def indexed(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, part, tokens``: what every document brings to the index.

    Part 0 has the shingles chosen by hash.  Part 1 follows where those are too few to be
    sure of meeting every partner, and has all shingles under other names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, first = words(data, offsets)
                out: list[tuple] = []
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    items = np.unique(shingles(hashes[a:b], size))
                    n = len(items)
                    digest = _digest(items) if n else None
                    chosen = items[:np.searchsorted(items, np.uint64((1 << 64) // PART))]
                    out.append((row + k, n, digest, 0, chosen.view(np.int64)))
                    if n and len(chosen) <= n - -(-percent * n // 100):
                        out.append((row + k, n, digest, 1, mix(items ^ np.uint64(0x2545F4914F6CDD1D)).view(np.int64)))
                rows, n, digests, parts, tokens = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(parts, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32()), pa.array(np.concatenate(tokens)))],
                    ["doc_id", "n_shingles", "digest", "part", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, part int, tokens array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, digest, items``: full shingle sets as sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, first = words(data, offsets)
                items = [np.unique(shingles(hashes[a:b], size)) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(items)), pa.array([_digest(x) for x in items], pa.binary()),
                                                  pa.array([x.tobytes() for x in items], pa.binary())], ["doc_id", "digest", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest binary, items binary")


def _entries(parts: DataFrame, percent: int) -> DataFrame:
    """Index entries ``token, doc_id, slack, central``.

    ``slack`` is the position against the differences that the set's own size allows:
    two entries of a list can be partners only if their slacks sum up to 0 or less.
    """
    each = parts.select("doc_id", "part", "n_shingles", F.size("tokens").alias("_held"), F.explode("tokens").alias("token"))
    shared = each.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    order = F.sort_array(F.collect_list(F.struct("_n", "token")))
    sets = each.join(shared, "token").groupBy("doc_id", "part", "n_shingles", "_held").agg(order.alias("_shared"))
    own = F.col("_held") - F.size("_shared")  # shingles that no other document has come first and need no list
    free = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    near = sets.withColumns({"_own": own, "_take": (free + 1 - own).cast("int")}).filter("_take > 0")
    return near.select("doc_id", "n_shingles", "_own", F.posexplode(F.slice("_shared", F.lit(1), F.col("_take"))).alias("_at", "_s")).select(
        F.col("_s.token").alias("token"), "doc_id",
        ((F.col("_own") + F.col("_at")) * (100 + percent) - F.col("n_shingles") * (100 - percent)).alias("slack"),
        (F.col("_own") / F.col("n_shingles")).alias("central"))


def _differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``lead, doc_id, n, apart, near, rest`` for every pair: size, number and list of differences, and whether it is a link.

    Followers stream past their leader's set, which comes first in the sort order.
    A leader with many followers is copied to several pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, lead = None, None
        for batch in batches:
            out: list[tuple] = []
            for k, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                items = np.frombuffer(batch.column(2)[k].as_buffer(), np.uint64)
                if a == b:
                    of, lead = a, items.copy()
                elif a == of:
                    rest = np.setxor1d(lead, items, assume_unique=True)
                    near = len(rest) * (100 + percent) <= (len(lead) + len(items)) * (100 - percent)
                    out.append((a, b, len(items), len(rest), near, rest.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = ["lead", "doc_id", "n", "apart", "near", "rest"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    # Followers are dealt by a hash into as many pieces as their leader's family needs.
    weight = sets.select("doc_id", (F.octet_length("items") / 8).alias("_w"))
    pieces = pairs.join(weight, "doc_id").groupBy("lead").agg(F.ceil(F.sum("_w") / PIECE).cast("int").alias("_shares"))
    followers = join_spread(pairs, pieces, "lead", "doc_id").withColumn("_share", F.pmod(F.xxhash64("doc_id"), "_shares").cast("int")).drop("_shares")
    leaders = pieces.select("lead", F.col("lead").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_share"))
    rows = join_spread(followers.select("lead", "doc_id", "_share").union(leaders), sets.select("doc_id", "items"), "doc_id", "lead")
    rows = rows.repartition("lead", "_share").sortWithinPartitions("lead", "_share", F.col("doc_id") != F.col("lead"))
    return rows.select("lead", "doc_id", "items").mapInArrow(run, "lead long, doc_id long, n long, apart long, near boolean, rest binary")


def _far_links(family: DataFrame, percent: int) -> DataFrame:
    """Links (``a, b``) between sets far from their leader and any others of its family.

    Far sets are copied to every block of the family, near ones go to one block each,
    so the work grows with the family as long as few are far.  Near sets too close to the leader to
    reach any far one stay out.  Of the links found, a block returns those that join something new.
    """
    p, q = 100 + percent, 100 - percent
    low, high = F.col("apart") * p - F.col("n") * q, F.col("apart") * p + F.col("n") * q
    family = family.withColumns({"_low": low, "_high": high})
    far = family.filter("not near").groupBy("lead").agg(F.count(F.lit(1)).alias("_far"), F.min("_low").alias("_least"))
    size = family.groupBy("lead").agg(F.count(F.lit(1)).alias("_all")).filter("_all > 1")
    facts = far.join(size, "lead")
    rows = join_spread(family, facts, "lead", "doc_id").filter("not near or _high >= _least")
    across, down = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("_far", "_all"))
    mine = F.xxhash64("doc_id")
    left = rows.select("lead", F.pmod(mine, down).cast("int").alias("_i"), F.explode(F.sequence(F.lit(0), across - 1)).alias("_j"),
                       F.lit(True).alias("left"), "doc_id", "n", "apart", "near", "rest")
    right = rows.filter("not near").select("lead", F.explode(F.sequence(F.lit(0), down - 1)).alias("_i"), F.pmod(mine, across).cast("int").alias("_j"),
                                           F.lit(False).alias("left"), "doc_id", "n", "apart", "near", "rest")

    def run(table: pa.Table) -> pa.Table:
        left = table["left"].to_numpy()
        ids, n, apart, near = (table[c].to_numpy() for c in ("doc_id", "n", "apart", "near"))
        rests = [np.frombuffer(x, np.uint64) for x in table["rest"].to_pylist()]
        xs, ys = np.flatnonzero(left), np.flatnonzero(~left)
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.get(x, x) != x:
                x = root[x]
            return x

        links: list[tuple[int, int]] = []
        if len(xs) and len(ys):
            items = np.concatenate([rests[x] for x in xs])
            owner = np.repeat(np.arange(len(xs)), [len(rests[x]) for x in xs])
            order = np.argsort(items, kind="stable")
            items, owner = items[order], owner[order]
            for y in ys:
                allowed = (n[xs] + n[y]) * q
                may = (np.abs(apart[xs] - apart[y]) * p <= allowed) & (ids[xs] != ids[y])
                if not may.any():
                    continue
                start, end = np.searchsorted(items, rests[y], "left"), np.searchsorted(items, rests[y], "right")
                count = end - start
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                both = np.bincount(owner[at], minlength=len(xs))
                for x in xs[may & ((apart[xs] + apart[y] - 2 * both) * p <= allowed)]:
                    # All near sets are linked through the leader, so they count as one.
                    a, b = top(-1 if near[x] else int(ids[x])), top(int(ids[y]))
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        links.append((int(ids[x]), int(ids[y])))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return left.union(right).groupBy("lead", "_i", "_j").applyInArrow(run, "a long, b long")


def linked_sets(docs: DataFrame, percent: int = 80, size: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``size``-word shingles overlap in at least
    ``percent`` of their union; every link counts.  ``component_id`` is the smallest
    id reachable by links.  NULL and empty texts are linked with nothing; rows without
    id stay single; an empty table gives an empty result.  Rows that repeat an id are one
    document to the search, with one of their texts should these differ.
    """
    parts = staged(indexed(docs, percent, size), "index-parts")
    marks = parts.filter("part = 0").select("doc_id", "n_shingles", "digest")
    named = marks.filter("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    members = staged(join_spread(named, classes, "digest", "doc_id").select("doc_id", "rep", "digest").distinct(), "set-classes")
    reps = members.filter("doc_id = rep").groupBy("doc_id").agg(F.min("digest").alias("digest"))

    entries = _entries(parts.filter("doc_id is not null and n_shingles > 0"), percent).join(reps.select("doc_id"), "doc_id", "left_semi")
    entries = staged(entries, "index-entries")
    lists = entries.groupBy("token").agg(F.count(F.lit(1)).alias("_n"), F.min("slack").alias("_least"),
                                         F.min(F.struct("central", "doc_id")).alias("_lead")).filter("_n > 1")
    pairs = join_spread(entries, lists, "token", "doc_id").filter("slack + _least <= 0 and doc_id != _lead.doc_id")
    pairs = staged(pairs.select(F.col("_lead.doc_id").alias("lead"), "doc_id").distinct(), "leaders")

    wanted = pairs.select("doc_id").union(pairs.select("lead")).distinct().join(reps, "doc_id")
    texts = docs.join(wanted.select("doc_id").hint("merge"), "doc_id", "left_semi")
    sets = staged(_sets(texts, size).join(wanted, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"]), "full-sets")
    family = staged(_differences(pairs, sets, percent), "differences")
    links = (family.filter("near").select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))
             .union(_far_links(family, percent)).union(members.select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))))
    groups = components(links)
    return marks.join(groups, marks["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by an overlap of 85 percent of their four-word shingles."""
    return linked_sets(documents(spark, data_dir), 85)

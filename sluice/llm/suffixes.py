"""Removing repeated byte strings with suffix arrays.

A string of ``LENGTH`` bytes that also starts in a document with a smaller id goes.
Suffix arrays find equal strings exactly: sorted suffixes bring them side by side.
They are built by the difference-cover method: sort the suffixes at two of every
three places by the names of three-letter groups, recursing until names are unique,
and merge the third kind in.

To spread this over a cluster, equal strings must meet in one task without sending
every suffix anywhere:

* A string's *anchor* is its least-hashed piece of ``PIECE`` bytes.  Equal strings
  have equal anchors, and neighbouring strings mostly share theirs.
* Anchors found in one document only cannot lie in a repeated string; they go first.
* Runs of strings with one anchor travel as one stretch of text to the anchor's
  part, and each part sorts the suffixes of its own text.
* Of equal anchors or stretches in one slice of the input, only the outermost
  documents travel; the others are settled on the spot.  A passage that a third of
  all documents share so costs its part a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import documents, staged
from sluice.llm.wordhash import _P, _power_tables, mix, text_slices

LENGTH = 50
PIECE = 24
#: Bytes of text per part; parts grow in number with the data, not in size.
PART_BYTES = 4 << 20

_LETTER = mix(np.arange(256, dtype=np.uint64) + np.uint64(0xA5A5))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` (non-negative integers) in the order of the suffixes that start there."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, np.int64)])
    # Sampled places: 1 and 2 modulo 3, with one more where the 1s would end at the border.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    bits = int(t.max()).bit_length()
    if 3 * bits <= 63:
        key = (t[sample] << 2 * bits) | (t[sample + 1] << bits) | t[sample + 2]
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    else:
        order = np.lexsort((t[sample + 2], t[sample + 1], t[sample]))
        s = sample[order]
        new = np.concatenate([[True], (t[s[1:]] != t[s[:-1]]) | (t[s[1:] + 1] != t[s[:-1] + 1]) | (t[s[1:] + 2] != t[s[:-1] + 2])])
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(new) - 1
    if not new.all():
        order = suffix_array(names)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]
    ordered = ordered[ordered < n]
    # The rest, by their first letter and the rank of what follows; then each finds its place among both sampled kinds.
    width = max(1, (len(sample) + 1).bit_length())
    rest = np.arange(0, n, 3)
    rest_key = (t[rest] << width) | ranks[rest + 1]
    by = np.argsort(rest_key, kind="stable")
    rest, rest_key = rest[by], rest_key[by]
    first, second = ordered % 3 == 1, ordered % 3 == 2
    a, b = ordered[first], ordered[second]
    below = np.searchsorted((t[a] << width) | ranks[a + 1], rest_key)
    if 2 * bits + width <= 63:
        low = (t[b] << bits + width) | (t[b + 1] << width) | ranks[b + 2]
        below += np.searchsorted(low, (t[rest] << bits + width) | (t[rest + 1] << width) | ranks[rest + 2])
    else:
        pairs = np.unique(np.concatenate([(t[b] << 32) | t[b + 1], (t[rest] << 32) | t[rest + 1]]), return_inverse=True)[1].astype(np.int64)
        below += np.searchsorted((pairs[:len(b)] << width) | ranks[b + 2], (pairs[len(b):] << width) | ranks[rest + 2])
    out = np.empty(n, np.int64)
    places = below + np.arange(len(rest))
    out[places] = rest
    free = np.ones(n, bool)
    free[places] = False
    out[free] = ordered
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, doc: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which ``starts`` begin a string of ``length`` bytes that also starts in a document with a smaller id."""
    order = suffix_array(text)
    index = np.full(len(text), -1, np.int64)
    index[starts] = np.arange(len(starts))
    order = index[order]
    order = order[order >= 0]
    at = starts[order]
    # Compare neighbours eight bytes at a time.
    t = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(text), np.uint64)
    for k in range(8):
        eight |= t[k:k + len(text)] << np.uint64(8 * k)
    same = np.ones(max(len(at) - 1, 0), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        here = eight[at + k]
        same &= here[1:] == here[:-1]
    begins = np.flatnonzero(np.concatenate([[True], ~same]))
    docs = doc[order]
    least = np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(docs))))
    out = np.zeros(len(starts), bool)
    out[order] = docs > least
    return out


def _totals(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running totals whose differences, times the inverse at their start, name any stretch of ``data``."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[:len(data)], out=total[1:])
    return total, inverse


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: ``(anchor, text, first string, strings)``, for texts of a slice."""
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return np.zeros(0, np.uint64), none, none, none
    total, inverse = _totals(data)
    least = mix((total[PIECE:] - total[:-PIECE]) * inverse[:len(data) - PIECE + 1])
    reach, width = length - PIECE + 1, 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
    text = np.searchsorted(offsets, np.arange(n), "right") - 1
    whole = np.arange(n) + length <= offsets[text + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    begins = np.flatnonzero(new & whole)
    edges = np.flatnonzero(np.append(new | ~whole, True))
    ends = edges[np.searchsorted(edges, begins, "right")]
    return least[begins], text[begins], begins, ends - begins


def _packed(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def _shared_anchors(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """``doc_id, anchors``: the anchors of each document that other documents have too (32 bits each, per part)."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1), 8 << 20):
                key, text, _, _ = _anchors(data, offsets, length)
                order = np.lexsort((text, key))
                key, text = key[order], text[order]
                begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
                ends = np.append(begins[1:], len(key)) - 1
                sure = np.repeat(text[begins] != text[ends], ends - begins + 1) if len(key) else np.zeros(0, bool)
                sent = ~sure
                sent[begins], sent[ends] = True, True
                part = (key % np.uint64(parts)).astype(np.int32)
                short = (key >> np.uint64(32)).astype(np.uint32)
                for known, chosen, target in ((False, sent, part[sent]), (True, sure, (ids[row + text[sure]] % parts).astype(np.int32))):
                    order = np.lexsort((text[chosen], target))
                    target, k, t = target[order], short[chosen][order], text[chosen][order]
                    cuts = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1], [True]])) if len(k) else np.zeros(1, int)
                    docs, sizes = [], []
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        own, n = np.unique(t[a:b], return_counts=True)
                        docs.append(ids[row + own].tobytes()), sizes.append(n.astype(np.uint32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(target[cuts[:-1]], pa.int32()), pa.array(_packed(k, cuts), pa.binary()), pa.array(docs, pa.binary()),
                         pa.array(sizes, pa.binary()), pa.array([known] * len(docs), pa.bool_())], ["part", "keys", "docs", "sizes", "known"])

    def shared(table: pa.Table) -> pa.Table:
        def columns(some: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            join = lambda name, kind: np.frombuffer(b"".join(some[name].to_pylist()), kind)
            return join("keys", np.uint32), np.repeat(join("docs", np.int64), join("sizes", np.uint32))

        known, (key, doc) = columns(table.filter(table["known"])), columns(table.filter(pa.compute.invert(table["known"])))
        if len(key):
            order = np.argsort(key, kind="stable")
            begins = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
            docs = doc[order]
            spread = np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins)
            keep = order[np.repeat(spread, np.diff(np.append(begins, len(docs))))]
            key, doc = key[keep], doc[keep]
        key, doc = np.concatenate([key, known[0]]), np.concatenate([doc, known[1]])
        order = np.argsort(doc, kind="stable")
        key, doc = key[order], doc[order]
        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]])) if len(doc) else np.zeros(1, int)
        return pa.table({"doc_id": doc[cuts[:-1]], "anchors": pa.array(_packed(key, cuts), pa.binary())})

    found = texts.select("doc_id", "text").mapInArrow(seeds, "part int, keys binary, docs binary, sizes binary, known boolean")
    return (found.groupBy("part").applyInArrow(shared, "doc_id long, anchors binary")
            .groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors")))


def _stretches(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """``part, docs, places, sizes, texts``: stretches of text around shared anchors, packed by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1), 8 << 20):
                key, text, begin, count = _anchors(data, offsets, length)
                total, inverse = _totals(data)
                short = (key >> np.uint64(32)).astype(np.uint32)
                keep = np.zeros(len(key), bool)
                edges = np.searchsorted(text, np.arange(len(offsets)))
                for k in range(len(offsets) - 1):
                    a, b = edges[k], edges[k + 1]
                    if a < b:
                        keep[a:b] = np.isin(short[a:b], np.frombuffer(b"".join(batch.column(2)[row + k].as_py()), np.uint32))
                key, text, begin, count = key[keep], text[keep], begin[keep], count[keep]
                # Equal stretches of one slice: the document with the smallest id stands for all.
                size = count + length - 1
                name = mix((total[begin + size] - total[begin]) * inverse[begin] + size.astype(np.uint64))
                doc = ids[row + text]
                order = np.lexsort((doc, name))
                begins = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]])) if len(name) else np.zeros(0, int)
                least = np.repeat(doc[order][begins], np.diff(np.append(begins, len(name))))
                known = np.zeros(len(name), bool)
                known[order] = doc[order] > least
                part = np.where(known, doc % parts, (key % np.uint64(parts)).astype(np.int64)).astype(np.int32)
                order = np.lexsort((known, part))
                part, known, doc, place, begin, count, size = (x[order] for x in (part, known, doc, begin - offsets[text], begin, count, size))
                cuts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (known[1:] != known[:-1]), [True]])) if len(part) else np.zeros(1, int)
                size = np.where(known, 0, size)
                ends = np.concatenate([[0], np.cumsum(size)])
                step = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]], pa.int32()), pa.array(_packed(doc, cuts), pa.binary()),
                     pa.array(_packed(place.astype(np.int64), cuts), pa.binary()), pa.array(_packed(count.astype(np.int64), cuts), pa.binary()),
                     pa.array(_packed(data[step], ends[cuts]), pa.binary())],
                    ["part", "docs", "places", "counts", "texts"])

    return texts.select("doc_id", "text", "anchors").mapInArrow(run, "part int, docs binary, places binary, counts binary, texts binary")


def _repeats(stretches: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans``: byte ranges (pairs of 64-bit numbers) of repeated strings, from each part's suffix arrays."""
    def run(table: pa.Table) -> pa.Table:
        def columns(some: pa.Table) -> tuple[np.ndarray, ...]:
            join = lambda name, kind: np.frombuffer(b"".join(some[name].to_pylist()), kind)
            docs, places, counts = join("docs", np.int64), join("places", np.int64), join("counts", np.int64)
            string = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.cumsum(counts + length - 1) - (counts + length - 1)
            text = join("texts", np.uint8)
            known = np.ones(len(docs), bool)
            if len(text):
                # Of equal stretches, only that of the smallest id is sorted with the others.
                size = counts + length - 1
                total, inverse = _totals(text)
                name = mix((total[starts + size] - total[starts]) * inverse[starts] + size.astype(np.uint64))
                order = np.lexsort((docs, name))
                begins = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
                known[order] = docs[order] > np.repeat(docs[order][begins], np.diff(np.append(begins, len(name))))
                text = text[np.repeat(~known, size)]
                size = np.where(known, 0, size)
                starts = np.cumsum(size) - size
            return np.repeat(docs, counts), np.repeat(places, counts) + string, np.repeat(starts, counts) + string, text, np.repeat(known, counts)

        open_rows = pa.compute.greater(pa.compute.binary_length(table["texts"]), 0)
        doc, place, starts, text, again = columns(table.filter(open_rows))
        if len(text):
            again[~again] = repeated_starts(text, starts[~again], doc[~again], length)
        doc, place = doc[again], place[again]
        known = columns(table.filter(pa.compute.invert(open_rows)))
        doc, place = np.concatenate([doc, known[0]]), np.concatenate([place, known[1]])
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + length)]) if len(doc) else np.zeros(0, bool)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(doc)) - 1
        doc, spans = doc[begins], np.stack([place[begins], place[ends] + length], 1) if len(begins) else np.zeros((0, 2), np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]])) if len(doc) else np.zeros(1, int)
        return pa.table({"doc_id": doc[cuts[:-1]], "spans": pa.array(_packed(spans, cuts), pa.binary())})

    return (stretches.groupBy("part").applyInArrow(run, "doc_id long, spans binary")
            .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))


def _without(texts: DataFrame) -> DataFrame:
    """``doc_id, digest, n_removed, n_spans, kept_sha256, kept`` from ``text`` and ``spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                removed, spans, shas, kept = [], [], [], []
                for text, found in zip(part.column(2), part.column(3)):
                    data = text.as_buffer().to_pybytes()
                    pairs = np.frombuffer(b"".join(found.as_py() or []), np.int64).reshape(-1, 2)
                    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                    rest, end, n = [], 0, 0
                    for a, b in pairs.tolist():
                        if a > end or not n:
                            rest.append(data[end:a])
                            n += 1
                        end = max(end, b)
                    rest.append(data[end:])
                    rest = b"".join(rest)
                    removed.append(len(data) - len(rest)), spans.append(n), shas.append(sha256(rest).hexdigest()), kept.append(rest)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(shas), pa.array(kept, pa.binary())],
                    ["doc_id", "digest", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.mapInArrow(run, "doc_id long, digest string, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeats(docs: DataFrame, length: int = LENGTH, part_bytes: int = PART_BYTES, kept: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Every byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller id is removed; ``kept`` holds the others.  Strings are judged on
    the input.  NULL texts count as empty.  Rows without ``doc_id`` are left whole and
    repeat nothing.  Rows that share a ``doc_id`` do not make each other repeats.
    Without ``kept`` that column is left out, and texts are not read again for it.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", data.alias("text"), F.sha2(data, 256).alias("digest"), F.octet_length(data).cast("long").alias("n_bytes"))
    marks = staged(rows.drop("text"), "digests")
    total = marks.agg(F.sum("n_bytes")).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    # A text that an earlier document has whole is removed whole, and only its first holder is searched.
    first = staged(marks.filter((F.col("n_bytes") >= length) & F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "first-holders")
    texts = rows.filter(F.octet_length("text") >= length).select("doc_id", "digest", "text").join(first, ["doc_id", "digest"], "left_semi")
    anchors = staged(_shared_anchors(texts, parts, length), "shared-anchors")
    spans = staged(_repeats(_stretches(texts.join(anchors, "doc_id"), parts, length), length), "repeats")
    cut = _without(texts.join(spans, "doc_id").select("doc_id", "digest", "text", "spans"))
    cut = cut.dropDuplicates(["doc_id", "digest"])
    whole = (rows if kept else marks).join(first.withColumnRenamed("doc_id", "_first"), "digest", "left").withColumn("_copy", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)))
    same = (whole["doc_id"] == cut["doc_id"]) & (whole["digest"] == cut["digest"])
    full = F.col("_copy")
    rest = [F.when(full, F.lit(b"")).otherwise(F.coalesce(cut["kept"], whole["text"])).alias("kept")] if kept else []
    return whole.join(cut, same, "left").select(
        whole["doc_id"], "n_bytes",
        F.when(full, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(full, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(full, F.lit(sha256(b"").hexdigest())).otherwise(F.coalesce("kept_sha256", whole["digest"])).alias("kept_sha256"), *rest)


def strip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return without_repeats(documents(spark, data_dir), kept=False)

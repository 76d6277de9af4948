"""Packing documents into fixed windows with a controlled mixture of sources.

Deficit round-robin: in every round each source earns credit in proportion to its
target, and sends pieces of documents from its queue as long as the credit covers
them; what is left (the deficit, less than one piece) is carried into the next
round.  A round earns one window's worth of tokens, so each window holds every
source close to its target.

The queues never have to be walked: a piece is sent in the first round whose
total credit reaches the piece's end in its queue, and that round is a
division.  Carried credit is thereby exact across windows and partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.numbering import running_total
from sluice.llm.staging import documents, staged
from sluice.llm.tokens import tokenized, tokenizer_file

WINDOW = 2048
#: Tokens that a source sends at a time.
PIECE = 128


def source_shares(rows: DataFrame, weights: dict[str | None, int] | None = None) -> DataFrame:
    """``_s`` (the source), its part ``_part`` of each round, and ``_whole``, the sum of all parts.

    Without ``weights`` a source's part is its number of tokens, so that all queues run empty
    together.  With them, sources not named weigh 1; one that runs out leaves its part to the others.
    """
    shares = rows.groupBy("source").agg(F.sum("n_tokens").alias("_part"))
    if weights is not None:
        given = rows.sparkSession.createDataFrame(list(weights.items()), "_named string, _weight long")
        shares = shares.join(given, F.col("source").eqNullSafe(F.col("_named")), "left").select("source", F.coalesce("_weight", F.lit(1)).alias("_part"))
    return shares.select(F.struct("source").alias("_s"), "_part", F.sum("_part").over(Window.partitionBy(F.lit(0))).alias("_whole"))


def pack(rows: DataFrame, window: int = WINDOW, piece: int = PIECE, weights: dict[str | None, int] | None = None) -> DataFrame:
    """Place ``rows`` (``row`` unique long, ``source``, ``n_tokens`` > 0) into windows: ``row, start, place`` per piece.

    Rows are sent in pieces of ``piece`` tokens, the last one shorter; smaller pieces keep windows
    closer to their targets, larger ones keep more text together.  ``start`` counts the row's tokens
    before the piece and ``place`` those before it in the packed stream, which is cut at multiples
    of ``window``.  The stream has no gaps, so only its last window needs padding.  NULL sources
    form one queue.  For ``weights`` (positive) see :func:`source_shares`.
    """
    queued = running_total(rows.select("row", "source", "n_tokens"), "n_tokens", ["row"], "_sent", ["source"])
    sent = (queued.withColumn("_s", F.struct("source")).join(source_shares(rows, weights), "_s")
            .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens").cast("long") - 1, F.lit(piece).cast("long"))))
            .withColumn("_n", F.least(F.lit(piece), F.col("n_tokens") - F.col("start")).cast("long")))
    # After round r a source's credit is r * window * part / whole; the first round that covers the end of the piece sends it.
    end = (F.col("_sent") + F.col("start") + F.col("_n")).cast("decimal(19,0)")
    turn = F.ceil(end * F.col("_whole").cast("decimal(19,0)") / (F.col("_part").cast("decimal(19,0)") * F.lit(window)))
    rounds = sent.select("row", "source", "start", "_n", turn.cast("long").alias("_round"))
    sums = rounds.groupBy("_round").agg(F.sum("_n").alias("_tokens")).withColumn("_range", F.floor(F.col("_round") / 1024))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.groupBy("_range").agg(F.sum("_tokens").alias("_all")).select(
        "_range", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_range").orderBy("_round").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("_in", F.coalesce(F.sum("_tokens").over(within), F.lit(0))).join(ranges, "_range")
              .select("_round", (F.col("_base") + F.col("_in")).alias("_first")))
    turn_order = Window.partitionBy("_round").orderBy(F.col("source").asc_nulls_last(), "row", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (rounds.withColumn("_before", F.coalesce(F.sum("_n").over(turn_order), F.lit(0)))
            .join(starts, "_round").select("row", "start", (F.col("_first") + F.col("_before")).cast("long").alias("place")))


def joined_runs(starts: np.ndarray, places: np.ndarray, n_tokens: int) -> list[tuple[int, int, int]]:
    """``(start, end, place)`` of a row's runs of pieces that follow each other in the stream too."""
    breaks = np.flatnonzero(np.diff(places) != np.diff(starts)) + 1
    firsts = np.concatenate(([0], breaks))
    ends = np.append(starts[breaks], n_tokens)
    return list(zip(starts[firsts].tolist(), ends.tolist(), places[firsts].tolist()))


def cut(placed: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Cut rows with ``ids`` and ``places`` (their pieces' ``start`` and ``place``, in order) at window borders.

    Returns ``keep`` and, per piece, ``start, length, piece (binary), ids_crc32,
    doc_tokens, sequence_id, offset``.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*keep).schema)
    names = ["start", "length", "piece", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(list(range(len(keep))))
            places, texts = batch.column(len(keep)), batch.column(len(keep) + 1)
            rows: list[int] = []
            out: list[tuple] = []
            for k in range(len(places)):
                ids = np.frombuffer(texts[k].as_buffer(), "<u2")
                starts, at_places = (part.to_numpy() for part in places[k].values.flatten())
                for at, end, place in joined_runs(starts, at_places, len(ids)):
                    shift = place - at
                    while at < end:
                        sequence, offset = divmod(shift + at, window)
                        piece = ids[at:min(end, at + window - offset)]
                        out.append((at, len(piece), piece.tobytes(), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), sequence, offset))
                        rows.append(k)
                        at += len(piece)
                if len(out) >= 4096 or k == len(places) - 1:
                    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                    arrays = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                    yield pa.RecordBatch.from_arrays([*kept.take(pa.array(rows)).columns, *arrays], [*keep, *names])
                    rows, out = [], []

    return placed.select(*keep, "places", "ids").mapInArrow(
        run, f"{schema}, start long, length long, piece binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed(docs: DataFrame, tokenizer: str, keep: list[str], window: int = WINDOW, piece: int = PIECE,
           weights: dict[str | None, int] | None = None) -> DataFrame:
    """Tokenize ``docs`` (``text``, ``source``, ``keep``), pack them and return their pieces, see :func:`pack` and :func:`cut`.

    An empty table gives an empty result; equal rows are packed once each.
    """
    columns = list(dict.fromkeys([*keep, "source"]))
    ids = staged(tokenized(docs, tokenizer, columns).withColumn("row", F.monotonically_increasing_id()), "packing-ids")
    places = pack(ids, window, piece, weights).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "place"))).alias("places"))
    return cut(ids.join(places, "row"), keep, window)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens."""
    pieces = packed(documents(spark, data_dir), tokenizer_file(folder=tokenizer_dir), ["doc_id"])
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

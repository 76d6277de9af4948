"""Language identification by prediction by partial matching.

Each language has a byte model: how often each byte followed each context of up to
three bytes.  A byte costs ``-log2`` of its probability in the longest context that
has seen it; for every context that has not, the cost of an escape to the next
shorter one is added.  The language that codes a text in the fewest bits wins.
A-Z are folded to a-z; a text is read as if spaces stood before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import documents
from sluice.llm.wordhash import text_slices

#: Longest context in bytes.
ORDER = 3
#: Labelled texts per language that the models learn from (about; chosen by a hash of the id).
TEXTS_PER_LANGUAGE = 4000

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte of a slice with the three before it, as one number."""
    folded = _FOLD[data]
    out = folded.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.full(len(folded), 32, np.uint32)
        before[back:] = folded[:-back]
        for k in range(back):
            before[(starts + k)[starts + k < ends]] = 32
        out |= before << np.uint32(8 * back)
    return out


class ByteModels:
    """Frozen code lengths of several languages, looked up by byte and context."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.languages = languages
        self.keys: list[np.ndarray] = []
        self.bits: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        for order in range(ORDER + 1):
            seen = gram & np.uint32((1 << 8 * (order + 1)) - 1)
            keys, at = np.unique(seen, return_inverse=True)
            n = np.zeros((len(keys), len(languages)))
            np.add.at(n, (at, language), count)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            if order == 0:
                contexts, parent = np.zeros(1, np.uint32), np.zeros(len(keys), np.int64)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, parent, n)
            np.add.at(kinds, parent, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                own = -np.log2(n / (total + kinds)[parent])
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            shorter = self.cost(keys & np.uint32((1 << 8 * order) - 1), order - 1)
            self.keys.append(keys)
            self.bits.append(np.where(n > 0, own, escape[parent] + shorter).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))

    def cost(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for the last byte of each ``gram`` after the ``order`` bytes before it, one column per language."""
        if order < 0:
            return np.full((len(gram), len(self.languages)), 8.0, np.float32)
        keys = self.keys[order]
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(keys[at] != gram)
        if len(new):
            rare = gram[new]
            contexts = self.contexts[order]
            context = rare >> np.uint32(8) if order else np.zeros(len(rare), np.uint32)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escape = np.where((contexts[at] == context)[:, None], self.escapes[order][at], 0)
            out[new] = escape + self.cost(rare & np.uint32((1 << 8 * order) - 1), order - 1)
        return out


def learn(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteModels | None:
    """Models from ``texts`` (``key``, ``text``, ``lang``); NULL without a labelled text.

    The counts that reach the driver are bounded by the bytes of ``per_language``
    texts per language.
    """
    texts = texts.filter("text is not null and lang is not null and text != ''")
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    number = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    place = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    chosen = texts.filter(place < share[F.col("lang")]).select(number[F.col("lang")].alias("k"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                both = np.repeat(label[row:row + len(offsets) - 1], np.diff(offsets)).astype(np.uint64) << np.uint64(32) | _grams(data, offsets)
                keys, n = np.unique(both, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["gram", "n"])

    counts = chosen.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    gram = counts["gram"].to_numpy().astype(np.uint64)
    return ByteModels(languages, (gram >> np.uint64(32)).astype(np.int64), (gram & np.uint64(0xFFFFFFFF)).astype(np.uint32), counts["n"].to_numpy())


def identified(docs: DataFrame, models: ByteModels | None, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` (the winner's share of all likelihoods) of every text.

    A NULL text, or one without a letter, gets ``und`` and score 0, as do all texts
    when there are no models.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if models is None:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    shared = docs.sparkSession.sparkContext.broadcast(vars(models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ByteModels.__new__(ByteModels)
        vars(model).update(shared.value)
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            known = batch.column(len(keep) + 1).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(len(keep)), 1 << 20):
                n = len(offsets) - 1
                bits = np.zeros((n, len(model.languages)))
                full = np.flatnonzero(np.diff(offsets) > 0)
                if len(full):
                    bits[full] = np.add.reduceat(model.cost(_grams(data, offsets)), offsets[:-1][full], axis=0, dtype=np.float64)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
                ok = known[row:row + n].astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(row, n) for k in range(len(keep))],
                     pa.array(names[np.where(ok, best, -1)], pa.string()), pa.array(np.where(ok, score, 0.0))], [*keep, "lang_pred", "score"])

    return docs.select(*keep, "text", letters.alias("_letters")).mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learnt from two thirds of the labelled ones."""
    docs = documents(spark, data_dir).withColumn("held_out", held_out(F.col("doc_id")))
    models = learn(docs.filter(~F.col("held_out")).select(F.col("doc_id").alias("key"), "text", "lang"))
    return identified(docs, models, ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score")

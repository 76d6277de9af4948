"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is a shuffled stream of words, cut into blocks of equal size.  The
schedule has one slot per block.  Slot ``i`` of ``m`` looks at the point
``i * g mod m``, with ``g / m`` next to the golden ratio, on a line divided among
the sources in proportion to their blocks.  Neighbouring slots so fall far apart,
every stretch of the schedule holds each source close to its weight, and over the
whole schedule each source gets exactly its blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.numbering import running_total
from sluice.llm.staging import documents, free_name, staged

#: Words of one block of the schedule.
BLOCK_WORDS = 1024
#: Slots made by one task row when the schedule is unfolded.
_RUN = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed, carriage return."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; the
    excess goes to the others by weight until none is above.  That end state is
    ``min(most * size, level * weight)`` for one common level, found by walking
    the sources in the order in which they reach their limit.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn + 1).cast("int"))
    rows = (sizes.withColumn("_w", w).withColumn("_cap", F.col("source_size") * F.lit(most)))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    rows = rows.withColumns({"_level": left / weight_left, "_at": F.row_number().over(by_limit)})
    fits = F.col("_level") * F.col("_w") <= F.col("_cap")
    open_level = F.min(F.when(fits, F.struct("_at", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_cap"), F.coalesce(open_level * F.col("_w"), F.col("_cap")))
    return rows.select("source", "source_size", target.alias("target"))


def _golden_step(m: int) -> int:
    """A step coprime to ``m`` next to ``m`` over the golden ratio."""
    g = max(1, round(m * (math.sqrt(5) - 1) / 2))
    while math.gcd(g, m) != 1:
        g += 1
    return g


def _edge(block: Column) -> Column:
    """Where a block begins in its source's stream; the first ``_long`` blocks hold one word more."""
    return block * F.col("_base") + F.least(block, F.col("_long"))


def mix(docs: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The training order: ``(slot, doc_id, source, copy, size, first_word, n_words)``, one row per piece.

    ``docs`` has ``doc_id, source, size``; ``targets`` comes from :func:`source_targets`.
    Slots run from 0 without gaps.  A source whose target exceeds its words starts
    over, so a document is taken ``target / source_size`` times, and never more
    often than that rounded up.  Rows without words, and sources with target 0,
    are not in the result.  Equal rows are told apart by ``copy``.
    """
    spark = docs.sparkSession
    plan = (targets.withColumn("_take", F.round("target").cast("long")).filter("_take > 0")
            .withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_take") / block_words)).cast("long"))
            .withColumn("_base", F.floor(F.col("_take") / F.col("_blocks")).cast("long"))
            .withColumn("_long", F.pmod("_take", "_blocks"))
            .withColumn("_source", F.struct("source")))
    line = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = staged(plan.withColumn("_from", F.coalesce(F.sum("_blocks").over(line), F.lit(0)).cast("long")), "mix-plan")
    m = plan.agg(F.sum("_blocks")).first()[0] or 1
    back = pow(_golden_step(m), -1, m) if m > 1 else 0

    runs = plan.select("_source", "_from", "_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1, F.lit(_RUN).cast("long"))).alias("_run"))
    points = (runs.repartition("_source", "_run")
              .select("_source", F.explode(F.sequence("_run", F.least(F.col("_run") + _RUN, F.col("_blocks")) - 1)).alias("_k"), "_from"))
    slot = ((F.col("_from") + F.col("_k")).cast("decimal(18,0)") * F.lit(back).cast("decimal(18,0)")) % F.lit(m).cast("decimal(18,0)")
    slots = points.select("_source", slot.cast("long").alias("slot")).withColumn("_one", F.lit(1))
    # Slots are spread evenly, so ranges of slot numbers serve as the buckets of the ranking.
    reach = max(1, m // 2048)
    near = Window.partitionBy("_source", "_part").orderBy("slot")
    slots = slots.withColumn("_part", F.floor(F.col("slot") / reach))
    parts = slots.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_source", "_part", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    ranked = (slots.withColumn("_row", F.row_number().over(near) - 1).join(parts.hint("merge"), ["_source", "_part"])
              .select("_source", "slot", (F.col("_row") + F.col("_before")).alias("_block")))

    kinds = (docs.filter("size > 0").groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_words", F.col("size") * F.col("_copies")))
    # In the order of a hash, so that neighbours by id don't stay together.
    kinds = running_total(kinds.withColumn("_hash", F.xxhash64("doc_id", "size")), "_words", ["_hash", "doc_id", "size"], "_start", ["source"])
    kinds = kinds.select("doc_id", "source", "size", F.struct("source").alias("_source"), "_start",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("copy"))
    placed = (kinds.join(plan.drop("source", "target", "_from"), "_source")
              .withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_take") - 1) / F.col("source_size")))))
              .withColumn("_a", F.col("_start") + F.col("copy") * F.col("size") + F.col("_pass") * F.col("source_size"))
              .withColumn("_b", F.least(F.col("_a") + F.col("size"), F.col("_take")))
              .filter("_a < _b"))

    def block_of(p: Column) -> Column:
        longs = F.col("_long") * (F.col("_base") + 1)
        return F.when(p < longs, F.floor(p / (F.col("_base") + 1))).otherwise(
            F.col("_long") + F.floor((p - longs) / F.greatest(F.col("_base"), F.lit(1)))).cast("long")

    pieces = (placed.withColumn("_block", F.explode(F.sequence(block_of(F.col("_a")), block_of(F.col("_b") - 1))))
              .withColumn("_lo", F.greatest(F.col("_a"), _edge(F.col("_block"))))
              .withColumn("_hi", F.least(F.col("_b"), _edge(F.col("_block") + 1))))
    # The schedule grows with the words, though Spark takes it for as small as the plan it is unfolded from (here and above).
    return (pieces.join(ranked.hint("merge"), ["_source", "_block"])
            .select("slot", "doc_id", "source", "copy", "size", (F.col("_lo") - F.col("_a")).alias("first_word"),
                    (F.col("_hi") - F.col("_lo")).alias("n_words")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = staged(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = staged(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    taken = mix(docs, targets).groupBy("doc_id", "source", "size", "copy").agg(F.sum("n_words").alias("taken"))
    return with_taken(docs, targets, taken)


def with_taken(docs: DataFrame, targets: DataFrame, taken: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its source's figures and the words taken from it (0 if none)."""
    keys = ["doc_id", "source", "size"]
    kinds = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).select(
        *keys, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("copy"))
    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    got = taken.select(*[F.col(c).alias(c) for c in (*keys, "copy")], "taken")
    rows = kinds.join(got, same(kinds, got, (*keys, "copy")), "left").select(*[kinds[c] for c in keys], got["taken"])
    return (rows.join(targets, rows["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    rows["source"]))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` in the proportions of the mix: a document is repeated or left out as its taken words say.

    A document of which the mix takes ``x`` times its words is there ``x`` times,
    rounded; all columns stay.
    """
    size = word_count(F.col("text"))
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    taken = mix(sizes, targets).groupBy("doc_id", "source", "size").agg(F.sum("n_words").alias("_taken"), F.countDistinct("copy").alias("_copies"))
    times = F.round(F.col("_taken") / (F.col("size") * F.col("_copies"))).cast("int")
    counts = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), times.alias("_times")).filter("_times > 0")
    same = docs["doc_id"].eqNullSafe(counts["_id"]) & docs["source"].eqNullSafe(counts["_source"]) & (word_count(docs["text"]) == counts["_size"])
    return (docs.join(counts, same).withColumn(free_name(docs, "_turn"), F.explode(F.sequence(F.lit(1), counts["_times"])))
            .select(*[docs[c] for c in docs.columns]))

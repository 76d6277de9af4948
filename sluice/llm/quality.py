"""Quality rules as a learned decision list, applied as one Spark conditional expression.

Text features are computed with built-in functions.  Sequential covering then
learns rules for low-quality text from labelled documents: a rule starts empty,
grows by the threshold test that gains most, is pruned from the end against rows
it was not grown on, and the rows it covers are set aside before the next rule.
Every count comes from an aggregate over all labelled rows; only tables of
``features x thresholds`` reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import documents, staged

SPACES = " \t\n\x0b\x0c\r"
#: Features that rules may test.  All are shares or means, so they do not depend on a text's length.
FEATURES = ("symbols_per_word", "dup_line_share", "repeat_word_share", "mean_word_length", "upper_share",
            "exclaim_share", "digit_share", "distinct_word_share", "mark_share")
#: Thresholds tried for each feature: so many quantiles of the good rows and as many of the bad rows.
THRESHOLDS = 24


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over the whole ``text`` and the features derived from them (NULL text: as empty).

    * ``n_words`` words (runs of anything but the six ASCII white-space characters), ``word_chars`` code points in them
    * ``n_symbols`` characters out of ``#*$%&|<>``
    * ``n_dup_lines`` lines with a word that equal an earlier line
    * ``n_repeat_words`` words inside three-word windows that occur twice or more in the text

    Repeated windows are found without comparing pairs: each window becomes a
    number with its hash in the high bits and its place in the low bits, the
    numbers are sorted, and equal hashes then stand side by side.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, SPACES[1:], " " * 5)
    step = docs.withColumns({
        "_text": text,
        "_w": F.array_remove(F.split(spaced, " "), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0),
    })
    step = step.withColumns({
        "_joined": F.array_join("_w", ""),
        "n_words": F.size("_w").cast("long"),
        "_bits": F.length(F.bin(F.size("_w").cast("long"))),
        "_h": F.transform("_w", lambda x: F.xxhash64(x)),
        "n_symbols": F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    windows = F.expr("""
        CASE WHEN n_words < 3 THEN array() ELSE sort_array(transform(slice(_h, 1, size(_h) - 2),
            (x, i) -> shiftleft(xxhash64(x, _h[i + 1], _h[i + 2]), _bits) | i)) END""")
    step = step.withColumn("_sorted", windows)
    places = F.expr("""
        sort_array(transform(filter(transform(_sorted, (x, i) -> named_struct(
              'p', x & (shiftleft(1L, _bits) - 1),
              'twin', coalesce(shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits), false)
                   OR coalesce(shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits), false))),
            s -> s.twin), s -> s.p))""")
    step = step.withColumn("_places", places)
    covered = F.expr("""
        coalesce(aggregate(_places, named_struct('n', 0L, 'end', 0L),
            (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.n), 0L)""")
    step = step.withColumns({"n_repeat_words": covered, "word_chars": F.length("_joined").cast("long")})
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    count = lambda pattern: F.length(F.regexp_replace("_joined", pattern, ""))
    return step.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "upper_share": count("[^A-Z]+") / chars,
        "exclaim_share": count("[^!?]+") / chars,
        "digit_share": count("[^0-9]+") / chars,
        "distinct_word_share": F.size(F.array_distinct("_h")) / words,
        "mark_share": count("[\\p{L}\\p{M}\\p{N}]+") / chars,
    }).drop("_text", "_w", "_lines", "_joined", "_bits", "_h", "_sorted", "_places")


@dataclass(frozen=True)
class Test:
    """``feature > limit`` or, with ``above`` false, ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        f = F.col(self.feature)
        return f > F.lit(self.limit) if self.above else f <= F.lit(self.limit)


Rule = tuple[Test, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [t.column() for t in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """``WHEN rule 1 THEN false WHEN rule 2 THEN false ... ELSE true``: true keeps the document."""
    if not rules:
        return F.lit(True)
    first, *rest = rules
    return reduce(lambda c, r: c.when(covers(r), False), rest, F.when(covers(first), False)).otherwise(True)


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Growth in log precision, weighted by the bad rows still covered."""
    if not bad:
        return -math.inf
    return bad * (math.log((bad + 0.5) / (bad + good + 1)) - math.log((bad_before + 0.5) / (bad_before + good_before + 1)))


def _bin(feature: Column, limits: list[float]) -> Column:
    """How many of the limits lie below the feature."""
    return F.size(F.filter(F.array(*[F.lit(float(x)) for x in limits]), lambda x: feature > x))


def learn_rules(labelled: DataFrame, features: tuple[str, ...] = FEATURES, thresholds: int = THRESHOLDS,
                max_rules: int = 12, max_tests: int = 3, precision: float = 0.97, least_share: float = 0.005) -> list[Rule]:
    """Ordered rules for low quality from rows with ``features``, ``bad`` (boolean) and ``grow`` (boolean).

    Rules grow on the rows with ``grow`` and are pruned and accepted on the rest.
    A rule is kept if at least ``precision`` of what it covers there is bad and it
    covers ``least_share`` of the bad rows.  Without bad or good rows there are no
    rules, and everything is kept.
    """
    at = [k / thresholds for k in range(thresholds + 1)]
    marks = labelled.agg(*[F.array_union(*[F.coalesce(F.percentile_approx(F.when(F.col("bad") == b, F.col(f)), at, 2000), F.array().cast("array<double>"))
                                           for b in (True, False)]).alias(f) for f in features],
                         F.count_if("bad").alias("_bad"), F.count_if(~F.col("bad")).alias("_good")).first()
    if not marks or not marks["_bad"] or not marks["_good"]:
        return []
    limits = {f: sorted(set(marks[f] or [])) for f in features}
    bins = {f: _bin(F.col(f), limits[f]) for f in features}
    rows = labelled.select("bad", "grow", *features, *[b.alias(f"_bin_{f}") for f, b in bins.items()])
    # Rows with equal bins are told apart by no rule, so their counts stand for them.
    rows = staged(rows.groupBy("grow", *[f"_bin_{f}" for f in features]).agg(
        F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g")), "quality-counts").coalesce(8)

    def holds(rule: Rule) -> Column:
        tests = [F.col(f"_bin_{t.feature}") > limits[t.feature].index(t.limit) if t.above
                 else F.col(f"_bin_{t.feature}") <= limits[t.feature].index(t.limit) for t in rule]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    rules: list[Rule] = []
    all_bad = marks["_bad"]
    for _ in range(max_rules):
        free = rows.filter(reduce(lambda a, r: a & ~holds(r), rules, F.lit(True)))
        rule: Rule = ()
        for _ in range(max_tests):
            table = (free.filter(F.col("grow") & holds(rule))
                     .select("b", "g", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"_bin_{f}").alias("k")) for f in features])).alias("s"))
                     .groupBy("s.f", "s.k").agg(F.sum("b").alias("b"), F.sum("g").alias("g")).collect())
            by: dict[str, dict[int, tuple[int, int]]] = {}
            for r in table:
                by.setdefault(r["f"], {})[r["k"]] = (r["b"], r["g"])
            if not by:
                break
            total = [sum(v[i] for v in next(iter(by.values())).values()) for i in (0, 1)]
            options = []
            for f in sorted(by):
                b = g = 0
                for k, limit in enumerate(limits[f]):
                    b, g = b + by[f].get(k, (0, 0))[0], g + by[f].get(k, (0, 0))[1]
                    options.append((_gain(b, g, *total), Test(f, False, limit)))
                    options.append((_gain(total[0] - b, total[1] - g, *total), Test(f, True, limit)))
            gain, test = max(options, key=lambda o: o[0], default=(0, None))
            if gain <= 1e-9:
                break
            rule += (test,)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = free.filter(~F.col("grow")).agg(*[F.coalesce(F.sum(F.when(holds(p), F.col(c))), F.lit(0)).alias(f"{c}{k}")
                                                 for k, p in enumerate(prefixes) for c in "bg"]).first()
        scored = [((seen[f"b{k}"] - 10 * seen[f"g{k}"]), -k, p) for k, p in enumerate(prefixes)]
        _, k, best = max(scored, key=lambda x: x[:2])
        b, g = seen[f"b{-k}"], seen[f"g{-k}"]
        if b < max(3, least_share * all_bad / 3) or b < precision * (b + g):
            break
        rules.append(best)
    return rules


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` statistics (no text) with ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad; NULLs are ignored).  Rules
    are learned from every labelled document that passes the base rules.
    """
    stats = staged(text_statistics(docs).drop("text").withColumn("base_failed", base_failed()), "quality-statistics")
    marked = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled = stats.filter(~F.col("base_failed")).join(marked, "doc_id").withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0)
    return stats.withColumn("kept", ~F.col("base_failed") & verdict(learn_rules(labelled)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict for every document."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    rows = judged(documents(spark, data_dir).select("doc_id", "text"), labels)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the base rules or the learned rules reject; all columns stay."""
    key = F.xxhash64("text")
    rejected = (judged(docs.select("doc_id", "text", key.alias("_text_key")), labels).filter(~F.col("kept"))
                .select(F.col("doc_id").alias("_id"), "_text_key").distinct())
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_id"]) & (F.xxhash64(docs["text"]) == rejected["_text_key"]), "left_anti")

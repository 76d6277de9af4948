"""Corpus operators against brute force on small tables with odd rows; all texts are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import language, mixing, neardup, neighbours, packing, quality, sharding, suffixes, tokens, training_order
from sluice.llm.hotkeys import join_spread
from sluice.llm.numbering import permuted

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _bucket int"


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(120), text(70)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ")), (4, base + " tail"), (5, None), (6, ""), (7, " \n\t "), (8, "one Two"),
            (9, text(30) + " " + passage + " " + text(30)), (10, passage + "\n" + text(80)), (11, text(3000)), (12, "é\x1f ü'll <|x 42\n" * 30),
            (13, "a " * 500), (None, base), (13, "a " * 500), (14, text(90)), (15, "line one\nline one\n\nline one")]
    return [(i, t, ["en", "de", None][k % 3], ["s1", "s2", None][k % 3 if k % 5 else 0], k) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1009):
        assert sorted(r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 5)).collect()) == list(range(n))


def test_join_with_a_frequent_key(spark):
    many = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("k"), F.col("id").alias("v"))
    one = spark.range(2500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    got = sorted(tuple(r) for r in join_spread(many, one, "k", "v").select("k", "v", "w").collect())
    assert got == sorted((k, v, 2 * k) for v in range(3000) for k in [v if v % 3 else 7] if k < 2500)
    assert not join_spread(many.limit(0), one, "k", "v").count()


def test_shards_are_even_gapless_and_repeatable(docs, empty):
    rows = docs.select("doc_id", *sharding.text_keys(F.col("text")))
    got = sharding.shuffled_shards(rows, 4, 1).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, sharding.shuffled_shards(rows.repartition(1), 4, 1).collect()), key=str)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == len(_rows()) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sharding.shuffled_shards(empty.select("doc_id"), 4).count() == 0


def test_mix_meets_its_targets(docs, empty):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    assert collections.Counter(r["size"] for r in sizes.collect()) == collections.Counter(len(WORD.findall(t or "")) for _, t, *_ in _rows())
    targets = mixing.source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = mixing.mix(sizes, targets).collect()
    taken = collections.Counter()
    for r in plan:
        taken[r["source"]] += r["n_words"]
    want = {r["source"]: (r["source_size"], r["target"]) for r in targets.collect()}
    assert sum(t for _, t in want.values()) == pytest.approx(1.5 * sum(s for s, _ in want.values()))
    assert all(t <= 2 * s + 1e-9 and abs(taken[k] - t) <= 1 for k, (s, t) in want.items())
    assert sorted({r["slot"] for r in plan}) == list(range(len({r["slot"] for r in plan})))
    assert mixing.mixed(empty).count() == 0


def test_text_statistics(docs):
    def expected(text):
        text = text or ""
        w = WORD.findall(text)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)

    got = quality.text_statistics(docs.select("text")).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(expected(t) for _, t, *_ in _rows())


def test_rules_find_a_planted_threshold(spark, docs):
    rows = spark.range(2000).select(*[(F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)) / 100).alias(f) for f in quality.FEATURES],
                                    (F.col("id") % 3 != 0).alias("grow"))
    rows = rows.withColumn("bad", (F.col("upper_share") > 0.8) & (F.col("digit_share") <= 0.5))
    rules = quality.learn_rules(rows, thresholds=20)
    assert rules and rows.filter(quality.verdict(rules) != ~F.col("bad")).count() < 60
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.without_low_quality(docs, labels).columns == docs.columns


def test_near_duplicates_equal_brute_force(docs, empty):
    fold = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})

    def items(text):
        w = WORD.findall((text or "").translate(fold))
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = {i: items(t) for i, t, *_ in _rows() if i is not None}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    got = neardup.near_duplicates(docs, 85).collect()
    assert len(got) == len(_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert neardup.near_duplicates(empty).count() == 0


def test_repeated_strings_equal_brute_force(docs, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in _rows()]
    first = {}
    for i, b in texts:
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    expected = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49 if i is not None else 0):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        rest = np.frombuffer(b, np.uint8)[~gone].tobytes()
        expected.append((i, len(b), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(rest).hexdigest(), rest))
    found = [(*r[:5], bytes(r.kept)) for r in suffixes.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, suffixes.without_repeats(docs, kept=False).collect()), key=str) == sorted((e[:5] for e in expected), key=str)
    assert suffixes.without_repeats(empty).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 50, 700):
        for letters in (1, 2, 250):
            text = rng.integers(0, letters, n).astype(np.uint8)
            assert suffixes.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text.tobytes()[i:])


def _prose(seed, n):
    """Invented words that no other seed has."""
    rng = random.Random(seed)
    return [f"{seed}{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_neighbours_of_few_vectors_are_complete(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, rng.normal(size=8).tolist()) for k in range(40)] + [(k, [1.0] * 8) for k in range(40, 70)]
    odd = [(80, None), (81, [0.0] * 8), (82, [float("nan")] * 8), (83, [None] * 8), (84, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, probes=16).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in (0, 20, 40, 60):
        x = dict(vectors)[q]
        best = sorted((-float(np.dot(x, v)), k) for k, v in vectors if k != q)[:20]
        assert len(got[q]) == 20
        hits += len({k for _, k in best} & set(got[q]))
    assert set(got) == {0, 20, 40, 60} and hits >= 0.9 * 80
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "tion", "and"], "bb": ["ung", "sch", "eit", "über"]}
    rows = [(k, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(30)), x) for k in range(120) for x in [("aa", "bb")[k % 2]]]
    df = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 3!", "aa")], "key long, text string, lang string")
    models = language.learn(df.filter("key % 3 != 1"))
    got = {r.key: (r.lang_pred, r.score) for r in language.identified(df, models, ["key"]).collect()}
    assert all(got[k][0] == x and 0 <= got[k][1] <= 1 for k, _, x in rows)
    assert got[500][0] == got[501][0] == "und"
    assert language.learn(df.limit(0)) is None


@pytest.fixture(scope="module")
def coded():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    return path, lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]


def test_packing_keeps_every_token_once(docs, empty, coded):
    path, encode = coded
    pieces = packing.packed(docs, path, ["_bucket"], 64).collect()
    by_doc = collections.defaultdict(list)
    for r in pieces:
        by_doc[r["_bucket"]].append((r["start"], np.frombuffer(r["piece"], "<u2").tolist()))
        assert r["ids_crc32"] == zlib.crc32(np.frombuffer(r["piece"], "<u2").astype("<u4").tobytes())
    assert {k: sum((x for _, x in sorted(v)), []) for k, v in by_doc.items()} == {k: encode(t) for _, t, _, _, k in _rows()}
    places = sorted(r["sequence_id"] * 64 + r["offset"] for r in pieces)
    ends = sorted(r["sequence_id"] * 64 + r["offset"] + r["length"] for r in pieces)
    assert places[0] == 0 and places[1:] == ends[:-1]
    assert packing.packed(empty, path, ["doc_id"]).count() == 0


def test_shards_round_trip(docs, coded, tmp_path):
    path, encode = coded
    out = str(tmp_path / "shards")
    index = training_order.materialise(docs, path, out, length=64, per_shard=16).collect()
    files = {int(d.split("=")[1]): [f for f in os.listdir(f"{out}/{d}") if f.startswith("part")] for d in os.listdir(out) if "=" in d}
    assert all(len(f) == 1 for f in files.values())
    data = {k: open(f"{out}/shard={k}/{f[0]}", "rb").read() for k, f in files.items()}
    texts = {i: encode(t) for i, t, *_ in _rows() if i is not None}
    for r in index:
        got = np.frombuffer(data[r["shard"]][r["byte"]:r["byte"] + 2 * r["n_tokens"]], "<u2").tolist()
        assert r["doc_id"] is None or got == texts[r["doc_id"]][r["start"]:r["start"] + r["n_tokens"]]
    assert sum(r["n_tokens"] for r in index) == sum(len(encode(t)) for _, t, *_ in _rows())

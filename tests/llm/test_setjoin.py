"""The set similarity join against all pairs; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from sluice.llm import setjoin

SCHEMA = "doc_id long, text string, near string, token long, lead int"


def shingle_set(text, size=4):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[k:k + size]) for k in range(max(1, len(ws) - size + 1))} if ws else set()


def all_pairs(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    low = {i: i for i in sets}

    def top(x):
        while low[x] != x:
            x = low[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                low[y] = x
    return sorted(((i, len(shingle_set(t)), None if i is None else top(i)) for i, t in rows), key=repr)


def _corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, passage = [], text(80)
    for n in (300, 120, 40, 12):  # near copies around a base, with ever more changed words, so that many lie at the limit
        base = text(n)
        for k in range(40):
            words = list(base)
            for _ in range(rng.randint(0, max(1, n // 20))):
                words[rng.randrange(n)] = rng.choice(vocabulary)
            rows.append(words[:rng.choice((n, n, n - 2))])
    chain = text(200)  # each step changes a little more, so the ends have nothing like 85 percent in common
    for k in range(12):
        chain = chain[5:] + text(5)
        rows.append(list(chain))
    rows += [text(rng.randint(1, 15)) + passage + text(rng.randint(1, 15)) for _ in range(60)]
    rows += [text(rng.randint(1, 9)) for _ in range(60)] + [text(150) for _ in range(30)] + [["same"]] * 5 + [["Same"] * 50]
    rng.shuffle(rows)
    out = [(k * 2, " ".join(r)) for k, r in enumerate(rows)]
    return out + [(9001, None), (9002, ""), (9003, " \n"), (None, out[0][1]), (out[3][0], out[3][1]), (9005, out[3][1].upper())]


@pytest.mark.parametrize("seed,block", [(1, 1024), (2, 8)])
def test_join_equals_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(setjoin, "BLOCK", block)
    monkeypatch.setattr(setjoin, "PIECE", setjoin.PIECE if block > 8 else 500)
    rows = _corpus(seed)
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in setjoin.linked_sets(docs, 85).collect()), key=repr)
    assert got == all_pairs(rows, 85)


def test_no_documents(spark):
    assert not setjoin.linked_sets(spark.createDataFrame([], SCHEMA)).count()

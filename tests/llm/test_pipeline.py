"""The whole corpus pipeline on small documents, with columns that clash with names used inside; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from sluice.llm import tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, _cut string, _turn int, _times int, _text_key long, _source string"


def test_stages_keep_what_they_should(spark, workdir):
    rng = random.Random(4)
    words = [w for w in "the a river stone walks over quiet hills and finds seven old towers near green water while birds sing about morning light".split()]
    extra = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) if rng.random() < 0.4 else rng.choice(extra) for _ in range(n))
    passage = text(70)
    rows = [(k, text(rng.randint(90, 160)), "en", f"s{k % 3}") for k in range(60)]
    rows[50] = (50, rows[10][1] + " tail", "en", "s0")  # a near copy
    rows[20], rows[40] = (20, f"{text(80)} {passage} {text(60)}", "en", "s1"), (40, f"{text(80)} {passage} {text(60)}", "en", "s1")
    rows += [(100 + k, "buy $$$ now ### " * 40, None, "s1") for k in range(20)] + [(200, None, None, None), (201, "", "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 2, 3, 4, "y") for r in rows], SCHEMA)
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")

    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], workdir))
        assert kept[-1].columns == docs.columns
    ids = [sorted({r["doc_id"] for r in k.select("doc_id").collect()}) for k in kept]
    assert not [i for i in ids[1] if i >= 100] and len(ids[1]) >= 55
    assert set(ids[1]) - set(ids[2]) == {50}
    cut = {r["doc_id"]: r["text"] for r in kept[3].collect()}
    assert passage in cut[20] and passage not in cut[40] and len(cut) == len(ids[2])

    pieces = corpus_pipeline.run(spark, workdir).collect()
    coder = tokens.WordTokenizer(tokens.tokenizer_file())
    found = {r["doc_id"]: b"" for r in pieces}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["sequence_id"], r["offset"])):
        assert len(r["piece"]) == 2 * r["length"] and r["offset"] + r["length"] <= 2048
        found[r["doc_id"]] += r["piece"]
    assert found and all(data.count(coder.ids(cut[k].encode())[:20]) for k, data in found.items())

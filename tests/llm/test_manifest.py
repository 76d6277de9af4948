"""The Merkle manifest against a plain recursive tree; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, root string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = (row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4])
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root and every leaf's steps: (sibling or None, whether it stands left)."""
    steps, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(groups):
            other = k ^ 1
            for m in members:
                steps[m].append((nodes[other] if other < len(nodes) else None, other < k))
        nodes = [H(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        groups = [sum(groups[k:k + 2], []) for k in range(0, len(groups), 2)]
    return nodes[0], steps


def expected(rows):
    out, langs = [], sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted([r for r in rows if r[2] == x], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    subs = {x: tree([leaf(r) for r in trees[x]]) for x in langs}
    root, upper = tree([subs[x][0] for x in langs])
    for x, above in zip(langs, upper):
        for r, steps in zip(trees[x], subs[x][1]):
            node = leaf(r, int(r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0))
            for other, left in steps + above:
                node = H(node) if other is None else H(other, node) if left else H(node, other)
            out.append((r[0], leaf(r), subs[x][0], root, H(*[s for s, _ in steps + above if s]), node, node == root))
    return sorted(out, key=repr)


def _write(spark, rows, workdir):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{workdir}/documents.parquet")
    return workdir


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1300])
def test_manifest_equals_a_plain_tree(spark, workdir, n):
    langs = ["en", "en", "en", None, "zé", "Z", "de"]
    rows = [(k * 3, None if k % 11 == 0 else f"s{k % 4}", langs[k % 7] if k % 2 else "en", None if k % 13 == 0 else k, [None, "", "é x\n", "a" * k][k % 4], k, "r")
            for k in range(n)]
    if n > 3:
        rows += [rows[5]] * 3 + [(None, "s", "en", 1, "x", 0, "")] * 2 + [(7, None, "only", None, None, 0, None)]
    got = manifest.verify_documents(spark, _write(spark, rows, workdir))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == (expected(rows) if rows else [])


def test_trees_of_several_tiers_and_what_a_version_owns(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)
    digests = [H(str(k)) for k in range(70)]
    rows = [(k, "a", d, H("new") if k == 9 else None) for k, d in enumerate(digests)]
    got = {r["key"]: r for r in manifest.versions(spark.createDataFrame(rows, "key long, tree string, leaf string, changed string")).collect()}
    changed = tree([H("new") if k == 9 else d for k, d in enumerate(digests)])[0]
    assert got[0]["root"] == got[0]["folded_root"] == tree(digests)[0] and got[9]["folded_root"] == changed
    copied = [got[9]["copied"][k:k + 64] for k in range(0, len(got[9]["copied"]), 64)]
    assert len(copied) == 7 and copied[-1] == changed and not set(copied) & {got[8]["copied"][k:k + 64] for k in range(0, 448, 64)}

"""Merkle manifest of a dataset: one hash tree per group of rows, and one over the groups' roots.

The tree is persistent.  Changing a leaf never rewrites it: the change makes a new
version that owns copies of the leaf's ancestors alone and shares every other node
with the tree as it was.  A version is therefore one path of hashes, however large
the dataset is.

Leaves are numbered within their group and cut into aligned blocks of ``BLOCK``.  A
block is a subtree that one task holds.  The roots of a tier's blocks are the leaves of
the next tier, so a few tiers cover any number of rows.  A version copies the
ancestors inside its leaf's block and goes on along the block's path through the tiers
above, which all versions of the block share until the copies differ.

A node is the lower-case hexadecimal SHA-256 of its children's digests, written one
after the other.  The last node of a level may have one child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.staging import documents, staged

#: Levels and leaves of a block.
LEVELS = 9
BLOCK = 1 << LEVELS


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``bytes:text``, NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _hash(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: Sequence[str], size: int) -> list[list[str]]:
    """All levels of a block, leaves first.  ``size`` is the number of leaves in the whole tier."""
    levels = [list(leaves)]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash(below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """Siblings from a leaf up to its block's root: ``<`` (left) or ``>`` (right) and a digest, or empty for an only child."""
    steps = []
    for level in levels[:-1]:
        other = at ^ 1
        steps.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at >>= 1
    return steps


def _copied(node: str, path: Sequence[str]) -> list[str]:
    """The ancestors of a changed ``node``: what its version owns.  All siblings are shared."""
    copies = []
    for step in path:
        node = _hash([step[1:], node] if step.startswith("<") else [node, step[1:]])
        copies.append(node)
    return copies


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0, in ``order``) and ``size`` within their ``tree``.

    Rows are sorted into ranges, so no task holds a whole tree; the row counts of the
    ranges tell where each begins.
    """
    key = ["tree", *order]
    ranges = staged(rows.repartitionByRange(*key).withColumn("_range", F.spark_partition_id()), "manifest-ranges")
    counts = ranges.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"),
                           F.sum("_n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return ranges.withColumn("_in", inside).join(counts, ["tree", "_range"]).withColumn(
        "position", F.col("_from") + F.col("_in")).drop("_range", "_from", "_in")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``tree, position, size, node, ...``): its entries in order and its ``root``."""
    def root(leaves: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([_levels(x, n)[-1][0] for x, n in zip(leaves, size)])

    entries = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position", "size")])
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(entries)).alias("entries"))
    return staged(blocks.withColumn("root", F.pandas_udf(root, "string")("entries.node", "size")), "manifest-blocks")


def _paths(leaves: str, size: str) -> Column:
    """The path of every leaf of a block up to the block's root."""
    def run(leaves: pd.Series, size: pd.Series) -> pd.Series:
        levels = [_levels(x, n) for x, n in zip(leaves, size)]
        return pd.Series([[_path(l, k) for k in range(len(l[0]))] for l in levels])

    return F.pandas_udf(run, "array<array<string>>")(leaves, size)


def _with_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of ``nodes`` with the path ``above`` from their root to their tree's root, and ``tree, top`` of every tree."""
    tiers = [_blocks(nodes)]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        tiers.append(_blocks(tiers[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                              F.col("root").alias("node"))))
    roots = tiers[-1].select("tree", F.col("root").alias("top"))
    blocks = tiers[-1].withColumn("above", F.array().cast("array<string>"))
    for tier in reversed(tiers[:-1]):
        steps = blocks.withColumn("_paths", _paths("entries.node", "size")).select(
            "tree", "above", F.explode(F.arrays_zip(F.col("entries.position").alias("p"), F.col("_paths").alias("s"))).alias("_e"))
        steps = steps.select("tree", F.col("_e.p").alias("block"), F.concat("_e.s", "above").alias("above"))
        blocks = tier.join(steps, ["tree", "block"])
    return blocks, roots


def versions(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and the version that each changed leaf makes.

    ``leaves`` has ``key`` (long), ``tree`` (the group; NULL is one too), ``leaf`` (digest)
    and ``changed`` (digest of the changed row, NULL if there is none).  In a tree leaves stand in
    the order of ``key``, NULL first, then of their digests; trees stand in their own order, NULL first.

    Returns ``key, leaf, subroot, root``, ``proof`` (the digests of the siblings from
    the leaf up to the root, one after the other), ``copied`` (the nodes of the leaf's version from its
    parent up to its root; without a change they are the tree's own) and
    ``folded_root``, the version's root.  An empty table gives an empty result; repeated
    rows are leaves of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels = _levels(block["leaf"], block["size"])
                shared = {}  # Versions whose copies agree at the block's root share everything above it.
                proofs, copies, tops = [], [], []
                for at, (leaf, changed) in enumerate(zip(block["leaf"], block["changed"])):
                    path = _path(levels, at)
                    copied = _copied(changed or leaf, path)
                    top = copied[-1] if copied else changed or leaf
                    if top not in shared:
                        shared[top] = _copied(top, block["above"])
                    copied = copied + shared[top]
                    proofs.append("".join(step[1:] for step in (*path, *block["above"])))
                    copies.append("".join(copied))
                    tops.append(copied[-1] if copied else top)
                n = len(tops)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["key"], pa.int64()), *[pa.array(c, pa.string()) for c in (
                        block["leaf"], [block["subroot"]] * n, [block["root"]] * n, proofs, copies, tops)]], names)

    names = ["key", "leaf", "subroot", "root", "proof", "copied", "folded_root"]
    rows = leaves.select(F.struct("tree").alias("tree"), "key", F.col("leaf").alias("node"), "changed")
    # Rows equal throughout are interchangeable; the running number only lets a range end between them.
    rows = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "manifest-leaves")
    blocks, subroots = _with_paths(_numbered(rows, ["key", "node", "_row"]).drop("_row"))
    tops = subroots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    upper, roots = _with_paths(_numbered(tops, ["of"]))

    upper = upper.withColumn("_paths", _paths("entries.node", "size")).select(
        "above", F.explode(F.arrays_zip(F.col("entries.of").alias("tree"), F.col("entries.node").alias("subroot"), F.col("_paths").alias("s"))).alias("_e"))
    upper = upper.select("_e.tree", "_e.subroot", F.concat("_e.s", "above").alias("_on"))
    root = roots.select("top").first()
    whole = blocks.join(upper, "tree").select(
        "size", F.col("entries.key").alias("key"), F.col("entries.node").alias("leaf"), F.col("entries.changed").alias("changed"),
        F.concat("above", "_on").alias("above"), "subroot", F.lit(root["top"] if root else None).cast("string").alias("root"))
    return whole.mapInArrow(run, "key long, leaf string, subroot string, root string, proof string, copied string, folded_root string")


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and the versions that arise where ``n_chars`` was raised by one.

    Every seventh document (by CRC-32 of its id) is changed; ``verified`` tells whether the
    version's root still equals the manifest's.
    """
    docs = documents(spark, data_dir)
    row = lambda chars: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), chars, F.col("text"))
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    found = versions(docs.select(
        F.col("doc_id").alias("key"), F.col("lang").alias("tree"), row(F.col("n_chars")).alias("leaf"),
        F.when(altered, row(F.col("n_chars").cast("decimal(20,0)") + 1)).alias("changed")))
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

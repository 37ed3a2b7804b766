"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Each group (a source, say) has a tree over its leaves in
order: while several nodes remain, every 16 consecutive ones (the last run may
be shorter) become one node, the SHA-256 of their digests.  The roots of the
groups, in group order, form the top tree in the same way.

Trees are built as append logs.  A builder takes an aligned block of 256
leaves and writes their nodes in the order in which they are completed, which
is postorder.  The place of any node in such a log follows from the sizes of
the subtrees before it, so a proof reads its siblings at computed places and
no parent or child links are stored.  The roots of a group's blocks are the
leaves of the next builders, until one block holds all.  Every builder works on
one small block, so a source with a third of all rows is spread like any other.

Digests are lower-case hexadecimal text, 64 characters each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.llm.rows import saved
from ipcover.operators.ordering import with_global_position

FANOUT = 16

# Levels that one builder adds, and so the leaves of its block.
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS

DIGEST = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as ``bytes:text``, a null as ``-``."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


def join_digests(digests: Sequence[str]) -> str:
    """Digest of a node from those of its children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of the node ``index`` of ``level`` above ``leaves`` leaves.

    A node is written right after its last leaf and the nodes below it that
    end with the same leaf.
    """
    last = min((index + 1) * FANOUT**level, leaves) - 1
    place, width = last + level, last
    while width:
        width //= FANOUT
        place += width
    return place


def levels_above(leaves: int) -> int:
    """Levels until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def append_log(digests: Sequence[str], levels: int) -> str:
    """All nodes of a block, ``levels`` above its leaves, in order of completion."""
    log: list[str] = []
    pending: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        pending[level].append(digest)
        if level < levels and len(pending[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children, pending[level] = pending[level], []
        complete(level + 1, join_digests(children))

    for digest in digests:
        complete(0, digest)
    for level in range(levels):
        if pending[level]:
            close(level)
    return "".join(log)


def siblings(log: str, leaves: int, levels: int, leaf: int) -> list[str]:
    """Digests left and right of the path from ``leaf`` to the block's root.

    Two texts per level, lowest level first; either may be empty.
    """
    path = []
    for level in range(levels):
        first = leaf // FANOUT * FANOUT
        width = -(-leaves // FANOUT**level)
        for run in (range(first, leaf), range(leaf + 1, min(first + FANOUT, width))):
            places = [DIGEST * position(level, i, leaves) for i in run]
            path.append("".join(log[p : p + DIGEST] for p in places))
        leaf //= FANOUT
    return path


def fold(digest: str, path: Sequence[str]) -> str:
    """The root that a leaf's digest and its siblings lead to."""
    for left, right in zip(path[::2], path[1::2]):
        digest = join_digests([left, digest, right])
    return digest


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``size``, the rows of each ``tree``, and ``leaf``, their number in ``order`` from 0."""
    placed = with_global_position(rows, [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)], "_place")
    trees = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size"), F.min("_place").alias("_first"))
    return placed.join(trees, "tree").withColumn("leaf", F.col("_place") - F.col("_first")).drop("_place", "_first")


def _block(leaf: str = "leaf") -> Column:
    return F.floor(F.col(leaf) / BLOCK).cast("long").alias("block")


def _logs(leaves: DataFrame) -> DataFrame:
    """One log per block of ``tree, size, leaf, digest`` rows."""

    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("leaf")
        first = block.iloc[0]
        levels = BLOCK_LEVELS if first["size"] > BLOCK else levels_above(len(block))
        log = append_log(block["digest"].tolist(), levels)
        return pd.DataFrame(
            {
                "tree": [first["tree"]],
                "size": [first["size"]],
                "block": [first["leaf"] // BLOCK],
                "leaves": [len(block)],
                "levels": [levels],
                "log": [log],
                "top": [log[-DIGEST:]],
            }
        )

    schema = "tree string, size long, block long, leaves long, levels int, log string, top string"
    groups = leaves.select("tree", "size", "leaf", "digest", _block()).groupBy("tree", "block")
    return saved(groups.applyInPandas(build, schema), "manifest-log")


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, lowest blocks first.

    ``leaves`` has ``tree, size, leaf, digest``.  Each further table covers the
    block roots of the trees that need more than one block.
    """
    tiers = []
    while True:
        tiers.append(_logs(leaves))
        above = tiers[-1].where(F.col("size") > BLOCK)
        if above.isEmpty():
            return tiers
        leaves = above.select(
            "tree",
            F.ceil(F.col("size") / BLOCK).cast("long").alias("size"),
            F.col("block").alias("leaf"),
            F.col("top").alias("digest"),
        )


def _with_path(logs: DataFrame, roots: DataFrame, above: DataFrame | None) -> DataFrame:
    """Adds ``path``, the siblings above each block: in higher blocks or, from a tree's last block, in the top tree."""
    whole = logs.where(F.col("size") <= BLOCK).join(roots, "tree")
    if above is None:
        return whole
    part = logs.where(F.col("size") > BLOCK)
    return whole.unionByName(part.join(above, ["tree", "block"]))


def _paths(logs: DataFrame) -> DataFrame:
    """``tree, block, path, subroot, root``: the siblings above every leaf of higher blocks, which is a block below."""

    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                paths = [siblings(row.log, row.leaves, row.levels, i) + list(row.path) for i in range(row.leaves)]
                yield pd.DataFrame(
                    {
                        "tree": row.tree,
                        "block": np.arange(row.leaves) + row.block * BLOCK,
                        "path": paths,
                        "subroot": row.subroot,
                        "root": row.root,
                    }
                )

    return saved(
        logs.mapInPandas(run, "tree string, block long, path array<string>, subroot string, root string"),
        "manifest-paths",
    )


def prove_rows(rows: DataFrame, group: str, key: str, digest: str, claim: str) -> DataFrame:
    """Roots of the manifest of ``rows`` and a check of every row against them.

    Leaves are the ``digest`` of each row, in rising ``key`` within its
    ``group`` (null groups and null keys first, equal keys by digest); groups
    are ordered by their UTF-8 bytes.  ``claim`` is the digest of the copy of
    the row that is to be checked.  Returns ``key``, ``leaf`` (the digest),
    ``subroot`` (of the group), ``root``, ``proof_sha256`` (digest of the
    siblings on the way to the root, lowest level first), ``folded_root`` (what
    the claim and the siblings lead to) and ``verified`` (whether that is the
    root).  Repeated rows are leaves of their own; an empty table has no rows.
    """
    # A null group sorts before an empty text and every other one.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.lit(""))
    rows = saved(
        rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.col(claim).alias("claim")),
        "manifest-leaves",
    )
    leaves = saved(_numbered(rows, ["key", "digest"]), "manifest-order")
    tiers = build_logs(leaves)

    subroots = tiers[0].where(F.col("size") <= BLOCK)
    for tier in tiers[1:]:
        subroots = subroots.unionByName(tier.where(F.col("size") <= BLOCK))
    subroots = subroots.select(F.col("tree").alias("group"), F.col("top").alias("digest"), F.lit("").alias("tree"))
    groups = saved(_numbered(subroots, ["group"]), "manifest-groups")
    root = _top_paths(groups)

    above = None
    for tier in reversed(tiers[1:]):
        above = _paths(_with_path(tier, root, above))
    blocks = _with_path(tiers[0], root, above).select("tree", "block", "leaves", "levels", "log", "path", "subroot", "root")

    def prove(block: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        log = logs.iloc[0]
        shared = list(log["path"])
        proofs, folded = [], []
        for leaf, claimed in zip(block["leaf"] % BLOCK, block["claim"]):
            path = siblings(log["log"], log["leaves"], log["levels"], leaf) + shared
            proofs.append(join_digests(path))
            folded.append(fold(claimed, path))
        return pd.DataFrame(
            {
                "key": block["key"],
                "leaf": block["digest"],
                "subroot": log["subroot"],
                "root": log["root"],
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    kind = rows.schema["key"].dataType.simpleString()
    proven = (
        leaves.select("tree", _block(), "leaf", "key", "digest", "claim")
        .groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInPandas(
            prove,
            f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
        )
    )
    return proven.select(
        F.col("key").alias(key),
        *("leaf", "subroot", "root", "proof_sha256", "folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def _top_paths(groups: DataFrame) -> DataFrame:
    """``tree, path, subroot, root`` of every group: its siblings in the top tree."""
    tiers = build_logs(groups.select("tree", "size", "leaf", "digest"))
    root = tiers[-1].select(F.col("top").alias("root"))
    nothing = F.array().cast("array<string>")
    above = None
    for tier in reversed(tiers):
        # The top tree has one last block, whose only row names the root.
        start = root.select(F.lit("").alias("tree"), nothing.alias("path"), F.lit("").alias("subroot"), "root")
        above = _paths(_with_path(tier, start, above))
    placed = groups.select(F.col("group"), F.col("leaf").alias("block"), F.col("digest").alias("_subroot"))
    return saved(
        placed.join(above.select("block", "path", "root"), "block").select(
            F.col("group").alias("tree"), "path", F.col("_subroot").alias("subroot"), "root"
        ),
        "manifest-roots",
    )

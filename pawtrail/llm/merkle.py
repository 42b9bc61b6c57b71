"""A Merkle tree over a dataset, and versions of it in which single rows differ.

Rows are the leaves, one tree for each branch (such as a source), and the
branches' roots carry one tree more. Every node has up to ``FANOUT`` children.
Trees are cut into aligned blocks, each ``LEVELS`` levels high.
One task folds one block, so no tree passes through a single task, and what a
block folds to is a node of the next layer.

A version with another leaf copies only that leaf's ancestors and shares every
other node: inside its block it reads the stored levels, and above them the
siblings that the block's root was given by the layers over it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import written

FANOUT = 3
LEVELS = 7
NODES = "branch string, place long, size long, digest string"
# Of a node: the hex digests left and right of it on each level up to the root, and that root.
ABOVE = "branch string, place long, path array<struct<left string, right string>>, subroot string, root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn, each as ``<bytes>:<text>``, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined_digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def block_levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a block of ``height`` levels, for a tree whose bottom layer has ``size`` nodes."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > FANOUT ** height and len(levels) <= height):
        below = levels[-1]
        levels.append([joined_digest(below[k:k + FANOUT]) for k in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The digests left and right of a node's path, up to the root of its block."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FANOUT])))
        place //= FANOUT
    return path


def copied_root(digest: str, path: list[tuple[str, str]]) -> str:
    """The root of the version in which the node at the foot of ``path`` has this digest."""
    for left, right in path:
        digest = joined_digest([left, digest, right])
    return digest


def in_order(nodes: DataFrame, *keys: str) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in their branch by ``keys``, and its ``size``, both counted
    over range partitions, so a branch may hold any share of the rows."""
    order = ["branch", *keys]
    ranged = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33).alias("_part")
    runs = ranged.groupBy("branch", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    runs = runs.selectExpr("branch", "_part", "sum(_n) over (partition by branch order by _part) - _n - _first as _shift",
                           "sum(_n) over (partition by branch) as size")
    return (ranged.withColumn("_part", part).join(runs, ["branch", "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (``NODES``) and the layers above them, each a block per node; the last holds one node for each branch."""

    width = FANOUT ** height

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), int(block["size"].iloc[0])
        return pd.DataFrame({"branch": block.branch.iloc[:1], "place": block.place.iloc[:1] // width,
                             "size": -(-size // width), "digest": block_levels(list(block.digest), size, height)[-1][0]})

    found, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        found.append(written(found[-1].select("branch", "place", "size", "digest")
                             .groupBy("branch", F.expr(f"place div {FANOUT ** height}")).applyInPandas(fold, NODES), "nodes"))
        largest = -(-largest // width)
        if largest <= 1:
            return found


def descend(found: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """What stands above each block of the lowest layer (``ABOVE``), from what stands above each branch's root."""

    def extend(block: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, top = block_levels(list(block.digest), int(block["size"].iloc[0]), height), over.iloc[0]
        rest = [(p["left"], p["right"]) for p in top.path]
        return pd.DataFrame({"branch": block.branch, "place": block.place, "subroot": top.subroot,
                             "path": [siblings(levels, k) + rest for k in range(len(block))], "root": top.root})

    for layer in reversed(found[1:-1]):
        above = written(layer.groupBy("branch", F.expr(f"place div {FANOUT ** height}")).cogroup(above.groupBy("branch", "place"))
                        .applyInPandas(extend, ABOVE), "paths")
    return above


def verify_versions(rows: DataFrame, branch: str, order: str, digest: Column, changed: Column,
                    height: int = LEVELS) -> DataFrame:
    """Prove each row's place in the tree over ``rows``, and fold its changed version up to the root.

    ``digest`` is a row's leaf, ``changed`` the leaf of its version. Within a
    branch (null is one, and the first) leaves ascend by ``order``, nulls first,
    then by digest. Blocks are ``height`` levels high. Returns for each row ``<order>, leaf, subroot, root,
    proof_sha256, folded_root, verified``; repeated rows are leaves of their own,
    and an empty table gives no rows.
    """
    # Before every text, null: the marks keep it apart from an empty name.
    leaves = written(rows.select(F.coalesce(F.concat(F.lit("+"), F.col(branch).cast("string")), F.lit("")).alias("branch"),
                                 F.col(order).alias("_order"), digest.alias("digest"), changed.alias("changed")), "digests")
    leaves = in_order(leaves, "_order", "digest")
    trees = layers(leaves, height)
    branches = in_order(trees[-1].select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest"), "name")
    forest = layers(branches, height)
    root = forest[-1].select("branch", "place", F.expr("cast(array() as array<struct<left string, right string>>)").alias("path"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    over = descend([None, *forest], root, height)
    tops = (over.join(branches.select("place", "name", "digest"), "place")
            .select(F.col("name").alias("branch"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"))
    result = "_order string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

    def prove(block: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, top = block_levels(list(block.digest), int(block["size"].iloc[0]), height), over.iloc[0]
        rest = [(p["left"], p["right"]) for p in top.path]
        paths = [siblings(levels, k) + rest for k in range(len(block))]
        return pd.DataFrame({
            "_order": block._order, "leaf": block.digest, "subroot": top.subroot, "root": top.root,
            "proof_sha256": [joined_digest([side for step in path for side in step]) for path in paths],
            "folded_root": [copied_root(leaf, path) for leaf, path in zip(block.changed, paths)]})

    # As text, since pandas would turn integers beside a null into floats.
    return (leaves.withColumn("_order", F.col("_order").cast("string"))
            .groupBy("branch", F.expr(f"place div {FANOUT ** height}")).cogroup(descend(trees, tops, height).groupBy("branch", "place"))
            .applyInPandas(prove, result)
            .withColumns({"_order": F.col("_order").cast(rows.schema[order].dataType), "verified": F.col("folded_root") == F.col("root")})
            .withColumnRenamed("_order", order))

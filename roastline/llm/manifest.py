"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, in key order, form a tree whose nodes have up to
eight children; the group roots form one more tree.  Leaves are cut into superblocks of whole subtrees.  A first
pass reduces each superblock to its top node, and the small tree above is built from those.  Then the leaves
and the outer nodes that their proofs need are brought together by superblock, where everything else is done.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.store import saved
from roastline.operators.ranking import global_position

FAN = 8
HEIGHT = 3  # levels inside a superblock
LEAVES = FAN**HEIGHT


def leaf_hash(values: list[Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], whole: bool) -> list[list[str]]:
    """The leaves and all levels above them inside one superblock.  A tree that is ``whole`` here ends at its root."""
    levels = [leaves]
    while len(levels) <= HEIGHT and not (whole and len(levels[-1]) == 1):
        last = levels[-1]
        levels.append([_hash(last[i:i + FAN]) for i in range(0, len(last), FAN)])
    return levels


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    top = _levels(rows["leaf"].tolist(), rows["size"].iloc[0] <= LEAVES)[-1]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "node": top})


def _climbed(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build trees over ``nodes`` (tree, at, node), which are numbered from 0 in each tree.

    Returns the roots (tree, node) and the steps from each start node to its root: tree, at, level, own (its place in
    the run) and run (all nodes of the run).
    """
    spark = nodes.sparkSession
    roots, steps = spark.createDataFrame([], "tree long, node string"), spark.createDataFrame([], "tree long, at long, level int, own int, run array<string>")
    paths, level = nodes.select("tree", "at", F.col("at").alias("now")), 0
    while True:
        marked = saved(nodes.join(nodes.groupBy("tree").agg(F.count("*").alias("size")), "tree"), "nodes")
        roots = roots.union(marked.where("size = 1").select("tree", "node"))
        open_ = marked.where("size > 1")
        if open_.isEmpty():
            return roots, steps
        runs = saved(open_.groupBy("tree", F.expr(f"at div {FAN}").alias("up"))
                     .agg(F.array_sort(F.collect_list(F.struct("at", "node")))["node"].alias("run")), "runs")
        met = saved(paths.withColumn("up", F.expr(f"now div {FAN}")).join(runs, ["tree", "up"])
                    .select("tree", "at", "up", F.lit(level).alias("level"), (F.col("now") % FAN).cast("int").alias("own"), "run"), "steps")
        steps = steps.union(met.drop("up"))
        paths, level = met.select("tree", "at", F.col("up").alias("now")), level + 1
        nodes = runs.select("tree", F.col("up").alias("at"), F.sha2(F.array_join("run", ""), 256).alias("node"))


def _finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs and folded roots of one superblock's leaves."""
    rows, outer = rows.sort_values("place"), outer.sort_values("level")
    levels = _levels(rows["leaf"].tolist(), rows["size"].iloc[0] <= LEAVES) if len(rows) else [[]]
    above = [(own, list(run)) for own, run in zip(outer["own"], outer["run"])]
    proofs, roots = [], []
    for at, node in enumerate(rows["given"]):
        siblings = []
        inner = [(at // FAN**k % FAN, level[(first := at // FAN**(k + 1) * FAN):first + FAN]) for k, level in enumerate(levels[:-1])]
        for own, run in inner + above:
            siblings += run[:own] + run[own + 1:]
            node = _hash([*run[:own], node, *run[own + 1:]])
        proofs.append(_hash(siblings))
        roots.append(node)
    return rows[["key", "tree", "leaf"]].assign(proof_sha256=proofs, folded_root=roots)


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", held: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``rows`` over ``columns``, and whether the rows that a reader holds agree with it.

    ``held`` gives the columns that the reader has with other contents.  Returns for each row ``key``, ``leaf``, ``subroot``
    (of its group), ``root``, ``proof_sha256`` (hash of the nodes that lead from the leaf to the root, from left to right and
    bottom to top), ``folded_root`` (the root that the held row and these nodes give) and ``verified``.

    Groups are ordered by name and leaves by key, nulls first; rows that repeat a key are ordered by their hashes.
    Null values have hashes of their own, other than those of empty texts.  An empty table gives an empty result.
    """
    given = leaf_hash([(held or {}).get(c, F.col(c)) for c in columns])
    hashed = saved(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_hash([F.col(c) for c in columns]).alias("leaf"), given.alias("given")), "leaves")
    order = [F.col(c).asc_nulls_first() for c in ("group", "key", "leaf", "given")]
    numbered = global_position(hashed, order, "position", "bigint")
    groups = numbered.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = saved(global_position(groups, [F.col("group").asc_nulls_first()], "tree", "bigint").withColumn("tree", F.col("tree") - 1), "trees")
    place = F.col("position") - F.col("first")
    leaves = saved(numbered.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
                   .select("tree", "size", place.alias("place"), F.expr(f"(position - first) div {LEAVES}").alias("block"), "key", "leaf", "given"), "leaves")
    tops = leaves.groupBy("tree", "block").applyInPandas(_top, "tree long, block long, node string")
    blocks = saved(tops.select("tree", F.col("block").alias("at"), "node"), "blocks")
    subroots, steps = _climbed(blocks)
    subroots = saved(subroots, "subroots")
    last, above = _climbed(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "node"))
    root = (last.first() or {"node": None})["node"]
    # The way from a group's root to the last root is the same for all of its superblocks.
    shared = blocks.select("tree", "at").join(above.select(F.col("at").alias("tree"), (F.col("level") + 1000).alias("level"), "own", "run"), "tree")
    outer = steps.unionByName(shared).withColumnRenamed("at", "block")
    folded = (leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
              .applyInPandas(_finish, f"key {hashed.schema['key'].dataType.simpleString()}, tree long, leaf string, proof_sha256 string, folded_root string"))
    return (folded.join(subroots.withColumnRenamed("node", "subroot"), "tree")
            .select(F.col("key").alias(key), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root).cast("string")).alias("verified")))

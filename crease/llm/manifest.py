"""A Merkle tree over a dataset, with a witness for every record.

Records form one tree per source, and the roots of these trees form the tree
of the dataset.  Nodes are taken in runs of ``FAN_OUT``; a run's parent is the
SHA-256 of its digests, as text in a row.  The last run of a level may be
shorter, and a tree ends when one node remains.

Nodes are appended to a growing tree.  Whatever stands in a run that still
takes nodes keeps a partial witness: the siblings before it, and those that
came after it so far.  Each later sibling, once complete, extends it.  Spark
does this in aligned blocks of ``BLOCK`` nodes, one row each.  The root of a
block is an ordinary node of the tree above, appended there in the same way,
so no task ever holds more than a block, and a source with most of all records
only has more blocks.

A witness is a list of steps from the record to the root.  ``folded`` gives the
root that a record's digest leads to by its witness, and the record is as it
was if that equals the root.

A null value counts as such and differs from an empty one.  Records of equal
key are taken by digest, and repeated ones stand side by side.  An empty table
gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crease.llm.storage import stored

FAN_OUT = 16
BLOCK = FAN_OUT * FAN_OUT
STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


class Node:
    """A node with the siblings before it and those that came after it so far."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.parent = digest, "", [], None

    def steps(self) -> list[dict[str, str]]:
        """The witness, as far as the tree has grown above the node."""
        node, found = self, []
        while node.parent:
            found.append({"before": node.before, "after": "".join(node.after)})
            node = node.parent
        return found


class GrowingTree:
    """A tree that takes nodes one by one and holds an open run per level."""

    def __init__(self) -> None:
        self.open: list[list[Node]] = [[]]

    def append(self, digest: str, level: int = 0) -> Node:
        node, run = Node(digest), self.open[level]
        node.before = "".join([x.digest for x in run])
        for earlier in run:
            earlier.after.append(digest)
        run.append(node)
        if len(run) == FAN_OUT:
            self.close(level)
        return node

    def close(self, level: int) -> None:
        """Give the open run of a level its parent."""
        run, self.open[level] = self.open[level], []
        if level + 1 == len(self.open):
            self.open.append([])
        parent = self.append(sha256("".join([x.digest for x in run]).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def finish(self, height: int) -> str:
        """Close what is still open below a height; returns the one node there."""
        for level in range(height):
            if self.open[level]:
                self.close(level)
        return self.open[height][0].digest


def height(nodes: int) -> int:
    """Levels above so many nodes until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def grown(digests: list[str], size: int) -> tuple[str, list[Node]]:
    """The root of one block of a tree of so many nodes, and the block's nodes."""
    tree = GrowingTree()
    nodes = [tree.append(x) for x in digests]
    return tree.finish(height(min(size, BLOCK))), nodes


@F.pandas_udf(StringType())
def block_root(digests: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([grown(list(d), n)[0] for d, n in zip(digests, size)], dtype=object)


@F.pandas_udf(ArrayType(STEPS))
def block_steps(digests: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([[x.steps() for x in grown(list(d), n)[1]] for d, n in zip(digests, size)], dtype=object)


def numbered(nodes: DataFrame) -> DataFrame:
    """nodes (tree, key, ...) with their place in their tree, by key, and the tree's size."""
    ordered = stored(nodes.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ordered-nodes")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"))
    return ordered.join(shifts, ["tree", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("place"), "size", "node", "record")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks (tree, block, size, members, root) of every level, from the nodes upwards."""
    levels = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "node", "record")), lambda a, b: (a.place - b.place).cast("int"))
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(members.alias("members"))
        levels.append(stored(blocks.withColumn("root", block_root(F.col("members.node"), F.col("size"))), "tree-blocks"))
        rest = levels[-1].filter(F.col("size") > BLOCK)
        if rest.isEmpty():
            return levels
        nodes = rest.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                            F.col("root").alias("node"), F.lit(None).cast("boolean").alias("record"))


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root (tree, root) of every tree."""
    whole = [blocks.filter(F.col("size") <= BLOCK).select("tree", "root") for blocks in levels]
    found = whole[0]
    for more in whole[1:]:
        found = found.union(more)
    return found


def witnessed(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes (tree, node, record) with their steps; ``above`` tells for every tree what its root's are."""
    ends = above.select("tree", F.lit(0).cast("long").alias("block"), F.lit(True).alias("is_root"), F.col("steps").alias("later"))
    upper = None
    for blocks in reversed(levels):
        known = ends if upper is None else ends.union(upper.select("tree", "place", F.lit(False), "steps"))
        placed = blocks.withColumn("is_root", F.col("size") <= BLOCK).join(known, ["tree", "block", "is_root"])
        upper = placed.select("tree", "later", F.explode(F.arrays_zip(
            "members", block_steps(F.col("members.node"), F.col("size")).alias("steps"))).alias("m")).select(
                "tree", "m.members.*", F.concat("m.steps", "later").alias("steps"))
    return upper


def digest(*values: Column) -> Column:
    """The SHA-256 of values as text: each with its length in bytes before it, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(node: Column, steps: Column) -> Column:
    """The root that a digest leads to."""
    return F.aggregate(steps, node, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings_digest(steps: Column) -> Column:
    """The SHA-256 of all siblings of a witness, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step.before, step.after)), ""), 256)


def build_manifest(records: DataFrame, source: Column, key: Column, leaf: Column) -> DataFrame:
    """The tree over records: one row each with its witness.

    Columns: record (all columns of records, which should be short), leaf,
    subroot (the root of its source), root and steps.  Within a source,
    records stand by key; sources stand by their text, null first.
    """
    leaves = stored(records.select(
        F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("tree"), leaf.alias("node"),
        F.struct(key.alias("key"), leaf.alias("node"), F.monotonically_increasing_id().alias("row")).alias("key"),
        F.struct("*").alias("record")), "leaves")
    sources = grow(numbered(leaves))
    subroots = roots(sources)
    top = grow(numbered(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"), F.col("tree").alias("record"))))
    root = roots(top)
    paths = stored(witnessed(top, root.select("tree", F.array().cast(STEPS).alias("steps"))).join(
        root.withColumnRenamed("root", "whole"), "tree").select(
            F.col("record").alias("tree"), F.col("node").alias("subroot"), F.col("whole").alias("root"), "steps"), "source-paths")
    found = witnessed(sources, paths)
    return found.join(paths.drop("steps"), "tree").select("record", F.col("node").alias("leaf"), "subroot", "root", "steps")

"""Connected components of a graph given as links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest node of each of n nodes' component over links a-b, from earlier roots on."""
    roots = np.arange(n) if roots is None else roots
    while True:
        x, y = roots[a], roots[b]
        differ = x != y
        if not differ.any():
            return roots
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := roots[roots], roots):
            roots = further


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, root being the smallest node of its component.

    ``links`` has two columns a > b.  Each round hangs all neighbours of a
    node under the smallest of them, first the larger ones, then the rest;
    rounds end when no link changes, after about the logarithm of the longest
    path.  Every round is written to the shared folder.
    """
    links = stored(links.toDF("a", "b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        larger = (both.join(least, F.col("a") == F.col("k")).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        hung = larger.join(least, F.col("a") == F.col("k"))
        links = stored(hung.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b").filter("a > b").distinct(), "links")

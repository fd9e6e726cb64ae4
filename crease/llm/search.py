"""Exact nearest vectors by inner product, with a pivot-distance index.

One more coordinate, sqrt(M^2 - |v|^2) with M the longest vector's length,
puts all vectors on a sphere; a query gets 0 there.  Then a larger inner
product is a smaller distance, and the triangle inequality holds.  Each
vector is keyed by its nearest pivot and its distance from it.  Sorted by that
key, vectors form annuli of at most ``ANNULUS`` rows around the pivots.

A query first searches the annuli around its own pivot at its own distance.
The k-th best score found there bounds all else: an annulus is searched only
if the triangle inequality lets it hold a vector at least as good.  Blocks of
queries are sent to such annuli alone; vectors without any structure rule out
few, and then most are compared.  Whatever
the bounds rule out cannot be in the answer, so the answer is exact.

Vectors that are null or hold null or non-finite components take no part, nor
do rows without an id; of rows with one id, one does.  Shorter vectors count
as padded with zeros.  Equal scores go to the smaller id.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.text import gathered

SCALE = 256
PIVOTS = 64
ANNULUS = 1024
QUERY_BLOCK = 256

BLOCK = "cell int, low double, high double, ids binary, vectors binary"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, vector, square): the usable vectors in whole numbers floor(scale * x)."""
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return (rows.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound)
            .select(F.col(key).cast("long").alias("id"), whole.alias("vector")).dropDuplicates(["id"])
            .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix, padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def worth_searching(away: np.ndarray, squares: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pivot, the least and the largest distance at which a block of queries can still find a score as good as ``bound``.

    ``away`` holds the queries' distances from the pivots, ``squares`` their
    squared lengths plus that of the longest vector.  A score as good lies
    within a distance of its query, and so within that distance of the
    query's own distance from any pivot.
    """
    bound = bound - 2e-6 * (1 + np.where(np.isfinite(bound), np.abs(bound), 0))
    reach = (np.sqrt(np.maximum(0, squares - 2 * bound)) * (1 + 1e-8) + 2e-6)[:, None]
    return (away - reach).min(0), (away + reach).max(0)


def top_products(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                 scale: int = SCALE) -> DataFrame:
    """(query_id, rank, id, score): the k best other rows of every query row."""
    vectors = stored(whole_vectors(rows.withColumn("__query", is_query), key, vector, scale)
                     .join(rows.select(F.col(key).alias("id"), is_query.alias("query")).dropDuplicates(["id"]), "id"),
                     "whole-vectors")
    radius2, width = vectors.agg(F.max("square"), F.max(F.size("vector"))).first()
    radius2, width = radius2 or 0.0, width or 0
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector", "square").collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for row, (v, _) in zip(pivots, chosen):
        row[:len(v)] = v
    heights = np.sqrt(np.maximum(0, radius2 - (pivots**2).sum(1)))
    exact = np.float64 if radius2 < 2**52 else object  # beyond, floats would round the products

    def distances(v: np.ndarray, height: np.ndarray) -> np.ndarray:
        square = (v**2).sum(1) + height**2
        return np.sqrt(np.maximum(0, square[:, None] + radius2 - 2 * (v @ pivots.T + np.outer(height, heights))))

    def place(as_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = matrix(batch.column(1), width)
                height = np.zeros(len(v)) if as_query else np.sqrt(np.maximum(0, radius2 - (v**2).sum(1)))
                away = distances(v, height)
                cell = away.argmin(1) if len(v) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(v)), cell]), *batch.columns[:2]],
                    ["cell", "distance", "id", "vector"])
        return run

    def blocks(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = gathered(batches)
            if table is None:
                return
            table = table.sort_by([("cell", "ascending"), ("distance", "ascending"), ("id", "ascending")]).combine_chunks()
            cell, distance, ids = (table.column(i).to_numpy() for i in range(3))
            for at in np.flatnonzero(np.append(True, cell[1:] != cell[:-1])):
                stop = int(np.searchsorted(cell, cell[at], "right"))
                for a in range(at, stop, size):
                    part = slice(a, min(a + size, stop))
                    order = np.argsort(ids[part])
                    values = matrix(table.column(3).chunk(0).slice(a, part.stop - a), width)[order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell[at]], pa.int32()), pa.array([distance[a]]), pa.array([distance[part.stop - 1]]),
                         pa.array([ids[part][order].tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                        ["cell", "low", "high", "ids", "vectors"])
        return run

    def index(source: DataFrame, as_query: bool, size: int, name: str) -> DataFrame:
        placed = source.select("id", "vector").mapInArrow(place(as_query), "cell int, distance double, id long, vector array<double>")
        return stored(placed.repartitionByRange("cell", "distance", "id").mapInArrow(blocks(size), BLOCK), name)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search annuli for blocks of queries whose k-th best score so far is ``bounds``."""
        for batch in batches:
            for cell, low, high, ids, values, queries, asked, bounds in zip(*(c.to_pylist() for c in batch.columns)):
                ids, queries = np.frombuffer(ids, np.int64), np.frombuffer(queries, np.int64)
                v, q = np.frombuffer(values).reshape(len(ids), width), np.frombuffer(asked).reshape(len(queries), width)
                bound = np.frombuffer(bounds) if bounds else np.full(len(queries), -np.inf)
                away = distances(q, np.zeros(len(q)))[:, cell]
                gap = np.maximum(0, np.maximum(low - away, away - high) * (1 - 1e-9) - 1e-6)
                best = ((q**2).sum(1) + radius2 - gap**2) / 2
                open_ = np.flatnonzero(best + 1e-6 * (1 + np.abs(best)) >= bound)
                if not len(open_):
                    continue
                score = (q[open_].astype(exact) @ v.T.astype(exact)).astype(np.float64 if exact is np.float64 else object)
                score[queries[open_][:, None] == ids] = -np.inf
                order = np.argsort(-score, axis=1, kind="stable")[:, :k]  # ids rise, so ties go to the smaller
                found = np.take_along_axis(score, order, 1)
                good = (found >= bound[open_][:, None]) & (found > -np.inf)
                row, column = np.nonzero(good)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[open_][row]), pa.array(ids[order[row, column]]),
                     pa.array(found[row, column].astype(np.int64))], ["query_id", "id", "score"])

    annuli = index(vectors, False, ANNULUS, "annuli")
    asked = index(vectors.filter("query"), True, QUERY_BLOCK, "query-blocks").select(
        F.col("cell").alias("home"), F.col("low").alias("from"), F.col("high").alias("to"),
        F.col("ids").alias("queries"), F.col("vectors").alias("asked"))
    found = "query_id long, id long, score long"
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    columns = [*annuli.columns, "queries", "asked"]
    meets = (F.col("cell") == F.col("home")) & (F.col("low") <= F.col("to")) & (F.col("high") >= F.col("from"))
    near = annuli.join(asked, meets)
    first = best(near.select(*columns, F.lit(None).cast("binary").alias("bounds")).mapInArrow(compare, found))
    first = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))

    spans = {r.cell: (r.low, r.high) for r in annuli.groupBy("cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()}

    def with_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, known in zip(*(c.to_pylist() for c in batch.columns)):
                have = {x["id"]: float(x["bound"]) for x in known or [] if x["id"] is not None}
                own = np.frombuffer(ids, np.int64)
                bound = np.array([have.get(i, -np.inf) for i in own.tolist()])
                q = np.frombuffer(values).reshape(len(own), width)
                low, high = worth_searching(distances(q, np.zeros(len(q))), (q**2).sum(1) + radius2, bound)
                cells = [{"home": c, "from": low[c], "to": high[c]} for c, (a, b) in spans.items() if low[c] <= b and high[c] >= a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids], pa.binary()), pa.array([values], pa.binary()), pa.array([bound.tobytes()], pa.binary()),
                     pa.array([cells], pa.list_(pa.struct([("home", pa.int32()), ("from", pa.float64()), ("to", pa.float64())])))],
                    ["queries", "asked", "bounds", "cells"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([ids] * len(own), pa.binary()), pa.array(own)], ["block", "id"])

    known = (asked.select("queries").mapInArrow(members, "block binary, id long").join(first, "id")
             .groupBy(F.xxhash64("block").alias("block")).agg(F.collect_list(F.struct("id", "bound")).alias("known")))
    bounded = (asked.join(known, F.xxhash64("queries") == F.col("block"), "left").select("queries", "asked", "known")
               .mapInArrow(with_bounds, "queries binary, asked binary, bounds binary, cells array<struct<home int, from double, to double>>")
               .select("queries", "asked", "bounds", F.inline("cells")))
    all_found = best(annuli.join(bounded, meets).select(*columns, "bounds").mapInArrow(compare, found))
    return all_found.select("query_id", "rank", "id", "score")

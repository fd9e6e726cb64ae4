"""Mix sources to target weights by apportioning equal blocks of words.

Every source has a weight; together the sources share as many words as there
are, and no source gives more than ``max_repeats`` times its own words (the
excess is shared out again by weight).  The targets are then apportioned in
whole blocks of ``block_words`` words by highest quotients (votes / 1, 3, 5,
...: Sainte-Lague), first to sources, then to the shards of each source.  A
shard's documents stand in a seeded random order that is cut into blocks, of
which the quota is taken from the front, and round again where it exceeds the
shard.  Where less than a block may be given, a part of one is, so every source
with a target is taken from.

Null texts have no words.  A null source is a source like any other, weighed
last.  Repeated rows and ids are separate documents.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import keeps_columns

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
MAX_REPEATS = 3
SEED = 7

ADDED = ("source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shares(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Split the sum of sizes by weight, no share above most times its size."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), {i for i, n in enumerate(sizes) if n}
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Give out seats by the highest quotients votes / (1, 3, 5, ...), at most ``most`` each."""
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most.sum()))
    if seats <= 0 or not len(votes):
        return np.zeros(len(votes), np.int64)

    def won(bar: float) -> np.ndarray:
        return np.minimum(np.floor(votes / bar / 2 + 0.5), most).astype(np.int64)

    low, high = votes[votes > 0].min() / (4.0 * (most.max() + 1)), 2 * votes.max() + 1
    for _ in range(200):  # halves the interval each time, down to neighbouring floats
        bar = (low + high) / 2
        if bar in (low, high):
            break
        low, high = (bar, high) if won(bar).sum() >= seats else (low, bar)
    given = won(high)
    next_quotient = np.where(given < most, votes / (2 * given + 1), -1.0)
    given[np.argsort(-next_quotient, kind="stable")[:seats - given.sum()]] += 1
    return given


def take_shares(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """docs with each row's ``source_size``, ``target`` and ``taken`` words.

    ``weights`` apply to the sources in code-point order, repeating.
    Columns of docs that have these three names are replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), size.cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("place"))
    # One row per source: the mix's own list of weights, not something per document.
    found = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                   key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in found]
    targets = shares(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    most = max_repeats * np.array(sizes, np.int64)
    blocks = apportion(np.array(targets), round(sum(targets) / block_words), -(-most // block_words))
    wanted = np.where(blocks > 0, np.minimum(blocks * block_words, most), np.ceil(targets))
    plan = spark.createDataFrame(
        [(i, r.source, r["size"], t, int(w), 1 + r["size"] // shard_words)
         for i, (r, t, w) in enumerate(zip(found, targets, wanted))],
        "source_no int, source string, source_size long, target double, wanted long, shards long")
    rows = (rows.join(plan, rows.source.eqNullSafe(plan.source)).drop("source")
            .withColumn("shard", F.pmod(F.xxhash64("place"), "shards")))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        sizes, wanted = shards["shard_size"].to_numpy(), int(shards["wanted"].iloc[0])
        most = max_repeats * sizes
        given = np.minimum(apportion(sizes, -(-wanted // block_words), -(-most // block_words)) * block_words, most)
        return shards.assign(quota=np.diff(np.minimum(np.cumsum(given), wanted), prepend=0))[["source_no", "shard", "shard_size", "quota"]]

    shards = (rows.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("wanted").alias("wanted"))
              .groupBy("source_no").applyInPandas(quotas, "source_no int, shard long, shard_size long, quota long"))
    before = (Window.partitionBy("source_no", "shard").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    all_words = F.greatest("shard_size", F.lit(1))
    rest = F.col("quota") % all_words - F.col("before")
    taken = F.when(F.col("size") == 0, 0).otherwise(
        F.floor(F.col("quota") / all_words) * F.col("size")
        + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
    return (rows.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(shards, ["source_no", "shard"])
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ADDED],
                    "source_size", "target", taken.cast("long").alias("taken")))


@keeps_columns("doc_id", "text", "source")
def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as the mix takes it, to the nearest whole copy."""
    words = word_count(F.col("text"))
    taken = take_shares(docs, words, **options)
    copies = F.when(words > 0, F.round(F.col("taken") / words)).otherwise(0).cast("int")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(0), copies)))
            .filter("copy > 0").select(*docs.columns))

"""Graph jobs on players and teams: PageRank and connected components.

PageRank and components are iterative DataFrame jobs: each round is a join
of the edge table with the current node values and a grouping by node, so
every round is distributed by node and only a few scalars (the dangling mass,
the largest change) are collected.  PageRank numbers its nodes and broadcasts
their ranks, so its edges are moved once, not every round.  Each round is
written as a reliable checkpoint in the shared checkpoint folder, which
keeps plans one round deep and bounds what a lost executor costs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import NOT_BOWLER_WICKETS
from crease.operators.facts import tasks_for
from crease.session import checkpoint_dir


class _Rounds:
    """Checkpoints each round's table and releases the round before it.

    Each round's plan refers to the previous round more than once, so
    without cutting it the plan would double in size every round; a
    reliable checkpoint per round keeps it one round deep and makes a lost
    executor cost at most one round.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.previous: DataFrame | None = None
        self.round = 0
        checkpoint_dir(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        self.round += 1
        df = df.checkpoint(eager=True)
        if self.previous is not None:
            self.previous.unpersist()
        self.previous = df
        return df


def dismissal_edges(balls: DataFrame) -> DataFrame:
    """Weighted edges dismissed player -> bowler over credited wickets.

    ``balls`` is the ball fact with identical repeated rows counted once.
    """
    kind = F.col("dismissal_kind")
    wickets = balls.where(F.col("is_wicket") & F.col("player_dismissed").isNotNull()
                          & F.col("bowler").isNotNull() & kind.isNotNull()
                          & ~kind.isin(NOT_BOWLER_WICKETS))
    return (wickets.groupBy(F.col("player_dismissed").alias("src"), F.col("bowler").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-7, max_rounds: int = 300) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    Teleport is uniform, out-edges are followed in proportion to weight and
    a node without out-edges spreads its rank evenly over all nodes.  Rounds
    stop when no rank moves by more than ``tol`` times the mean rank; an error
    is raised if ``max_rounds`` do not get there.  Returns (node, rank,
    in_weight, out_weight).
    """
    rounds = _Rounds(spark)
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().join(outs, "node", "left").join(ins, "node", "left")
             .fillna(0, ["out_weight", "in_weight"]))
    # Checkpointed, as a node's number must never change.
    nodes = nodes.withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return nodes.drop("number").withColumn("rank", F.lit(0.0).cast("double"))
    tasks = tasks_for(edges)
    sources = nodes.select(F.col("node").alias("src"), F.col("number").alias("from"), "out_weight")
    targets = nodes.select(F.col("node").alias("dst"), F.col("number").alias("to"))
    links = (edges.join(F.broadcast(sources), "src").join(F.broadcast(targets), "dst")
             .select("from", "to", (F.col("weight") / F.col("out_weight")).alias("share"))
             .repartition(tasks, "to"))
    links = links.persist(StorageLevel.MEMORY_AND_DISK)

    ranks = nodes.select("number", F.lit(1.0 / n).alias("rank"),
                         (F.col("out_weight") == 0).alias("dangling")).repartition(tasks, "number")
    dangling_mass = ranks.where("dangling").count() / n
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flow = (links.join(F.broadcast(ranks.select(F.col("number").alias("from"), "rank")), "from")
                .groupBy(F.col("to").alias("number"))
                .agg(F.sum(F.col("share") * F.col("rank")).alias("inflow")))
        new = (ranks.join(flow, "number", "left")
               .select("number", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                       "dangling", F.col("rank").alias("_old")))
        new = rounds.keep(new)
        change, dangling_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).collect()[0]
        ranks = new.drop("_old")
        if change * n <= tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
    result = nodes.join(ranks.select("number", "rank"), "number").drop("number").checkpoint(eager=True)
    links.unpersist()
    edges.unpersist()
    if rounds.previous is not None:
        rounds.previous.unpersist()
    return result


def dismissal_pagerank(spark: SparkSession, balls: DataFrame) -> DataFrame:
    """Players ranked by PageRank on who-dismissed-whom, weighted by dismissals.

    An edge runs from the dismissed player to the bowler, so rank flows to
    bowlers who dismiss highly ranked batters.
    """
    ranked = pagerank(spark, dismissal_edges(balls))
    return ranked.select(F.col("node").alias("player_name"), "rank",
                         F.col("in_weight").cast("bigint").alias("wickets_taken"),
                         F.col("out_weight").cast("bigint").alias("times_dismissed"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) pairs.

    Every node starts labelled with itself; each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label (pointer jumping), until no label changes.  The label is the
    smallest node name of the component.  Returns (node, component).
    """
    pairs = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
             .union(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct())
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    rounds = _Rounds(spark)
    labels = rounds.keep(
        edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node")))
        .distinct().withColumn("label", F.col("node")))
    while True:
        seen = (pairs.join(labels.select(F.col("node").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nb")))
        stepped = (labels.join(seen, "node", "left")
                   .select("node", F.least("label", F.coalesce("nb", "label")).alias("label"),
                           F.col("label").alias("_old")))
        jump = stepped.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        jumped = (stepped.join(jump, F.col("label") == F.col("_l"), "left")
                  .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old"))
        jumped = rounds.keep(jumped)
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    pairs.unpersist()
    return labels.withColumnRenamed("label", "component")


def teammate_components(spark: SparkSession, balls: DataFrame) -> DataFrame:
    """Players grouped into connected groups of batting partners.

    Batter and non-striker of a ball are linked; a component is named by
    its smallest player name and carries its size.
    """
    edges = (balls.where(F.col("batter").isNotNull() & F.col("non_striker").isNotNull())
             .select(F.col("batter").alias("a"), F.col("non_striker").alias("b")).distinct())
    comps = connected_components(spark, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("player_name"), "component", "component_size"))

"""The chasing side's chance after every ball of the live matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.learning import chase_chance
from crease.streaming.live import legal_ball


def live_chase_states(balls: DataFrame) -> DataFrame:
    """Runs needed, balls and wickets left after every ball of inning 2, for matches with balls in inning 1."""
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("inning", "over", "ball").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, second = F.col("inning") == 1, F.col("inning") == 2
    return (balls.select("match_id", "inning", "over", "ball",
                         F.count_if(first).over(match).alias("_first"),
                         (1 + F.sum(F.when(first, F.col("total_runs")).otherwise(0)).over(match)
                          - F.sum(F.when(second, F.col("total_runs")).otherwise(0)).over(so_far)).alias("runs_needed"),
                         (120 - F.count_if(second & legal_ball()).over(so_far)).alias("balls_left"),
                         (10 - F.count_if(second & F.col("is_wicket")).over(so_far)).alias("wickets_left"))
            .where(second & (F.col("_first") > 0)).drop("_first"))


def live_win_probability(balls: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The chase states with the chance that the side batting second wins, by a fitted model's weights."""
    return live_chase_states(balls).withColumn("win_probability", chase_chance(weights))

"""Approximate aggregates: distinct batters, innings-total quantiles, frequent batters.

Each is a one-pass aggregate that combines map-side: HyperLogLog++ sketches
for distinct counts and Greenwald-Khanna summaries for quantiles merge per
group, so a hot group costs one sketch, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
FREQUENT_SHARE = 0.001


def approx_distinct_batters(balls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct batters per season (relative error ``rsd``) with exact ball counts."""
    return (balls.groupBy("season")
            .agg(F.approx_count_distinct("batter", rsd).cast("double").alias("distinct_batters"),
                 F.count(F.lit(1)).alias("balls")))


def approx_innings_score_quantiles(first_innings: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per venue.

    ``first_innings`` carries venue_name, city and total_runs.  The rank
    error is at most 1/``accuracy`` of the venue's innings.
    """
    q = F.percentile_approx("total_runs", [0.5, 0.9], accuracy)
    return (first_innings.groupBy("venue_name", "city")
            .agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
            .select("venue_name", "city", "innings", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_frequent_batters(balls: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Batters facing at least ``share`` of all balls, with their ball counts.

    Counts are exact per-batter aggregates (combined map-side, so a hot
    batter is one partial count per task); only the total reaches the
    driver, as the threshold.
    """
    counts = (balls.where(F.col("batter").isNotNull())
              .groupBy("batter").agg(F.count(F.lit(1)).alias("n")))
    total = balls.count()
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("batter", F.col("n").cast("double").alias("est_balls")))

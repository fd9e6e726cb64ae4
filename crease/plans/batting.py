"""Batting reports: season leaderboard, top batters and career progress.

Measures follow the warehouse's conventions, kept on purpose:
``average`` divides runs by every wicket that fell on the player's balls (a
non-striker's run-out included), ``strike_rate`` counts wides as balls faced,
``innings`` counts matches with a ball faced, and ``high_score`` is the most
runs off a single ball, not the best innings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import ratio
from crease.plans.common import doubles, for_season, rank_desc
from crease.warehouse import Warehouse

LEADERBOARD_COLUMNS = ["player_name", "season", "innings", "runs", "average",
                       "strike_rate", "sixes", "fours", "season_rank"]


def batting_groups(balls: DataFrame) -> DataFrame:
    """Per (batter, season) totals, in two steps.

    The first step sums per (batter, season, match), so the distinct match
    count becomes a plain count in the second and each step combines
    map-side; a prolific batter never gathers all their balls in one task.
    """
    per_match = (balls.where(F.col("batter").isNotNull())
                 .groupBy("batter", "season", "match_id")
                 .agg(F.sum("batsman_runs").alias("runs"),
                      F.count(F.lit(1)).alias("balls"),
                      F.count_if("is_wicket").alias("wkts"),
                      F.count_if("is_boundary_six").alias("sixes"),
                      F.count_if("is_boundary_four").alias("fours"),
                      F.max("batsman_runs").alias("high")))
    return (per_match.groupBy(F.col("batter").alias("player_name"), "season")
            .agg(F.count(F.lit(1)).alias("innings"),
                 F.sum("runs").alias("runs"),
                 F.sum("balls").alias("balls"),
                 F.sum("wkts").alias("wkts"),
                 F.sum("sixes").alias("sixes"),
                 F.sum("fours").alias("fours"),
                 F.max("high").cast("int").alias("high_score"))
            .withColumn("average", ratio(F.col("runs"), F.col("wkts"), 2))
            .withColumn("strike_rate", ratio(F.col("runs") * 100, F.col("balls"), 2)))


def batting_leaderboard(wh: Warehouse, season: int | None = None,
                        max_rank: int | None = None) -> DataFrame:
    """Batting totals per player and season, ranked by runs within the season."""
    groups = batting_groups(for_season(wh.balls(), season))
    ranked = rank_desc(groups, ["season"], "runs", "season_rank", max_rank)
    return doubles(ranked.select(*LEADERBOARD_COLUMNS))


def top_batters(wh: Warehouse, season: int | None = None, top: int = 15) -> DataFrame:
    """The leaderboard cut at rank ``top`` in every season (ties kept).

    Without a season this is the top of every season, not all-time totals.
    """
    return (batting_leaderboard(wh, season, max_rank=top)
            .orderBy(F.col("season").desc_nulls_first(), "season_rank", "player_name"))


def batting_career_progress(wh: Warehouse, top: int = 10) -> DataFrame:
    """Each season's top run scorers with career runs to date.

    ``career_runs_to_date`` is a running sum over the player's seasons,
    taken over all groups before the cut, so runs from seasons where the
    player ranked lower still count.
    """
    groups = batting_groups(wh.balls())
    career = Window.partitionBy("player_name").orderBy("season").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    groups = groups.withColumn("career_runs_to_date", F.sum("runs").over(career))
    ranked = rank_desc(groups, ["season"], "runs", "season_rank", max_rank=top)
    return doubles(ranked.select(
        "player_name", "season", "innings", "runs", "high_score", "fours", "sixes",
        "strike_rate", F.col("average").alias("avg_runs"), "season_rank",
        "career_runs_to_date"))

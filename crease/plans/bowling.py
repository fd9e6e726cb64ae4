"""Bowling reports over legal balls: leaderboard, top bowlers, phase economy.

Wides and no-balls drop whole, with their runs and wickets; byes and
leg-byes are charged to the bowler and run-outs credited, as the warehouse
always has.  ``bowling_average`` is balls per wicket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import DEATH, POWERPLAY, legal_ball, ratio
from crease.plans.common import doubles, for_season, rank_desc, top

LEADERBOARD_COLUMNS = ["player_name", "season", "matches", "wickets", "economy",
                       "bowling_average", "season_rank"]


def legal_balls(balls: DataFrame) -> DataFrame:
    return balls.where(legal_ball(F.col("is_wide"), F.col("is_no_ball")))


def bowling_groups(balls: DataFrame) -> DataFrame:
    """Per (bowler, season) totals of legal balls, summed per match first."""
    def phase(name, c):
        return F.when(F.col("phase") == name, c)

    per_match = (legal_balls(balls).where(F.col("bowler").isNotNull())
                 .groupBy("bowler", "season", "match_id")
                 .agg(F.count(F.lit(1)).alias("balls"),
                      F.sum("total_runs").alias("conceded"),
                      F.count_if("is_wicket").alias("wkts"),
                      F.count_if(F.col("phase") == POWERPLAY).alias("pp_balls"),
                      F.sum(phase(POWERPLAY, F.col("total_runs"))).alias("pp_runs"),
                      F.count_if(F.col("phase") == DEATH).alias("death_balls"),
                      F.sum(phase(DEATH, F.col("total_runs"))).alias("death_runs")))
    return (per_match.groupBy(F.col("bowler").alias("player_name"), "season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 *[F.sum(c).alias(c) for c in ("balls", "conceded", "wkts", "pp_balls",
                                               "pp_runs", "death_balls", "death_runs")])
            .withColumnRenamed("wkts", "wickets")
            .withColumn("economy", ratio(F.col("conceded") * 6, F.col("balls"), 2))
            .withColumn("bowling_average", ratio(F.col("balls"), F.col("wickets"), 2)))


def bowling_leaderboard(wh, season: int | None = None,
                        max_rank: int | None = None) -> DataFrame:
    """Bowling totals per player and season, ranked by wickets within the season."""
    groups = bowling_groups(for_season(wh.balls(), season))
    ranked = rank_desc(groups, ["season"], "wickets", "season_rank", max_rank)
    return doubles(ranked.select(*LEADERBOARD_COLUMNS))


def top_bowlers(wh, season: int | None = None, top: int = 15) -> DataFrame:
    """The bowling leaderboard cut at rank ``top`` in every season (ties kept)."""
    return (bowling_leaderboard(wh, season, max_rank=top)
            .orderBy(F.col("season").desc_nulls_first(), "season_rank", "player_name"))


def bowling_phase_economy(wh, min_balls: int = 120, limit: int = 20) -> DataFrame:
    """The cheapest bowler-seasons with at least ``min_balls`` legal balls.

    Economy overall, in the powerplay and at the death (null without balls
    in that phase), and balls per wicket; ties at the limit are cut by
    name, then season.
    """
    g = bowling_groups(wh.balls()).where(F.col("balls") >= min_balls)
    out = g.select(
        "player_name", "season", "matches", "wickets",
        F.col("economy").alias("overall_economy"),
        ratio(F.col("pp_runs") * 6, F.col("pp_balls"), 2).alias("pp_economy"),
        ratio(F.col("death_runs") * 6, F.col("death_balls"), 2).alias("death_economy"),
        F.col("bowling_average").alias("bowling_sr"))
    return doubles(top(out, limit, F.col("overall_economy").asc_nulls_last(),
                       "player_name", "season"))

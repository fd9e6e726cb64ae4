"""Innings scorecards: batting and bowling cards, fall of wickets, partnerships.

These read the ball fact with identical repeated rows counted once and order
balls within an innings by (over, ball).  Everything groups or windows by
(match, inning) first, which hash-partitions the work into innings; an
innings is bounded by the laws of the game, so no task holds more than a
few innings' balls at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import credited_wicket, legal_ball, ratio
from crease.plans.common import doubles, top

INNINGS = ["match_id", "inning"]


def _in_order():
    return Window.partitionBy(*INNINGS).orderBy("over_num", "ball_num")


def batting_scorecard(wh) -> DataFrame:
    """Each batter's runs, balls (wides excluded), boundaries and dismissal per innings.

    A batter is out when the innings has a wicket ball naming that batter as the
    dismissed player; the kind is that of the first such ball.
    """
    position = F.struct("over_num", "ball_num", "dismissal_kind")
    rows = wh.distinct_balls("player_dismissed").select("*", F.explode(F.array(
        F.struct(F.col("batter").alias("name"), F.lit(True).alias("faced")),
        F.struct(F.when(F.col("is_wicket"), F.col("player_dismissed")).alias("name"), F.lit(False).alias("faced"))))
        .alias("r")).where(F.col("r.name").isNotNull())
    faced = F.col("r.faced")
    card = (rows.groupBy(*INNINGS, F.col("r.name").alias("batter"))
            .agg(F.sum(F.when(faced, F.col("batsman_runs"))).alias("runs"),
                 F.count_if(faced & ~F.col("is_wide")).alias("balls"),
                 F.count_if(faced & F.col("is_boundary_four")).alias("fours"),
                 F.count_if(faced & F.col("is_boundary_six")).alias("sixes"),
                 F.max(~faced).alias("out"), F.max(faced).alias("_faced"),
                 F.min(F.when(~faced, position)).alias("_first_out")))
    return card.where("_faced").select(*INNINGS, "batter", "runs", "balls", "fours", "sixes", "out",
                                       F.col("_first_out.dismissal_kind").alias("dismissal_kind"))


def bowling_figures(wh) -> DataFrame:
    """Each bowler's legal balls, runs conceded and credited wickets per innings.

    Runs conceded leave out byes and leg-byes but keep wides and no-balls;
    run-outs and other dismissals not credited to the bowler do not count.
    """
    balls = wh.distinct_balls().where(F.col("bowler").isNotNull())
    not_bowler = F.when(F.col("is_bye") | F.col("is_leg_bye"), F.col("extra_runs")).otherwise(0)
    g = (balls.groupBy(*INNINGS, "bowler")
         .agg(F.count_if(legal_ball(F.col("is_wide"), F.col("is_no_ball"))).alias("balls"),
              (F.sum("total_runs") - F.sum(not_bowler)).alias("runs_conceded"),
              F.count_if(credited_wicket(F.col("is_wicket"), F.col("dismissal_kind"))).alias("wickets"),
              F.max("season").alias("season")))
    return g.withColumn("economy", ratio(F.col("runs_conceded") * 6, F.col("balls"), 2))


def bowling_figures_report(wh) -> DataFrame:
    return doubles(bowling_figures(wh).select(
        *INNINGS, "bowler", "balls", "runs_conceded", "wickets", "economy"))


def best_bowling_in_match(wh) -> DataFrame:
    """Per season, the innings figures with most wickets, then fewest runs (ties kept).

    The best (wickets, -runs) pair of each season is an aggregate that
    combines map-side, joined back to the figures, instead of ranking every
    figure of a season in one task.
    """
    figures = bowling_figures(wh)
    best = (figures.groupBy("season")
            .agg(F.max(F.struct("wickets", (-F.col("runs_conceded")).alias("neg_runs"))).alias("_b"))
            .select(F.col("season").alias("_season"), F.col("_b.wickets").alias("_w"),
                    (-F.col("_b.neg_runs")).alias("_r")))
    cond = [figures["season"].eqNullSafe(best["_season"]),
            figures["wickets"] == best["_w"], figures["runs_conceded"].eqNullSafe(best["_r"])]
    return (figures.join(best, cond, "inner")
            .select("season", *INNINGS, "bowler", "wickets", "runs_conceded", "balls"))


def fall_of_wickets(wh) -> DataFrame:
    """The team score at each wicket, numbered in ball order within the innings."""
    balls = wh.distinct_balls("player_dismissed").select(*INNINGS, "over_num", "ball_num", "total_runs",
                                       "is_wicket", "player_dismissed")
    running = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = balls.withColumn("score", F.sum("total_runs").over(running))
    wickets = scored.where(F.col("is_wicket"))
    numbered = wickets.withColumn("wicket_no", F.row_number().over(_in_order()))
    return numbered.select(*INNINGS, "wicket_no", F.col("score").cast("bigint").alias("score"),
                           "over_num", "ball_num", "player_dismissed")


def partnerships(wh) -> DataFrame:
    """Runs and balls of each stretch of an innings between two wickets.

    A ball belongs to partnership 1 + (wicket balls before it).  The pair is
    batter and non-striker of its first ball, smaller name first.
    """
    balls = wh.distinct_balls().select(*INNINGS, "over_num", "ball_num", "batter",
                                       "non_striker", "total_runs", "is_wicket")
    before = _in_order().rowsBetween(Window.unboundedPreceding, -1)
    balls = balls.withColumn(
        "partnership_no",
        (F.coalesce(F.sum(F.col("is_wicket").cast("int")).over(before), F.lit(0)) + 1).cast("int"))
    pos = F.struct("over_num", "ball_num")
    g = (balls.groupBy(*INNINGS, "partnership_no")
         .agg(F.min_by(F.struct("batter", "non_striker"), pos).alias("_pair"),
              F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
              F.max_by(F.col("is_wicket"), pos).alias("ended_by_wicket")))
    a, b = F.col("_pair.batter"), F.col("_pair.non_striker")
    first = F.when(b.isNull() | (a <= b), a).otherwise(b)
    second = F.when(b.isNull() | (a <= b), b).otherwise(a)
    return g.select(*INNINGS, "partnership_no", first.alias("batter_1"), second.alias("batter_2"),
                    "runs", "balls", "ended_by_wicket")


def innings_progression(wh) -> DataFrame:
    """Runs and wickets per over with running totals over the innings.

    Balls are summed per over first, so the running-total window sorts overs,
    not balls.
    """
    overs = (wh.distinct_balls().groupBy(*INNINGS, "over_num")
             .agg(F.sum("total_runs").alias("over_runs"),
                  F.count_if("is_wicket").alias("over_wickets"),
                  F.count_if(legal_ball(F.col("is_wide"), F.col("is_no_ball"))).alias("legal_balls")))
    running = (Window.partitionBy(*INNINGS).orderBy("over_num")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return overs.select(*INNINGS, "over_num", "over_runs", "over_wickets", "legal_balls",
                        F.sum("over_runs").over(running).cast("bigint").alias("cum_runs"),
                        F.sum("over_wickets").over(running).cast("bigint").alias("cum_wickets"))


def batter_vs_bowler(wh) -> DataFrame:
    """Career head-to-head of every batter against every bowler.

    Dismissals count wicket balls naming the batter as dismissed, with a
    kind credited to the bowler.
    """
    balls = wh.distinct_balls("player_dismissed").where(F.col("batter").isNotNull() & F.col("bowler").isNotNull())
    dismissal = (credited_wicket(F.col("is_wicket"), F.col("dismissal_kind"))
                 & (F.col("player_dismissed") == F.col("batter")))
    per_match = (balls.groupBy("batter", "bowler", "match_id")
                 .agg(F.count_if(~F.col("is_wide")).alias("balls"),
                      F.sum("batsman_runs").alias("runs"),
                      F.count_if("is_boundary_four").alias("fours"),
                      F.count_if("is_boundary_six").alias("sixes"),
                      F.count_if(dismissal).alias("dismissals")))
    return (per_match.groupBy("batter", "bowler")
            .agg(F.count(F.lit(1)).alias("matches"),
                 *[F.sum(c).alias(c) for c in ("balls", "runs", "fours", "sixes", "dismissals")]))


def highest_team_totals(wh, limit: int = 20) -> DataFrame:
    """The highest team innings totals of inning 1 or 2, ties cut by match and inning."""
    inn = wh.fact_match_innings.where(F.col("inning").isin(1, 2) & F.col("batting_team").isNotNull())
    out = inn.select("match_id", "match_date", "inning", "batting_team", "bowling_team",
                     "total_runs", "total_wickets", "total_overs")
    return doubles(top(out, limit, F.col("total_runs").desc_nulls_last(), "match_id", "inning",
                       F.col("batting_team").asc_nulls_last(), F.col("bowling_team").asc_nulls_last()))

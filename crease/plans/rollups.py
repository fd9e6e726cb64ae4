"""Season and team rollups over the ball fact (identical repeated rows once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import credited_wicket, legal_ball, ratio
from crease.plans.common import doubles


def dismissal_breakdown(wh) -> DataFrame:
    """Wickets per season and dismissal kind, with each kind's share of the season.

    A null kind is its own row.  The season total is a window over the
    grouped rows (a handful of kinds per season), not over balls.
    """
    g = (wh.distinct_balls().where(F.col("is_wicket"))
         .groupBy("season", "dismissal_kind").agg(F.count(F.lit(1)).alias("wickets")))
    season_total = F.sum("wickets").over(Window.partitionBy("season"))
    return doubles(g.withColumn("share", ratio(F.col("wickets") * 100, season_total, 2)))


def _ball_measures():
    return [F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
            F.count_if("is_wicket").alias("wickets")]


def season_phase_rollup(wh) -> DataFrame:
    """Runs, balls, wickets and run rate by season and phase, season subtotals and a total.

    One ``rollup``; ``season_all`` and ``phase_all`` mark the subtotal rows so
    that a null season or phase in the data stays apart from them.
    """
    g = (wh.distinct_balls().rollup("season", "phase")
         .agg(*_ball_measures(), F.grouping("season").alias("_gs"), F.grouping("phase").alias("_gp")))
    return doubles(g.select(
        "season", "phase", (F.col("_gs") == 1).alias("season_all"),
        (F.col("_gp") == 1).alias("phase_all"), "runs", "balls", "wickets",
        ratio(F.col("runs") * 6, F.col("balls"), 2).alias("run_rate")))


def team_phase_rates(wh) -> DataFrame:
    """Scoring of each batting team per season and phase, with boundary share."""
    boundary = F.col("is_boundary_four") | F.col("is_boundary_six")
    g = (wh.distinct_balls("batting_team").where(F.col("batting_team").isNotNull())
         .groupBy("batting_team", "season", "phase")
         .agg(*_ball_measures(), F.count_if(boundary).alias("_boundaries")))
    return doubles(g.select(
        "batting_team", "season", "phase", "runs", "balls", "wickets",
        ratio(F.col("runs") * 6, F.col("balls"), 2).alias("run_rate"),
        ratio(F.col("_boundaries") * 100, F.col("balls"), 2).alias("boundary_pct")))


def extras_by_team(wh) -> DataFrame:
    """Extras given away by each fielding team per season, by kind, per match."""
    per_match = (wh.distinct_balls("bowling_team").where(F.col("bowling_team").isNotNull())
                 .groupBy("bowling_team", "season", "match_id")
                 .agg(F.count_if("is_wide").alias("wides"),
                      F.count_if("is_no_ball").alias("noballs"),
                      F.count_if("is_bye").alias("byes"),
                      F.count_if("is_leg_bye").alias("legbyes"),
                      F.sum("extra_runs").alias("extra_runs")))
    g = (per_match.groupBy("bowling_team", "season")
         .agg(F.count(F.lit(1)).alias("matches"),
              *[F.sum(c).alias(c) for c in ("wides", "noballs", "byes", "legbyes", "extra_runs")]))
    return doubles(g.withColumn("extras_per_match", ratio(F.col("extra_runs"), F.col("matches"), 2)))


def player_career_totals(wh) -> DataFrame:
    """All-time totals of every name seen as batter, bowler or non-striker.

    Each ball yields one row per role its names fill; rows are summed per
    (player, match) first, so matches become a plain count and seasons a
    distinct count over a handful of values per player.
    """
    balls = wh.distinct_balls()
    roles = F.array(
        F.struct(F.col("batter").alias("name"), F.lit("bat").alias("role")),
        F.struct(F.col("bowler").alias("name"), F.lit("bowl").alias("role")),
        F.struct(F.col("non_striker").alias("name"), F.lit("ns").alias("role")))
    rows = (balls.select("match_id", "season", "match_date", "batsman_runs", "is_wide",
                         "is_no_ball", "is_wicket", "dismissal_kind", F.explode(roles).alias("r"))
            .where(F.col("r.name").isNotNull()))
    bat = F.col("r.role") == "bat"
    bowl = F.col("r.role") == "bowl"
    per_match = (rows.groupBy(F.col("r.name").alias("player_name"), "match_id")
                 .agg(F.max("season").alias("season"), F.max("match_date").alias("match_date"),
                      F.sum(F.when(bat, F.col("batsman_runs"))).alias("bat_runs"),
                      F.count_if(bat & ~F.col("is_wide")).alias("bat_balls"),
                      F.count_if(bowl & legal_ball(F.col("is_wide"), F.col("is_no_ball"))).alias("bowl_balls"),
                      F.count_if(bowl & credited_wicket(F.col("is_wicket"), F.col("dismissal_kind")))
                      .alias("bowl_wickets")))
    return (per_match.groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_distinct("season").alias("seasons"),
                 F.min("match_date").alias("first_match_date"),
                 F.max("match_date").alias("last_match_date"),
                 F.coalesce(F.sum("bat_runs"), F.lit(0)).cast("bigint").alias("bat_runs"),
                 F.sum("bat_balls").alias("bat_balls"),
                 F.sum("bowl_balls").alias("bowl_balls"),
                 F.sum("bowl_wickets").alias("bowl_wickets")))

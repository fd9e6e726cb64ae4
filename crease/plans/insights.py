"""Closer looks at matches: awards, death bowling, pressure, toss trends, league tables, result checks.

Ball measures count repeated balls once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import DEATH, legal_ball, ratio
from crease.plans.common import doubles, rank_desc
from crease.plans.teams import decided, team_rows

INNINGS = ["match_id", "inning"]


def player_of_match_awards(wh) -> DataFrame:
    """Awards per player and season, and the share of the player's teams' wins that earned one.

    A player belongs to the teams batted or bowled for in that season.
    """
    matches = wh.match_rows("winner", "player_of_match")
    awards = (matches.where(F.col("player_of_match").isNotNull())
              .groupBy(F.col("player_of_match").alias("player_name"), "season")
              .agg(F.count(F.lit(1)).alias("awards")))
    roles = F.array(*[F.struct(F.col(p).alias("player_name"), F.col(t).alias("team"))
                      for p, t in (("batter", "batting_team"), ("non_striker", "batting_team"),
                                   ("bowler", "bowling_team"))])
    members = (wh.balls("batting_team", "bowling_team").select("season", F.explode(roles).alias("r"))
               .select("season", "r.*").dropna(subset=["player_name", "team"]).distinct())
    # Wins per team, and per team and award winner: small tables, so no player meets every match.
    wins = decided(matches).groupBy("season", F.col("winner").alias("team")).agg(F.count(F.lit(1)).alias("wins"))
    earned = (decided(matches).groupBy("season", F.col("winner").alias("team"),
                                       F.col("player_of_match").alias("player_name"))
              .agg(F.count(F.lit(1)).alias("earned")))
    shares = (members.join(wins, ["season", "team"]).join(earned, ["season", "team", "player_name"], "left")
              .groupBy("player_name", "season").agg(F.sum("wins").alias("team_wins"), F.sum("earned").alias("in_wins")))
    out = awards.join(shares, ["player_name", "season"], "left").fillna(0, ["team_wins", "in_wins"])
    return doubles(out.select("player_name", "season", "awards", F.col("in_wins").alias("awards_in_wins"), "team_wins",
                              ratio(F.col("in_wins") * 100, F.col("team_wins"), 1).alias("share_of_wins")))


def death_over_specialists(wh, min_balls: int = 120) -> DataFrame:
    """Economy and balls per wicket in overs 16 to 20 against all overs, legal balls only."""
    balls = wh.distinct_balls().where(legal_ball(F.col("is_wide"), F.col("is_no_ball")) & F.col("bowler").isNotNull())
    death = F.col("phase") == DEATH
    g = (balls.groupBy("bowler")
         .agg(F.count(F.lit(1)).alias("balls"), F.count_if("is_wicket").alias("wickets"),
              F.sum("total_runs").alias("_runs"), F.count_if(death).alias("death_balls"),
              F.count_if(death & F.col("is_wicket")).alias("death_wickets"),
              F.sum(F.when(death, F.col("total_runs"))).alias("_death_runs"))
         .where(F.col("death_balls") >= min_balls)
         .withColumns({"economy": ratio(F.col("_runs") * 6, F.col("balls"), 2),
                       "bowling_sr": ratio(F.col("balls"), F.col("wickets"), 2),
                       "death_economy": ratio(F.col("_death_runs") * 6, F.col("death_balls"), 2),
                       "death_bowling_sr": ratio(F.col("death_balls"), F.col("death_wickets"), 2)}))
    return doubles(g.select(
        "bowler", "balls", "wickets", "economy", "bowling_sr", "death_balls", "death_wickets", "death_economy",
        "death_bowling_sr", (F.col("death_economy") - F.col("economy")).alias("economy_diff"),
        (F.col("death_bowling_sr") - F.col("bowling_sr")).alias("sr_diff")))


def dot_ball_pressure(wh) -> DataFrame:
    """Dot-ball share per bowler and season, and wickets within two balls of three dots in a row."""
    legal = legal_ball(F.col("is_wide"), F.col("is_no_ball"))
    order = Window.partitionBy(*INNINGS).orderBy("over_num", "ball_num")
    balls = (wh.distinct_balls().withColumn("dot", legal & (F.col("total_runs") == 0))
             .withColumn("_dots_1_3", F.count_if("dot").over(order.rowsBetween(-3, -1)))
             .withColumn("_dots_2_4", F.count_if("dot").over(order.rowsBetween(-4, -2))))
    pressed = F.col("is_wicket") & ((F.col("_dots_1_3") == 3) | (F.col("_dots_2_4") == 3))
    g = (balls.where(F.col("bowler").isNotNull()).groupBy("bowler", "season")
         .agg(F.count_if(legal).alias("balls"), F.count_if("dot").alias("dots"),
              F.count_if("is_wicket").alias("wickets"), F.count_if(pressed).alias("pressure_wickets")))
    return doubles(g.select("bowler", "season", "balls", "dots", ratio(F.col("dots") * 100, F.col("balls"), 2)
                            .alias("dot_pct"), "wickets", "pressure_wickets"))


def venue_toss_trend(wh) -> DataFrame:
    """Per venue and season, how often toss winners field first and how often they then win."""
    field = F.lower(F.regexp_replace("toss_decision", r"^\s+|\s+$", "")) == "field"
    won = F.col("winner").isNotNull()
    g = (wh.match_rows("venue_name", "venue_city", "toss_winner", "winner")
         .where(F.col("toss_winner").isNotNull() & F.col("toss_decision").isNotNull())
         .groupBy("venue_name", F.col("venue_city").alias("city"), "season")
         .agg(F.count(F.lit(1)).alias("tosses"), F.count_if(field).alias("field_first"),
              F.count_if(field & won).alias("field_decided"),
              F.count_if(field & (F.col("winner") == F.col("toss_winner"))).alias("field_wins")))
    return doubles(g.select(
        "venue_name", "city", "season", "tosses", "field_first",
        ratio(F.col("field_first") * 100, F.col("tosses"), 1).alias("field_pct"), "field_decided", "field_wins",
        ratio(F.col("field_wins") * 100, F.col("field_decided"), 1).alias("field_win_pct")))


def two_innings(wh) -> DataFrame:
    """One row per match with balls: side, runs, wickets and legal balls of innings 1 and 2."""
    balls = wh.distinct_balls("batting_team").where(F.col("inning").isin(1, 2))
    legal = legal_ball(F.col("is_wide"), F.col("is_no_ball"))
    columns = []
    for i in (1, 2):
        here = F.col("inning") == i
        columns += [F.min(F.when(here, F.col("batting_team"))).alias(f"side_{i}"),
                    F.sum(F.when(here, F.col("total_runs"))).alias(f"runs_{i}"),
                    F.count_if(here & F.col("is_wicket")).alias(f"wickets_{i}"),
                    F.count_if(here & legal).alias(f"balls_{i}")]
    return balls.groupBy("match_id").agg(*columns)


def league_table(wh) -> DataFrame:
    """Points, net run rate and position of each team per season.

    A win gives two points, a match without a winner one.  A side that is all
    out counts as having faced its full twenty overs.
    """
    rows = team_rows(wh.match_rows("winner"))
    scores = two_innings(wh)
    joined = rows.join(scores, "match_id", "left")
    counts = F.col("winner").isNotNull() & F.col("runs_1").isNotNull() & F.col("runs_2").isNotNull()

    def total(own: bool, value):
        """Sum of a value over the innings that are the team's own, or over the others."""
        parts = []
        for i in (1, 2):
            mine = F.coalesce(F.col(f"side_{i}") == F.col("team_name"), F.lit(False))
            parts.append(F.when(counts & (mine if own else ~mine), value(i)).otherwise(0))
        return F.sum(parts[0] + parts[1])

    def faced(i):
        return F.when(F.col(f"wickets_{i}") >= 10, 120).otherwise(F.col(f"balls_{i}"))

    g = (joined.groupBy("season", "team_name")
         .agg(F.sum(F.when(F.col("winner").isNull(), 1).when(F.col("winner") == F.col("team_name"), 2).otherwise(0))
              .alias("points"),
              total(True, lambda i: F.col(f"runs_{i}")).alias("_for"), total(True, faced).alias("_faced"),
              total(False, lambda i: F.col(f"runs_{i}")).alias("_against"), total(False, faced).alias("_bowled")))
    # runs per over of both sides over one common denominator, so that the difference rounds exactly
    difference = 6 * (F.col("_for") * F.col("_bowled") - F.col("_against") * F.col("_faced"))
    g = (g.withColumn("net_run_rate", ratio(difference, F.col("_faced") * F.col("_bowled"), 3))
         .withColumn("_standing", F.struct("points", "net_run_rate")))
    ranked = rank_desc(g, ["season"], "_standing", "position")
    return doubles(ranked.select("season", "team_name", "points", "net_run_rate", "position"))


def match_result_audit(wh) -> DataFrame:
    """Each decided match's result recomputed from its balls, and how it compares with the record."""
    m = decided(wh.match_rows("winner")).join(two_innings(wh), "match_id", "left")
    first, second = F.col("runs_1") > F.col("runs_2"), F.col("runs_2") > F.col("runs_1")
    complete = F.col("runs_1").isNotNull() & F.col("runs_2").isNotNull()
    m = m.withColumns({
        "ball_winner": F.when(first, F.col("side_1")).when(second, F.col("side_2")),
        "ball_win_by_runs": F.when(complete, F.when(first, F.col("runs_1") - F.col("runs_2")).otherwise(0)),
        "ball_win_by_wickets": F.when(complete, F.when(second, 10 - F.col("wickets_2")).otherwise(0))})
    margin = ((F.col("win_by_runs") != F.col("ball_win_by_runs"))
              | (F.col("win_by_wickets") != F.col("ball_win_by_wickets")))
    status = (F.when(~complete, "no_balls").when(F.col("ball_winner") != F.col("winner"), "winner_differs")
              .when(margin, "margin_differs").otherwise("agrees"))
    return m.select("match_id", "winner", "win_by_runs", "win_by_wickets", "runs_1", "runs_2", "ball_winner",
                    F.col("ball_win_by_runs").cast("bigint"), F.col("ball_win_by_wickets").cast("bigint"),
                    status.alias("status"))

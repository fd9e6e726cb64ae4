"""Team reports over the match dimension: standings, head-to-head, toss.

Only decided matches (a non-null winner) count in team and toss reports;
head-to-head keeps no-results in their own column.  Names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import exact_mean, ratio
from crease.plans.common import doubles, for_season, top


def decided(dim_match: DataFrame) -> DataFrame:
    return dim_match.where(F.col("winner").isNotNull())


def team_rows(matches: DataFrame) -> DataFrame:
    """One row per match and participating team (once when both names match).

    The join 'team is team1 or team2' becomes an explode, so what follows is
    a plain grouping instead of a nested-loop join.
    """
    teams = F.array_distinct(F.array("team1", "team2"))
    return (matches.withColumn("team_name", F.explode(teams))
            .where(F.col("team_name").isNotNull()))


def team_performance(wh, season: int | None = None) -> DataFrame:
    """Wins, losses and win percentage per team and season."""
    rows = team_rows(for_season(decided(wh.match_rows("winner")), season))
    g = (rows.groupBy("team_name", "season")
         .agg(F.count(F.lit(1)).alias("matches_played"),
              F.count_if(F.col("winner") == F.col("team_name")).alias("wins"),
              F.count_if(F.col("winner") != F.col("team_name")).alias("losses")))
    return doubles(g.withColumn("win_pct", ratio(F.col("wins") * 100, F.col("matches_played"), 1)))


def team_standings(wh, season: int | None = None) -> DataFrame:
    """Team win-loss table for one season or all, newest season first."""
    return team_performance(wh, season).orderBy(
        F.col("season").desc_nulls_first(), F.col("win_pct").desc_nulls_first(), "team_name")


def head_to_head(wh) -> DataFrame:
    """Record of every ordered pair (team1, team2); (A, B) and (B, A) differ."""
    m = wh.match_rows("winner").where(F.col("team1").isNotNull() & F.col("team2").isNotNull())
    return (m.groupBy(F.col("team1").alias("team_a"), F.col("team2").alias("team_b"))
            .agg(F.count(F.lit(1)).alias("total_matches"),
                 F.count_if(F.col("winner") == F.col("team1")).alias("team_a_wins"),
                 F.count_if(F.col("winner") == F.col("team2")).alias("team_b_wins"),
                 F.count_if(F.col("winner").isNull()).alias("no_result")))


def _toss_measures():
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_wins")]


def toss_impact(wh, min_matches: int = 10) -> DataFrame:
    """How often the toss winner wins, per venue, city and toss decision.

    Mean margins average only positive margins.  Groups need at least
    ``min_matches`` decided matches.
    """
    def positive(c):
        return F.when(F.col(c) > 0, F.col(c))

    g = (decided(wh.match_rows("venue_name", "venue_city", "toss_winner", "winner"))
         .groupBy("venue_name", F.col("venue_city").alias("city"), "toss_decision")
         .agg(*_toss_measures(),
              exact_mean(positive("win_by_runs"), 1).alias("avg_win_by_runs"),
              exact_mean(positive("win_by_wickets"), 1).alias("avg_win_by_wickets"))
         .where(F.col("total") >= min_matches))
    return doubles(g.select(
        "venue_name", "city", "toss_decision", F.col("total").alias("total_matches"),
        "toss_wins", ratio(F.col("toss_wins") * 100, F.col("total"), 1).alias("win_pct_after_toss"),
        "avg_win_by_runs", "avg_win_by_wickets"))


def toss_analysis(wh, season: int | None = None, min_matches: int = 3,
                  limit: int = 20) -> DataFrame:
    """Venue and toss-decision pairs (city ignored) where the toss winner wins most."""
    g = (for_season(decided(wh.match_rows("venue_name", "venue_city", "toss_winner", "winner")), season)
         .groupBy("venue_name", "toss_decision").agg(*_toss_measures())
         .where(F.col("total") >= min_matches)
         .withColumn("win_pct", ratio(F.col("toss_wins") * 100, F.col("total"), 1)))
    return doubles(top(g, limit, F.col("win_pct").desc_nulls_last(),
                       F.col("venue_name").asc_nulls_last(),
                       F.col("toss_decision").asc_nulls_last()))


def list_seasons(wh) -> DataFrame:
    """The seasons present in the match dimension, newest first."""
    return (wh.match_rows().select("season").distinct()
            .orderBy(F.col("season").desc_nulls_first()))


def chase_outcomes(wh) -> DataFrame:
    """Per season, how often the side batting second wins and the mean target.

    The chasing side is the one batting team of the match's second innings;
    matches with none or two are left out.  The target is one more than the
    first-innings runs.
    """
    inn = wh.fact_match_innings
    per_match = (inn.groupBy("match_id")
                 .agg(F.count_distinct(F.when((F.col("inning") == 2), F.col("batting_team"))).alias("_chasers"),
                      F.min(F.when(F.col("inning") == 2, F.col("batting_team"))).alias("chaser"),
                      F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).alias("_first")))
    chases = (decided(wh.match_rows("winner")).select("match_id", "season", "winner")
              .join(per_match.where(F.col("_chasers") == 1), "match_id", "inner")
              .withColumn("target", F.col("_first") + 1))
    g = (chases.groupBy("season")
         .agg(F.count(F.lit(1)).alias("chases"),
              F.count_if(F.col("winner") == F.col("chaser")).alias("chases_won"),
              exact_mean(F.col("target"), 1).alias("avg_target")))
    return doubles(g.select(
        "season", "chases", "chases_won",
        ratio(F.col("chases_won") * 100, F.col("chases"), 1).alias("chase_win_pct"),
        "avg_target"))


def home_away_record(wh, team_profiles: DataFrame) -> DataFrame:
    """Each team's wins at its home ground and away.

    ``team_profiles`` gives ``home_ground`` per ``team_name``; a match is at
    home when its venue name equals it exactly, away otherwise (also for a
    team without a home ground).
    """
    homes = team_profiles.select(F.col("team_name").alias("_team"), "home_ground")
    rows = team_rows(decided(wh.match_rows("venue_name", "winner")))
    rows = rows.join(homes, rows["team_name"] == homes["_team"], "left")
    venue_type = F.when(F.col("venue_name") == F.col("home_ground"), "home").otherwise("away")
    g = (rows.groupBy("team_name", venue_type.alias("venue_type"))
         .agg(F.count(F.lit(1)).alias("matches"),
              F.count_if(F.col("winner") == F.col("team_name")).alias("wins")))
    return doubles(g.withColumn("win_pct", ratio(F.col("wins") * 100, F.col("matches"), 1)))

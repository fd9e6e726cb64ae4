"""Player and match cards: look up one player or one match and report on it.

The player lookup stays in the plan as a one-row aggregate (at most one row
by construction, so broadcasting it is safe); nothing is collected to the
driver between the lookup and the card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import like_to_regex, ratio
from crease.plans.bowling import legal_balls
from crease.plans.common import doubles, for_season

HEADER_REQUIRED = ["match_date", "venue_name", "team1", "team2", "toss_winner", "winner"]


def find_player(wh, pattern: str) -> DataFrame:
    """The current player with the smallest name matching ``pattern``, or no row.

    ``%`` matches any run of characters, ``_`` one character, every other
    character itself with case ignored; the whole name must match.
    """
    matches = (wh.dim_player.where(F.col("is_current"))
               .where(F.col("player_name").rlike(like_to_regex(pattern))))
    return (matches.agg(F.min("player_name").alias("player_name"))
            .where(F.col("player_name").isNotNull()))


def _player_balls(wh, pattern: str, role: str, season: int | None) -> DataFrame:
    """The player's balls in ``role``, with the player's name as ``_player``."""
    player = F.broadcast(find_player(wh, pattern).withColumnRenamed("player_name", "_player"))
    balls = for_season(wh.balls(), season)
    return balls.join(player, balls[role] == player["_player"], "inner")


def player_batting_card(wh, pattern: str, season: int | None = None,
                        with_name: bool = False) -> DataFrame:
    """One player's batting by season; wides count as balls faced.

    ``high_score`` is the most runs off one ball.  ``with_name`` adds the
    player found as ``player_name``.
    """
    card = batting_cards(_player_balls(wh, pattern, "batter", season))
    return (card if with_name else card.drop("player_name")).orderBy(F.col("season").asc_nulls_first())


def batting_cards(balls: DataFrame) -> DataFrame:
    """The batting card of every player in ``_player``, a row per season."""
    per_match = (balls.groupBy("_player", "season", "match_id")
                 .agg(F.sum("batsman_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
                      F.max("batsman_runs").alias("high"),
                      F.count_if("is_boundary_four").alias("fours"),
                      F.count_if("is_boundary_six").alias("sixes")))
    g = (per_match.groupBy("_player", "season")
         .agg(F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("total_runs"),
              F.max("high").cast("int").alias("high_score"), F.sum("balls").alias("_balls"),
              F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes")))
    return doubles(g.select(
        F.col("_player").alias("player_name"), "season", "innings", "total_runs", "high_score",
        ratio(F.col("total_runs"), F.col("_balls"), 2).alias("avg_per_ball"),
        "fours", "sixes", ratio(F.col("total_runs") * 100, F.col("_balls"), 2).alias("strike_rate")))


def player_bowling_card(wh, pattern: str, season: int | None = None,
                        with_name: bool = False) -> DataFrame:
    """One player's bowling by season over legal balls."""
    card = bowling_cards(_player_balls(wh, pattern, "bowler", season))
    return (card if with_name else card.drop("player_name")).orderBy(F.col("season").asc_nulls_first())


def bowling_cards(balls: DataFrame) -> DataFrame:
    """The bowling card of every player in ``_player``, a row per season with a legal ball."""
    per_match = (legal_balls(balls).groupBy("_player", "season", "match_id")
                 .agg(F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("runs"),
                      F.count_if("is_wicket").alias("wkts")))
    g = (per_match.groupBy("_player", "season")
         .agg(F.count(F.lit(1)).alias("matches"), F.sum("balls").alias("balls_bowled"),
              F.sum("runs").alias("runs_given"), F.sum("wkts").alias("wickets")))
    return doubles(g.select(
        F.col("_player").alias("player_name"), "season", "matches", "balls_bowled", "runs_given", "wickets",
        ratio(F.col("runs_given") * 6, F.col("balls_bowled"), 2).alias("economy"),
        ratio(F.col("balls_bowled"), F.col("wickets"), 2).alias("strike_rate")))


def player_scorecard(wh, pattern: str, season: int | None = None) -> DataFrame:
    """Batting and bowling cards of one player in one result, by season.

    ``card`` says which card a row belongs to; columns of the other card
    are null.  The player found is in ``player_name``.
    """
    bat = player_batting_card(wh, pattern, season, True).withColumn("card", F.lit("batting"))
    bowl = player_bowling_card(wh, pattern, season, True).withColumn("card", F.lit("bowling"))
    both = bat.unionByName(bowl, allowMissingColumns=True)
    rest = [c for c in both.columns if c not in ("player_name", "card", "season")]
    return (both.select("player_name", "card", "season", *rest)
            .orderBy("card", F.col("season").asc_nulls_first()))


def match_header(wh, match_id: int) -> DataFrame:
    """One decided match with every name resolved, or no row.

    A match without a winner, or with any of date, venue, teams or toss
    winner unknown, has no header; the player of the match may be missing.
    """
    return match_headers(wh).where(F.col("match_id") == F.lit(match_id).cast("bigint")).drop("match_id")


def match_headers(wh) -> DataFrame:
    """The headers of all matches that have one, by ``match_id``."""
    m = wh.dim_match
    for c in HEADER_REQUIRED:
        m = m.where(F.col(c).isNotNull())
    return m.select(
        "match_id", F.col("match_date").alias("full_date"), "season", "venue_name",
        F.col("venue_city").alias("city"), F.col("team1").alias("team_1"),
        F.col("team2").alias("team_2"), "toss_winner", "toss_decision", "winner",
        "win_by_runs", "win_by_wickets", "player_of_match")


def match_innings(wh, match_id: int) -> DataFrame:
    """The innings lines of one match with a known batting team, by inning."""
    lines = innings_lines(wh).where(F.col("match_id") == F.lit(match_id).cast("bigint"))
    return lines.drop("match_id").orderBy("inning", "batting_team")


def innings_lines(wh) -> DataFrame:
    """The innings lines of all matches, by ``match_id``."""
    return doubles(wh.fact_match_innings.where(F.col("batting_team").isNotNull()).select(
        "match_id", "inning", "batting_team", "total_runs", "total_wickets", "total_overs", "run_rate",
        "powerplay_runs", "middle_runs", "death_runs"))


def match_summary(wh, match_id: int) -> DataFrame:
    """One match's header and its innings lines, one row per innings.

    Header columns repeat on every innings row; a match without a header
    (no result) still lists its innings with null header columns.
    """
    header = match_header(wh, match_id).withColumn("match_id", F.lit(match_id).cast("bigint"))
    lines = match_innings(wh, match_id).withColumn("match_id", F.lit(match_id).cast("bigint"))
    return (lines.join(F.broadcast(header), "match_id", "left")
            .orderBy("inning", "batting_team"))

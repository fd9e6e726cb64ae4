"""The ball fact and the per-innings aggregate.

The ball fact joins every landed ball to its match (an inner join that also
drops balls of unknown matches) and carries season, date and venue, so that
season filters prune partitions of the written fact.  The innings aggregate
is rebuilt from the fact as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import DEATH, MIDDLE, POWERPLAY, as_double, ratio
from crease.operators.dimensions import resolve, resolve_many

FACT_COLUMNS = [
    "match_id", "season", "match_date", "venue_name", "venue_city", "inning",
    "over_num", "ball_num", "batting_team", "bowling_team", "batter", "bowler",
    "non_striker", "batsman_runs", "extra_runs", "total_runs", "is_wide",
    "is_no_ball", "is_bye", "is_leg_bye", "is_boundary_four", "is_boundary_six",
    "is_wicket", "dismissal_kind", "player_dismissed", "fielder", "phase",
]
PLAYER_LOOKUPS, TEAM_LOOKUPS = ["player_dismissed", "fielder"], ["batting_team", "bowling_team"]
VENUE_LOOKUPS = ["venue_name", "venue_city"]
BALL_LOOKUPS = PLAYER_LOOKUPS + TEAM_LOOKUPS + VENUE_LOOKUPS
BALL_POSITION = ["match_id", "inning", "over_num", "ball_num"]
BALLS_AT_ONCE = 400_000
INNINGS_COLUMNS = [
    "match_id", "match_date", "inning", "batting_team", "bowling_team",
    "total_runs", "total_wickets", "total_overs", "powerplay_runs",
    "middle_runs", "death_runs", "extras", "run_rate",
]


def tasks_for(balls: DataFrame, at_once: int | None = None) -> int:
    """How many tasks take ``at_once`` (``BALLS_AT_ONCE``) balls each.

    Spark sizes tasks by the bytes that are moved.  Balls of a match compress
    to a few bytes each but take hundreds when they are sorted, so its tasks
    would hold millions of balls and spill.  Counting reads no ball of a
    Parquet file, only what the file says of itself.  Balls and matches dealt
    out by match to the same number of tasks meet without moving again.
    """
    return max(1, -(-balls.count() // (at_once or BALLS_AT_ONCE)))


def build_fact_deliveries(deliveries: DataFrame, dim_match: DataFrame,
                          dim_team: DataFrame, dim_player: DataFrame,
                          lookups: list[str] = BALL_LOOKUPS) -> DataFrame:
    """Every landed ball of a known match, with names resolved.

    Repeated balls are kept.  Batter, bowler and non-striker are always
    player-dimension names (the dimension is built from those columns of
    every landed ball), so only dismissed player, fielder and the two teams
    need a lookup; each is a left join on the name against the broadcast
    names, so balls move once, to meet their match.  Names outside
    ``lookups`` are left out along with their join.
    """
    match_attrs = dim_match.select("match_id", "season", "match_date",
                                   *[c for c in VENUE_LOOKUPS if c in lookups])
    balls = deliveries.join(match_attrs, "match_id", "inner")
    balls = resolve_many(balls, [c for c in PLAYER_LOOKUPS if c in lookups], dim_player, "player_name")
    balls = resolve_many(balls, [c for c in TEAM_LOOKUPS if c in lookups], dim_team, "team_name")
    return balls.select(*[c for c in FACT_COLUMNS if c in lookups or c not in BALL_LOOKUPS])


INNINGS_KEYS = ["match_id", "match_date", "inning", "batting_team", "bowling_team"]


def innings_sums(balls: DataFrame, keys: list[str] = INNINGS_KEYS) -> DataFrame:
    """Sums per (match, inning, batting team, bowling team), as the balls name the teams."""
    def phase_runs(name):
        return F.sum(F.when(F.col("phase") == name, F.col("total_runs")))

    return balls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("total_runs"),
        F.count_if("is_wicket").alias("total_wickets"), phase_runs(POWERPLAY).alias("powerplay_runs"),
        phase_runs(MIDDLE).alias("middle_runs"), phase_runs(DEATH).alias("death_runs"),
        F.sum("extra_runs").alias("extras"))


def innings_of_landed(deliveries: DataFrame, dim_match: DataFrame, dim_team: DataFrame) -> DataFrame:
    """The innings aggregate straight from landed balls.

    Matches and teams are looked up on the few summed rows of each innings,
    not per ball.
    """
    sums = innings_sums(deliveries, [k for k in INNINGS_KEYS if k != "match_date"])
    sums = sums.join(dim_match.select("match_id", "match_date"), "match_id", "inner")
    return finish_innings(resolve_many(sums, TEAM_LOOKUPS, dim_team, "team_name"))


def build_fact_innings(fact: DataFrame) -> DataFrame:
    """The innings aggregate of the ball fact."""
    return finish_innings(innings_sums(fact))


def finish_innings(sums: DataFrame) -> DataFrame:
    """One row per (match, inning, batting team, bowling team) of the sums.

    Repeated balls count each time.  ``total_overs`` is all balls over six
    (illegal ones included) to 1 decimal and ``run_rate`` six times runs per
    ball to 2 decimals, both exact and kept as decimals here; a phase without
    balls has null runs.  Grouping by match first means the aggregate reuses
    the fact's match partitioning when there is one.
    """
    balls, runs = F.sum("balls"), F.sum("total_runs")
    return (sums.groupBy(*INNINGS_KEYS)
            .agg(runs.alias("total_runs"), ratio(balls, F.lit(6), 1).alias("total_overs"),
                 *[F.sum(c).alias(c) for c in ("total_wickets", "powerplay_runs", "middle_runs", "death_runs", "extras")],
                 ratio(runs * 6, balls, 2).alias("run_rate"))
            .select(*INNINGS_COLUMNS))


def innings_output(innings: DataFrame) -> DataFrame:
    """The innings aggregate with its decimals as doubles, for export."""
    return innings.select(*[as_double(F.col(c)).alias(c) if c in ("total_overs", "run_rate")
                            else F.col(c) for c in INNINGS_COLUMNS])


def with_match_venue(innings: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Innings rows with their match's season, venue name and venue city."""
    attrs = dim_match.select("match_id", "season", "venue_name",
                             F.col("venue_city").alias("city"))
    return innings.join(attrs, "match_id", "inner")


__all__ = ["FACT_COLUMNS", "INNINGS_COLUMNS", "build_fact_deliveries",
           "build_fact_innings", "innings_output", "resolve", "with_match_venue"]

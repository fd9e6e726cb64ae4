"""Venue reports over the innings aggregate.

Innings rows take their venue (name and city) and season from the match
dimension; the innings aggregate has no venue of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import exact_mean
from crease.operators.facts import with_match_venue
from crease.plans.common import doubles, for_season, top

BATTING_PARADISE, BOWLING_FRIENDLY, BALANCED = "Batting Paradise", "Bowling Friendly", "Balanced"


def venue_innings(wh, season: int | None = None) -> DataFrame:
    return for_season(with_match_venue(wh.fact_match_innings, wh.match_rows("venue_name", "venue_city")), season)


def venue_pitch_report(wh, min_matches: int = 5) -> DataFrame:
    """First- against second-innings scoring per venue, with a pitch label.

    The label compares the rounded first-innings mean: above 175 is a
    batting paradise, below 145 bowling friendly, anything else (also no
    first innings) balanced.  ``scoring_diff`` subtracts the rounded means.
    """
    def inning_runs(n):
        return F.when(F.col("inning") == n, F.col("total_runs"))

    g = (venue_innings(wh).groupBy("venue_name", "city")
         .agg(F.count_distinct("match_id").alias("total_matches"),
              exact_mean(inning_runs(1), 1).alias("avg_1st_innings"),
              exact_mean(inning_runs(2), 1).alias("avg_2nd_innings"),
              exact_mean(F.col("powerplay_runs"), 1).alias("avg_pp_runs"),
              exact_mean(F.col("death_runs"), 1).alias("avg_death_runs"),
              exact_mean(F.col("run_rate"), 2, value_scale=2).alias("avg_run_rate"))
         .where(F.col("total_matches") >= min_matches))
    first = F.col("avg_1st_innings")
    label = (F.when(first > 175, BATTING_PARADISE)
             .when(first < 145, BOWLING_FRIENDLY).otherwise(BALANCED))
    out = g.select("venue_name", "city", "total_matches", "avg_1st_innings",
                   "avg_2nd_innings", (first - F.col("avg_2nd_innings")).alias("scoring_diff"),
                   "avg_pp_runs", "avg_death_runs", "avg_run_rate",
                   label.alias("pitch_type_label"))
    return doubles(out.orderBy(first.desc_nulls_first(), "venue_name", "city"))


def venue_scoring(wh, season: int | None = None, min_matches: int = 2,
                  limit: int = 15) -> DataFrame:
    """The highest-scoring venues by mean innings total, every inning counted."""
    g = (venue_innings(wh, season).groupBy("venue_name", "city")
         .agg(F.count_distinct("match_id").alias("total_matches"),
              exact_mean(F.col("total_runs"), 1).alias("avg_score"),
              exact_mean(F.col("run_rate"), 2, value_scale=2).alias("avg_rr"),
              exact_mean(F.col("powerplay_runs"), 1).alias("avg_pp"))
         .where(F.col("total_matches") >= min_matches))
    return doubles(top(g, limit, F.col("avg_score").desc_nulls_last(),
                       F.col("venue_name").asc_nulls_last(), F.col("city").asc_nulls_last()))


def venue_season_cube(wh) -> DataFrame:
    """First-innings scoring by venue and season, each alone, and overall.

    One ``cube`` over (venue, season), the venue being the (name, city)
    pair; ``venue_all`` and ``season_all`` mark the rolled-up rows, so a null
    in the data stays apart from a subtotal.
    """
    inn = (venue_innings(wh).where(F.col("inning") == 1)
           .withColumn("venue", F.struct("venue_name", "city")))
    g = (inn.cube("venue", "season")
         .agg(F.grouping("venue").alias("_gv"), F.grouping("season").alias("_gs"),
              F.count_distinct("match_id").alias("matches"),
              exact_mean(F.col("total_runs"), 1).alias("avg_first_innings"),
              F.max("total_runs").alias("max_first_innings")))
    return doubles(g.select(
        F.col("venue.venue_name").alias("venue_name"), F.col("venue.city").alias("city"),
        "season", (F.col("_gv") == 1).alias("venue_all"), (F.col("_gs") == 1).alias("season_all"),
        "matches", "avg_first_innings", "max_first_innings"))

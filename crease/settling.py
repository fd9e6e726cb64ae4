"""Matches that only the live feed knows, brought into the stored warehouse.

Their balls are added to the ball fact as folders of their own, which the
store's record names.  A later run replaces just these folders, so corrections
reach balls stored before and no landed ball is read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import match_phase
from crease.loading import NATURAL_KEYS, stored_tables
from crease.operators.dimensions import PLAYER_HISTORY, distinct_names, resolve_many, with_empty
from crease.operators.facts import BALL_POSITION, FACT_COLUMNS, PLAYER_LOOKUPS, TEAM_LOOKUPS, build_fact_innings
from crease.sources.store import Store

SETTLED = "settled_folders"


def balls_of_feed(live: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Live balls in the columns of the ball fact, names as the feed has them."""
    extras = {"is_wide": "wides", "is_no_ball": "noballs", "is_bye": "byes", "is_leg_bye": "legbyes"}
    return live.join(dim_match.select("match_id", "season", "match_date", "venue_name", "venue_city"), "match_id").select(
        "*", F.col("over").alias("over_num"), F.col("ball").alias("ball_num"), match_phase(F.col("over")).alias("phase"),
        *[F.coalesce(F.col("extras_type") == kind, F.lit(False)).alias(flag) for flag, kind in extras.items()],
        (F.col("batsman_runs") == 4).alias("is_boundary_four"), (F.col("batsman_runs") == 6).alias("is_boundary_six"),
        (F.coalesce("is_wicket", F.lit(False)) | F.col("player_dismissed").isNotNull()).alias("wicket"),
    ).drop("is_wicket").withColumnRenamed("wicket", "is_wicket").select(*FACT_COLUMNS)


def settle_live_matches(spark: SparkSession, path: str, live: DataFrame) -> DataFrame:
    """Store the live balls of all matches without landed balls; returns these balls as stored.

    New batters, bowlers and non-strikers join the player dimension, and the
    innings of the matches are summed again.  Without a change in the feed
    nothing is written.
    """
    store = Store(spark, path)
    tables, settled = stored_tables(store), store.note(SETTLED) or []
    own = store.read_folders("fact_deliveries", settled).select(*FACT_COLUMNS)
    old_ids = own.select("match_id").distinct()
    landed = tables["fact_match_innings"].select("match_id").distinct().join(old_ids, "match_id", "left_anti")
    balls = balls_of_feed(live.join(landed, "match_id", "left_anti"), tables["dim_match"])

    players = tables["dim_player"].select("player_name").distinct()
    new = distinct_names(balls, ["batter", "bowler", "non_striker"], "player_name").join(players, "player_name", "left_anti")
    try:
        names = store.write("dim_player", with_empty(new.withColumn("is_current", F.lit(True)), PLAYER_HISTORY),
                            sort_by=tuple(NATURAL_KEYS["dim_player"]))
        everyone = players.union(store.staged("dim_player", names).select("player_name"))
        balls = resolve_many(balls, PLAYER_LOOKUPS, everyone, "player_name")
        balls = resolve_many(balls, TEAM_LOOKUPS, tables["dim_team"], "team_name")
        written = store.write("fact_deliveries", balls, "season", tuple(BALL_POSITION))
        found = store.staged("fact_deliveries", written).select(*FACT_COLUMNS)
        if found.exceptAll(own).isEmpty() and own.exceptAll(found).isEmpty():
            store.discard()
            return own
        innings = tables["fact_match_innings"].join(old_ids, "match_id", "left_anti").unionByName(build_fact_innings(found))
        others = [f for f in store.folders("fact_deliveries") if f not in settled]
        published = store.publish({
            "dim_player": store.added("dim_player", names), "fact_match_innings": store.write("fact_match_innings", innings),
            "fact_deliveries": written | {"folders": others + written["folders"]}}, {SETTLED: written["folders"]})
    except BaseException:
        store.discard()
        raise
    return published.read_folders("fact_deliveries", written["folders"]).select(*FACT_COLUMNS)

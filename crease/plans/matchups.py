"""Batting styles against bowling styles, by the profiles that held on the match date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import credited_wicket, ratio
from crease.plans.common import doubles

STYLES = ["batting_style", "bowling_style"]


def profiles_on(players: DataFrame, history: DataFrame) -> DataFrame:
    """players (player_name, match_date) with the styles of the latest version not after midnight UTC of the date.

    Versions and dates of a player are put in one order, where each date takes
    the last version before it; no row meets all versions.
    """
    version = F.struct(*STYLES)
    rows = history.where(F.col("valid_from").isNotNull()).select(
        "player_name", F.unix_micros("valid_from").alias("at"), F.lit(None).cast("date").alias("match_date"), version.alias("version"))
    midnight = F.unix_date("match_date").cast("long") * 86_400_000_000
    dates = players.select("player_name", midnight.alias("at"), "match_date", F.lit(None).cast(rows.schema["version"].dataType).alias("version"))
    before = Window.partitionBy("player_name").orderBy("at", F.col("match_date").isNotNull())
    return (rows.union(dates).withColumn("version", F.last("version", ignorenulls=True).over(before))
            .where(F.col("match_date").isNotNull()).select("player_name", "match_date", "version.*"))


def style_matchups(wh, history: DataFrame) -> DataFrame:
    """Balls, runs and dismissals per season, batting style and bowling style; wides are left out.

    Balls are added up per match and pair of players, where the match's balls
    already are, before any profile is looked up.
    """
    out = credited_wicket(F.col("is_wicket"), F.col("dismissal_kind")) & (F.col("player_dismissed") == F.col("batter"))
    pairs = (wh.distinct_balls("player_dismissed").where(~F.col("is_wide") & F.col("batter").isNotNull() & F.col("bowler").isNotNull())
             .groupBy("season", "match_date", "match_id", "batter", "bowler")
             .agg(F.count("*").alias("balls"), F.sum("batsman_runs").alias("runs"), F.count_if(out).alias("dismissals")))
    players = pairs.select("match_date", F.explode(F.array("batter", "bowler")).alias("player_name")).where(
        F.col("match_date").isNotNull()).distinct()
    styles = profiles_on(players, history)
    for role, style in zip(("batter", "bowler"), STYLES):
        pairs = pairs.join(styles.select(F.col("player_name").alias(role), "match_date", style), [role, "match_date"], "left")
    balls, runs, dismissals = F.sum("balls"), F.sum("runs"), F.sum("dismissals")
    return doubles(pairs.groupBy("season", *STYLES).agg(
        balls.alias("balls"), runs.alias("runs"), dismissals.alias("dismissals"),
        ratio(runs * 100, balls, 2).alias("strike_rate"), ratio(balls, dismissals, 2).alias("balls_per_dismissal")))

"""What was known about both sides before each match, as training data for models that predict winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _earlier(*keys: str):
    """All rows of the same keys with an earlier match date."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("match_date")).rangeBetween(Window.unboundedPreceding, -1)


def match_features(wh) -> DataFrame:
    """Two rows per match, one per side: its record, rest and results against the opponent, and the venue's scoring.

    Only decided matches of earlier dates count, except for the days of rest.
    A match without a venue has no venue mean.
    """
    first_innings = wh.distinct_balls().where(F.col("inning") == 1).groupBy("match_id").agg(F.sum("total_runs").alias("_runs"))
    decided = F.col("winner").isNotNull() & F.col("match_date").isNotNull()
    matches = (wh.match_rows("winner", "toss_winner", "venue_name").join(first_innings, "match_id", "left")
               .withColumn("_counts", decided)
               .withColumn("venue_mean", F.when(F.col("venue_name").isNotNull(), F.avg(F.when(F.col("_counts"), F.col("_runs")))
                                                .over(_earlier("venue_name")))))
    other = F.when(F.col("team_name") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    sides = (matches.withColumn("team_name", F.explode(F.array_distinct(F.array_compact(F.array("team1", "team2")))))
             .withColumns({"opponent": other, "won": F.col("winner") == F.col("team_name")})
             .withColumn("_won", F.col("_counts") & F.col("won")))

    # Wins in the five counted matches up to each one; a later match takes those of the latest before its date.
    last_five = Window.partitionBy("team_name", "_counts").orderBy("match_date", "match_id").rowsBetween(-4, 0)
    sides = sides.withColumn("_five", F.count_if("_won").over(last_five))
    latest = F.max(F.when(F.col("_counts"), F.struct("match_date", "match_id", "_five"))).over(_earlier("team_name"))
    rows = sides.withColumns({
        "played": F.count_if("_counts").over(_earlier("team_name")), "wins": F.count_if("_won").over(_earlier("team_name")),
        "last5_wins": F.coalesce(latest["_five"], F.lit(0)),
        "days_rest": F.date_diff("match_date", F.max("match_date").over(_earlier("team_name"))),
        "met": F.count_if("_counts").over(_earlier("team_name", "opponent")),
        "beaten": F.count_if("_won").over(_earlier("team_name", "opponent"))})
    return (rows.where(F.col("team1") != F.col("team2"))
            .select("match_id", "team_name", "opponent", "match_date", "played", "wins", "last5_wins", "met", "beaten", "days_rest",
                    "venue_mean", (F.col("toss_winner") == F.col("team_name")).alias("won_toss"), "won"))

"""Player form: recent matches against the whole career.

Per batter and match the runs (and the strike rate, rounded) are summed
first; "recent" is the batter's latest ``last_n`` matches by date, a higher
match id being later on the same date.  Career and recent means are two
separate aggregates joined by batter: the recent one is a top-n per group,
which Spark cuts map-side before the shuffle (a window group limit), so a
batter with many matches never needs all of them sorted in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import exact_mean, ratio
from crease.plans.common import doubles, for_season, top

# Form labels: an emoji, then one, two and two spaces before the words.
IN_FORM = "\U0001F525 In Form"
OUT_OF_FORM = "\u2744\ufe0f  Out of Form"
AVERAGE = "\u27a1\ufe0f  Average"


def match_scores(balls: DataFrame) -> DataFrame:
    """Runs, balls and rounded strike rate per (batter, match)."""
    return (balls.where(F.col("batter").isNotNull())
            .groupBy("batter", "match_id", "match_date")
            .agg(F.sum("batsman_runs").alias("match_runs"),
                 F.count(F.lit(1)).alias("match_balls"))
            .withColumn("match_sr", ratio(F.col("match_runs") * 100, F.col("match_balls"), 2)))


def recent(scores: DataFrame, last_n: int) -> DataFrame:
    w = Window.partitionBy("batter").orderBy(F.col("match_date").desc_nulls_last(),
                                             F.col("match_id").desc())
    return scores.withColumn("_recency", F.row_number().over(w)).where(F.col("_recency") <= last_n)


def form_table(balls: DataFrame, last_n: int, with_sr: bool) -> DataFrame:
    scores = match_scores(balls)
    career = scores.groupBy("batter").agg(
        exact_mean(F.col("match_runs"), 2).alias("career_avg"),
        exact_mean(F.col("match_sr"), 2, value_scale=2).alias("career_sr"))
    latest = recent(scores, last_n).groupBy("batter").agg(
        exact_mean(F.col("match_runs"), 2).alias("avg_last_5"),
        exact_mean(F.col("match_sr"), 2, value_scale=2).alias("sr_last_5"))
    t = (latest.join(career, "batter", "inner")
         .withColumnRenamed("batter", "player_name")
         .withColumn("form_delta", F.col("avg_last_5") - F.col("career_avg")))
    if not with_sr:
        t = t.drop("sr_last_5", "career_sr")
    return t


def player_form_index(wh, last_n: int = 5, limit: int = 20) -> DataFrame:
    """Recent against career means with a form label; the top ``limit`` by improvement.

    The label compares rounded means strictly: above 1.2 times the career
    mean is in form, below 0.8 times out of form, otherwise average.
    """
    t = form_table(wh.balls_by_match(), last_n, with_sr=True)
    last, career = F.col("avg_last_5"), F.col("career_avg")
    status = (F.when(last > career * F.lit(Decimal("1.2")), IN_FORM)
              .when(last < career * F.lit(Decimal("0.8")), OUT_OF_FORM).otherwise(AVERAGE))
    t = t.select("player_name", "avg_last_5", "career_avg", "form_delta", "sr_last_5",
                 "career_sr", status.alias("form_status"))
    return doubles(top(t, limit, F.col("form_delta").desc_nulls_last(), "player_name"))


def player_form(wh, season: int | None = None, last_n: int = 5, min_avg: float = 5,
                limit: int = 20) -> DataFrame:
    """Recent against overall means within a season (or overall); top ``limit``.

    With a season, the career mean is that season's mean.  Batters need a
    rounded career mean above ``min_avg``.
    """
    t = form_table(for_season(wh.balls(), season), last_n, with_sr=False)
    t = t.where(F.col("career_avg") > min_avg).select(
        "player_name", "avg_last_5", "career_avg", "form_delta")
    return doubles(top(t, limit, F.col("form_delta").desc_nulls_last(), "player_name"))

"""Players valued by what their balls did to the runs an innings could expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["inning", "legal_balls", "wickets"]


def innings_states(balls: DataFrame) -> DataFrame:
    """Balls with the state before them, the next ball's state and the runs from them to the innings' end."""
    innings = Window.partitionBy("match_id", "inning")
    order = innings.orderBy("over_num", "ball_num")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    legal = ~F.col("is_wide") & ~F.col("is_no_ball")
    return (balls.select("match_id", "over_num", "ball_num", "batter", "bowler", "total_runs", "inning",
                         F.count_if(legal).over(before).alias("legal_balls"), F.count_if("is_wicket").over(before).alias("wickets"),
                         (F.sum("total_runs").over(innings) - F.coalesce(F.sum("total_runs").over(before), F.lit(0))).alias("to_come"))
            .withColumn("state", F.struct(*STATE))
            .withColumns({"next_state": F.lead("state").over(order), "last_state": F.lag("state").over(order)}))


def player_run_values(wh) -> DataFrame:
    """Balls and run value of every batter and bowler in innings 1 and 2 of decided matches.

    A ball is worth its runs plus what the state after it can expect, less
    what the state before it could.  States are as few as an innings is long,
    so the table of expectations is broadcast to the balls.
    """
    decided = wh.match_rows("winner").where(F.col("winner").isNotNull()).select("match_id")
    balls = innings_states(wh.distinct_balls().where(F.col("inning").isin(1, 2)).join(decided, "match_id", "left_semi"))
    # A state only ever grows within an innings, so its balls follow one another.
    expected = (balls.where(~F.col("state").eqNullSafe(F.col("last_state")))
                .groupBy("state").agg(F.avg("to_come").alias("expected")))
    ahead = expected.select(F.col("state").alias("next_state"), F.col("expected").alias("ahead"))
    valued = (balls.join(F.broadcast(expected), "state").join(F.broadcast(ahead), "next_state", "left")
              .withColumn("value", F.coalesce("total_runs", F.lit(0)) + F.coalesce("ahead", F.lit(0.0)) - F.col("expected")))
    roles = F.explode(F.array(*[F.struct(F.col(role).alias("player_name"), F.lit(role).alias("role")) for role in ("batter", "bowler")]))
    value = F.sum("value")
    signed = F.when(F.abs(value) < 1e-9, 0.0).when(F.col("role") == "bowler", -value).otherwise(value)
    return (valued.select("value", roles.alias("p")).select("p.*", "value").where(F.col("player_name").isNotNull())
            .groupBy("player_name", "role").agg(F.count("*").alias("balls"), signed.alias("run_value")))

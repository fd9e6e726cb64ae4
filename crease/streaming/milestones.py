"""Milestones of players in live matches, as the current balls have them.

Worked out for whole matches at a time, so a late or corrected ball moves or
withdraws what was announced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_BOWLED = ["run out", "retired hurt", "obstructing the field"]
MILESTONES = ["match_id", "inning", "player_name", "milestone", "over", "ball", "event_ts"]


def live_milestones(balls: DataFrame) -> DataFrame:
    """Fifties, hundreds, five-wicket hauls and hat-tricks, each at the ball that completes it.

    A hat-trick is three wickets with successive balls of one bowler in an
    innings, wides and no-balls included.
    """
    def spell(player: str):
        return Window.partitionBy("match_id", "inning", player).orderBy("over", "ball")

    def reached(player: str, **conditions) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(condition, name) for name, condition in conditions.items()]))
        return counted.select("match_id", "inning", F.col(player).alias("player_name"), F.explode(names).alias("milestone"),
                              F.struct("over", "ball", "event_ts").alias("at"))

    wicket = F.coalesce(F.col("is_wicket") & ~F.col("dismissal_kind").isin(NOT_BOWLED), F.lit(False)).cast("int")
    counted = balls.withColumn("_wicket", wicket).withColumns({
        "_runs": F.sum("batsman_runs").over(spell("batter")),
        "_wickets": F.sum("_wicket").over(spell("bowler")),
        "_in_a_row": F.sum("_wicket").over(spell("bowler").rowsBetween(-2, 0))})
    found = reached("batter", fifty=F.col("_runs") >= 50, hundred=F.col("_runs") >= 100).union(
        reached("bowler", five_wickets=F.col("_wickets") >= 5, hat_trick=F.col("_in_a_row") == 3))
    return (found.groupBy("match_id", "inning", "player_name", "milestone").agg(F.min("at").alias("at"))
            .select("match_id", "inning", "player_name", "milestone", "at.*"))

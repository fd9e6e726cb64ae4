"""What a match's last landed row changes against its first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["season", "match_date", "city", "venue", "team1", "team2", "toss_winner", "toss_decision", "winner",
            "win_by_runs", "win_by_wickets", "player_of_match"]


def last_landed_matches(matches: DataFrame) -> DataFrame:
    """The row with the largest (src_file, src_line) of every match id."""
    payload = [c for c in matches.columns if c != "match_id"]
    last = F.max_by(F.struct(*payload), F.struct("src_file", "src_line"))
    return matches.groupBy("match_id").agg(last.alias("_r")).select("match_id", "_r.*")


def match_changes(matches: DataFrame) -> DataFrame:
    """One row per match id and column whose value differs between its first and its last landed row.

    Values are compared and given as text; a missing value equals a missing
    one.  Rows landed in between do not count, nor does the order of arrival.
    """
    values = F.struct("src_file", *[F.col(c).cast("string").alias(c) for c in COMPARED])
    place = F.struct("src_file", "src_line")
    ends = matches.groupBy("match_id").agg(F.min_by(values, place).alias("old"), F.max_by(values, place).alias("new"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in COMPARED]))
    return (ends.select("match_id", pairs.alias("c"), F.col("new.src_file").alias("src_file"))
            .select("match_id", "c.*", "src_file")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))

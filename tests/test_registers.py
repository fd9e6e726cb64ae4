"""Register deliveries that arrive one after another, in any order."""

from __future__ import annotations

import datetime as dt

from crease.functions.columns import like_to_regex
from crease.operators import graph, history, learning

TEAM = "team_name string, short_name string, home_city string, home_ground string, founded_year short, updated_at timestamp"
PLAYER = ("player_name string, country string, batting_style string, bowling_style string, player_role string, "
          "dob date, updated_at timestamp")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_later_team_version_wins_whatever_arrives_last(spark):
    dim = spark.createDataFrame([("A",), ("B",)], "team_name string")
    for rows in ([("A", "new", None, None, None, day(9))], [("A", "old", None, None, None, day(2))],
                 [("B", "b", None, None, None, day(1))]):
        dim = history.team_profile_upsert(dim, spark.createDataFrame(rows, TEAM))
    assert {r["team_name"]: r["short_name"] for r in dim.collect()} == {"A": "new", "B": "b"}


def test_player_versions_add_up(spark):
    dim = spark.createDataFrame([("P",), ("Q",)], "player_name string")
    for role, when in (("bat", 5), ("bowl", 2), ("bat", 5)):
        dim = history.player_profile_history(
            dim, spark.createDataFrame([("P", "X", "r", None, role, None, day(when))], PLAYER))
    rows = sorted((r["player_name"], r["player_role"], r["is_current"]) for r in dim.collect() if r["player_role"])
    assert rows == [("P", "bat", True), ("P", "bowl", False)] and dim.count() == 3


def test_rank_is_unfinished_work_if_rounds_run_out(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 3), ("a", "c", 1)], "src string, dst string, weight long")
    try:
        graph.pagerank(spark, edges, max_rounds=2)
    except RuntimeError:
        return
    raise AssertionError("an unfinished ranking was returned")


def test_a_batter_of_one_ball_has_a_profile(spark):
    ball = spark.createDataFrame([("P", 4, True, False, False, "Death")], "batter string, batsman_runs short, "
                                 "is_boundary_four boolean, is_boundary_six boolean, is_wide boolean, phase string")
    assert learning.batter_profiles(ball).count() == 1


def test_pattern_covers_a_closing_newline(spark):
    names = spark.createDataFrame([("Ada",), ("Ada\n",)], "name string")
    assert names.where(names["name"].rlike(like_to_regex("ada"))).count() == 1

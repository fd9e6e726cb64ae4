"""Plan checks: the report plans stay on built-in JVM operators.

No Python evaluation node in any report over the warehouse, no nested-loop
or cartesian join anywhere, filters and column pruning reach the scans.
"""

from __future__ import annotations

import pytest

from crease import jobs

REPORTS = [
    "build_fact_deliveries", "batting_leaderboard", "bowling_leaderboard", "team_performance",
    "head_to_head", "batting_career_progress", "bowling_phase_economy", "toss_impact",
    "player_form_index", "venue_pitch_report", "find_player", "player_batting_card",
    "player_bowling_card", "list_seasons", "top_batters", "top_bowlers", "team_standings",
    "venue_scoring", "player_form", "toss_analysis", "batting_scorecard", "bowling_figures",
    "fall_of_wickets", "partnerships", "innings_progression", "batter_vs_bowler",
    "best_bowling_in_match", "highest_team_totals", "dismissal_breakdown", "season_phase_rollup",
    "team_phase_rates", "player_career_totals", "venue_season_cube", "extras_by_team",
    "chase_outcomes", "check_constraints", "duplicate_match_ids", "duplicate_balls",
    "player_name_variants", "orphan_references", "approx_distinct_batters",
    "approx_innings_score_quantiles", "home_away_record",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_uses_builtin_operators_only(spark, small, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_projection_reaches_the_scan(spark, small):
    plan = plan_of(jobs.team_performance_job(spark, small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert all("batsman_runs" not in line for line in schemas)


def test_season_filter_reaches_the_match_scan(spark, small):
    plan = plan_of(jobs.team_standings_job(spark, small, season=2019))
    assert "season" in plan and "Filter" in plan


def test_fact_is_the_same_when_every_join_is_shuffled(spark, small):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    broadcast = sorted(map(tuple, jobs.build_fact_deliveries_job(spark, small).collect()),
                       key=str)
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.build_fact_deliveries_job(spark, small)
        plan = plan_of(df)
        shuffled = sorted(map(tuple, df.collect()), key=str)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert shuffled == broadcast


@pytest.mark.parametrize("name", ["build_fact_deliveries", "check_constraints", "batting_scorecard", "batter_vs_bowler"])
def test_name_lookups_move_no_balls(spark, small, name):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_of(getattr(jobs, f"{name}_job")(spark, small))
    finally:
        spark.conf.set(key, before)
    joins = [line for line in plan.splitlines() if "Join" in line and "_name_key" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("name", ["duplicate_balls", "player_run_values"])
def test_balls_are_dealt_out_by_match_only(spark, small, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, small))
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(match_id" in line for line in moves)
    assert not any("over_num#" in line or ("player_name#" in line and "state#" in line) for line in moves)


def test_style_matchups_add_up_balls_where_they_are(spark, small):
    plan = plan_of(jobs.style_matchups_job(spark, small))
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(season" in line]
    assert not any("batter#" in line for line in moves)


@pytest.mark.parametrize("name", ["innings_progression", "check_constraints", "player_form_index", "batting_scorecard", "batter_vs_bowler", "match_features"])
def test_tasks_hold_a_number_of_balls_not_of_bytes(spark, small, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, small))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan

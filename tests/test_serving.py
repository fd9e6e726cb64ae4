"""Stored report tables and SQL functions over the stored warehouse."""

from __future__ import annotations

import json
import os

import pytest

from crease import jobs, loading, serving
from crease.plans import cards
from crease.session import work_dir
from crease.sources.store import Store
from crease.warehouse import landed_table, warehouse_from_landing
from tests.conftest import rows_of


def test_reports_follow_loads_season_by_season(spark, small, tmp_path):
    path = str(tmp_path / "warehouse")
    landed = landed_table(spark, small, "matches_raw"), landed_table(spark, small, "deliveries_raw")
    loading.load_batch(spark, *landed, path, loading.landing_folder() < "2020")
    first = serving.refresh_reports(spark, path)
    kept = set(Store(spark, path).folders("batting_leaderboard"))
    assert serving.refresh_reports(spark, path) == [] and len(first) > 5
    loading.load_batch(spark, *landed, path)
    later = serving.refresh_reports(spark, path)
    assert later and not set(later) & {f"season={y}" for y in range(2008, 2019)}
    store = Store(spark, path)
    assert {f for f in kept if f.rsplit("/", 1)[-1] not in later} <= set(store.folders("batting_leaderboard"))
    wh = loading.open_warehouse(spark, path)
    for report, build in (serving.BY_SEASON | serving.WHOLE).items():
        want = build(wh)
        assert rows_of(store.read(report).select(*want.columns).collect()) == rows_of(want.collect())


def test_a_stopped_refresh_changes_no_report(spark, small, tmp_path, monkeypatch):
    path = str(tmp_path / "warehouse")
    loading.load_batch(spark, landed_table(spark, small, "matches_raw"), landed_table(spark, small, "deliveries_raw"), path)
    version = Store(spark, path).version
    monkeypatch.setitem(serving.WHOLE, "head_to_head", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        serving.refresh_reports(spark, path)
    assert Store(spark, path).version == version


def test_a_player_card_in_sql_broadcasts_the_player_not_the_balls(spark, small):
    jobs.sql_report_functions_job(spark, small)
    for card in ("player_batting_card", "player_bowling_card"):
        plan = spark.sql(f"SELECT * FROM {card}('%a%')")._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "HashJoin" in line and "min(player_name)" in line]
        assert joins and all("BuildRight" in line for line in joins)


def test_sql_functions_equal_the_reports(spark, small):
    counts = {r.function_name: r["rows"] for r in jobs.sql_report_functions_job(spark, small).collect()}
    wh = warehouse_from_landing(spark, small)
    first = wh.dim_match.agg({"match_id": "min"}).first()[0]
    name = wh.balls().agg({"batter": "max"}).first()[0]
    for call, want in ((f"player_batting_card('{name.upper()}')", cards.player_batting_card(wh, name)), ("player_batting_card('%A%')", cards.player_batting_card(wh, "%a%")),
                       ("player_batting_card('_%e%', 2015)", cards.player_batting_card(wh, "_%E%", 2015)),
                       ("player_bowling_card('%a%', NULL)", cards.player_bowling_card(wh, "%a%")),
                       ("player_bowling_card('%.%')", cards.player_bowling_card(wh, "%.%")),
                       (f"match_header({first})", cards.match_header(wh, first)),
                       (f"match_innings({first})", cards.match_innings(wh, first)), ("match_innings(-5)", cards.match_innings(wh, -5))):
        got = spark.sql(f"SELECT * FROM {call}")
        assert got.columns == want.columns and rows_of(got.collect()) == rows_of(want.collect())
    assert counts["player_batting_card"] == cards.player_batting_card(wh, "%a%").count()
    assert spark.sql(f"SELECT * FROM player_batting_card('{name}')").count() > 0


def test_a_season_argument_prunes_folders(spark, small):
    jobs.sql_report_functions_job(spark, small)
    plan = spark.sql("SELECT * FROM player_batting_card('%a%', 2015)")._jdf.queryExecution().executedPlan().toString()
    assert "= 2015)]" in plan[plan.index("PartitionFilters"):].split("PushedFilters")[0] + "]"
    # The player is joined to the balls, below every sum.
    assert plan.rindex("sum(batsman_runs") < plan.index("Join [batter")


def test_names_answer_in_sql_and_the_export_holds_records(spark, small):
    names = {r["name"]: r["rows"] for r in jobs.register_sql_views_job(spark, small).collect()}
    assert len(names) == 11 and names["fact_deliveries"] == spark.sql("SELECT * FROM fact_deliveries").count()
    written = {r.report: r["rows"] for r in jobs.dashboard_refresh_export_job(spark, small).collect()}
    folder = os.path.join(work_dir(spark, "dashboard", jobs.landing_key(small), "all"), "top_batters")
    lines = [json.loads(x) for f in os.listdir(folder) if f.startswith("part-") for x in open(os.path.join(folder, f))]
    assert len(lines) == written["top_batters"] == jobs.top_batters_job(spark, small).count()
    assert len(written) == 7 and {"season", "player_name"} <= set(lines[0])


def test_scorecard_and_summary_join_their_parts(spark, small):
    card = jobs.player_scorecard_job(spark, small).collect()
    assert sum(r.card == "batting" for r in card) == jobs.player_batting_card_job(spark, small).count()
    assert sum(r.card == "bowling" for r in card) == jobs.player_bowling_card_job(spark, small).count()
    lines = jobs.match_summary_job(spark, small)
    assert rows_of(lines.select(*jobs.match_innings_job(spark, small).columns).collect()) == rows_of(jobs.match_innings_job(spark, small).collect())

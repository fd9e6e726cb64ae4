"""Loading: validation before writing, idempotent reruns, resumption, aliases."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crease import loading
from crease.operators.quality import check_constraints
from crease.sources.landing import read_matches
from crease.sources.store import Store
from crease.warehouse import Warehouse, landed_table, warehouse_from_landing
from crease.plans import batting
from tests.conftest import data_dir, rows_of


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="crease-wh-")


def _landed(spark, folder):
    return landed_table(spark, folder, "matches_raw"), landed_table(spark, folder, "deliveries_raw")


def counts(spark, path):
    return {r["table_name"]: r["rows"] for r in loading.table_counts(spark, path).collect()}


def test_load_writes_what_the_plans_build_and_rerun_adds_nothing(spark, small):
    path = _fresh()
    matches, balls = _landed(spark, small)
    first = loading.load_batch(spark, matches, balls, path)
    wh = warehouse_from_landing(spark, small)
    want = {t: df.count() for t, df in wh.tables().items()}
    assert counts(spark, path) == want
    assert first.rows_written["fact_deliveries"] == want["fact_deliveries"]
    assert first.rows_read["deliveries"] - first.rows_dropped["deliveries"] == want["fact_deliveries"]
    again = loading.load_batch(spark, matches, balls, path)
    assert again.rows_written == {}
    assert counts(spark, path) == want


def everything(spark, path, version=None):
    """All rows of the seven tables."""
    wh = loading.open_warehouse(spark, path, version)
    return {t: rows_of(df.collect()) for t, df in wh.tables().items()}


MATCHES = "id long, season string, date string, venue string, team1 string, team2 string, src_file string, src_line long"
BALLS = ("match_id long, inning int, over int, ball int, batting_team string, bowling_team string, batter string, "
         "bowler string, non_striker string, batsman_runs int, extra_runs int, total_runs int, src_file string")


def made_up(spark, matches, balls):
    """Made-up landing rows: (id, year, file) and (match id, ball, file)."""
    return (spark.createDataFrame([(i, str(y), f"{y}-04-01", f"V{i}", "A", "B", f, 2) for i, y, f in matches], MATCHES),
            spark.createDataFrame([(i, 1, 0, b, "A", "B", f"P{b}", "Q", "R", 1, 0, 1, f) for i, b, f in balls], BALLS))


def test_a_stop_between_any_two_writes_leaves_the_version_before(spark, monkeypatch):
    first = made_up(spark, [(1, 2010, "a/1/m")], [(1, 1, "a/1/b"), (1, 2, "a/1/b")])
    later = made_up(spark, [(1, 2010, "a/1/m"), (2, 2011, "a/2/m")], [(1, 1, "a/1/b"), (1, 2, "a/1/b"), (2, 1, "a/2/b")])
    whole, path = _fresh(), _fresh()
    for landed in (first, later):
        loading.load_batch(spark, *landed, whole)
    loading.load_batch(spark, *first, path)
    before, write, publish = everything(spark, path), Store.write, Store.publish
    for stop in (0, 3, 7):
        left = [stop]

        def stopping(self, *args, **kwargs):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return write(self, *args, **kwargs)

        monkeypatch.setattr(Store, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            loading.load_batch(spark, *later, path)
        assert everything(spark, path) == before
    monkeypatch.setattr(Store, "write", write)
    monkeypatch.setattr(Store, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loading.load_batch(spark, *later, path)
    assert everything(spark, path) == before
    monkeypatch.setattr(Store, "publish", publish)
    loading.load_batch(spark, *later, path)
    assert everything(spark, path) == everything(spark, whole) != before


def test_a_later_file_adds_no_ball_to_a_loaded_match(spark):
    path = _fresh()
    loading.load_batch(spark, *made_up(spark, [(1, 2010, "a/1/m")], [(1, 1, "a/1/b")]), path)
    loading.load_batch(spark, *made_up(spark, [(2, 2010, "a/2/m")], [(1, 2, "a/2/b"), (2, 1, "a/2/b"), (3, 1, "a/2/b")]), path)
    assert rows_of(loading.open_warehouse(spark, path).balls().select("match_id", "ball_num").collect()) == [(1, 1), (2, 1)]


def test_versions_stay_and_can_be_restored(spark):
    path = _fresh()
    landed = made_up(spark, [(1, 2010, "a/1/m"), (2, 2011, "a/2/m")], [(1, 1, "a/1/b"), (2, 1, "a/2/b"), (2, 2, "c/b")])
    loading.load_by_folder(spark, *landed, path)
    loading.load_by_folder(spark, *landed, path)  # nothing new, so no version
    counts_of = {(r.version, r.table_name): r["rows"] for r in loading.version_counts(spark, path).collect()}
    assert [counts_of[v, "fact_deliveries"] for v in (1, 2, 3)] == [0, 1, 2] and len(counts_of) == 21
    second = everything(spark, path, 2)
    with pytest.raises(RuntimeError, match="another writer"):
        Store(spark, path, 2).publish({})
    assert Store(spark, path).restore(2).version == 4
    assert everything(spark, path) == second


def test_written_warehouse_answers_like_the_planned_one(spark, small):
    path = _fresh()
    loading.load_batch(spark, *_landed(spark, small), path)
    stored = Warehouse.open(spark, path)
    planned = warehouse_from_landing(spark, small)
    assert rows_of(batting.batting_leaderboard(stored).collect()) == \
        rows_of(batting.batting_leaderboard(planned).collect())

    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert shape(stored.fact_deliveries) == shape(planned.fact_deliveries)


def test_season_filter_prunes_written_fact_partitions(spark, small):
    path = _fresh()
    loading.load_batch(spark, *_landed(spark, small), path)
    stored = Warehouse.open(spark, path)
    season = stored.dim_match.agg(F.min("season")).collect()[0][0]
    plan = batting.batting_leaderboard(stored, season)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan or "PartitionFilters: [" in plan
    assert "season" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_violations_refuse_the_load(spark):
    folder = tempfile.mkdtemp(prefix="crease-bad-")
    # Made-up landing rows: a team name longer than the 100-character limit.
    long_team = "T" * 101
    with open(os.path.join(folder, "matches_raw.csv"), "w") as f:
        f.write("id,season,date,city,venue,team1,team2,toss_winner,toss_decision,winner,"
                "win_by_runs,win_by_wickets,player_of_match\n"
                f"1,2010,2010-04-01,Town,Park,{long_team},B,B,bat,B,0,3,P\n")
    with open(os.path.join(folder, "deliveries_raw.csv"), "w") as f:
        f.write("match_id,inning,over,ball,batting_team,bowling_team,batter,bowler,non_striker,"
                "batsman_runs,extra_runs,total_runs\n"
                f"1,1,0,1,B,{long_team},P,Q,R,1,0,1\n")
    path = _fresh()
    with pytest.raises(loading.ConstraintViolation, match="length:team_name"):
        loading.load_batch(spark, *_landed(spark, folder), path)
    assert all(df is None for df in loading.open_tables(spark, path).values())


def test_check_constraints_is_clean_on_landed_data(spark, medium):
    rows = check_constraints(warehouse_from_landing(spark, medium)).collect()
    assert len(rows) == 57 and all(r["violations"] == 0 for r in rows)
    assert len({(r["table_name"], r["rule"]) for r in rows}) == len(rows)


def test_references_are_checked_without_moving_them(spark):
    # Made-up rows: 30 balls of two matches; the dimensions then lose a player, a team, a date and a match.
    matches = spark.createDataFrame(
        [(i, "2010", f"2010-04-0{i}", "Town", "Park", "A", "B", "A", "bat", "B", 0, 3, "P") for i in (1, 2)],
        "id long, season string, date string, city string, venue string, team1 string, team2 string, toss_winner string, "
        "toss_decision string, winner string, win_by_runs int, win_by_wickets int, player_of_match string")
    balls = spark.createDataFrame(
        [(1 + (i >= 20), 1, i // 6, i % 6, "A", "B", "P" if i % 3 else "Q", "R", "Q", 1, 0, 1) for i in range(30)],
        "match_id long, inning int, over int, ball int, batting_team string, bowling_team string, batter string, bowler string, "
        "non_striker string, batsman_runs int, extra_runs int, total_runs int")
    tables = Warehouse.from_landed(matches, balls).tables()
    tables |= {"dim_player": tables["dim_player"].where("player_name != 'Q'"), "dim_team": tables["dim_team"].where("team_name != 'A'"),
               "dim_date": tables["dim_date"].where("day_of_month != 2")}
    lacking = tables | {"dim_match": tables["dim_match"].where("match_id != 2")}
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        checked = check_constraints(Warehouse(**lacking))
        plan = checked._jdf.queryExecution().executedPlan().toString()
        found = {(r["table_name"], r["rule"]): r["violations"] for r in checked.collect() if r["violations"]}
    finally:
        spark.conf.set(key, before)
    assert found == {
        ("fact_deliveries", "fk:batter"): 10, ("fact_deliveries", "fk:non_striker"): 30, ("fact_deliveries", "fk:batting_team"): 30,
        ("fact_deliveries", "fk:match_date"): 10, ("fact_deliveries", "fk:match_id"): 10, ("fact_match_innings", "fk:match_id"): 1,
        ("fact_match_innings", "fk:match_date"): 1, ("fact_match_innings", "fk:batting_team"): 2,
        ("dim_match", "fk:team1"): 1, ("dim_match", "fk:toss_winner"): 1}
    moved = [line for line in plan.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert moved and all("match_id#" in line or "venue#" in line for line in moved)


def test_aliases_and_shuffled_columns_read_the_same(spark):
    folder = tempfile.mkdtemp(prefix="crease-alias-")
    # Made-up rows, once with the usual names and once with aliases in another order.
    plain = ("match_id,inning,over,ball,batting_team,bowling_team,batter,bowler,non_striker,"
             "batsman_runs,extra_runs,total_runs,wides,noballs,byes,legbyes,is_wicket,"
             "player_dismissed,dismissal_kind,fielder\n"
             "7,1,0,1,A,B,Xa,Yb,Zc,0,1,1,1,,,,0,NA,NA,NA\n"
             "7,1,0,2,A,B,Xa,Yb,Zc,4,0,4,,,,,1,Xa,caught,Wd\n")
    aliased = ("fielder,dismissal_kind,player_dismissed,is_wicket,legbye_runs,bye_runs,noball_runs,"
               "wide_runs,total_runs,extras,batter_runs,non_striker,bowler,batsman,bowling_team,"
               "batting_team,ball,over,inning,id\n"
               "NA,NA,NA,0,,,,1,1,1,0,Zc,Yb,Xa,B,A,1,0,1,7\n"
               "Wd,caught,Xa,1,,,,,4,0,4,Zc,Yb,Xa,B,A,2,0,1,7\n")
    paths = []
    for name, text in (("plain.csv", plain), ("aliased.csv", aliased)):
        p = os.path.join(folder, name)
        with open(p, "w") as f:
            f.write(text)
        paths.append(p)
    from crease.sources.landing import read_deliveries_at
    a, b = (read_deliveries_at(spark, p).drop("src_file").collect() for p in paths)
    assert rows_of(a) == rows_of(b)
    assert [r["is_wide"] for r in sorted(a, key=lambda r: r["ball_num"])] == [True, False]


def test_bad_date_is_an_error_not_a_null(spark):
    df = spark.createDataFrame([(1, "2010", "2010-13-45", "V", "A", "B", "src", 2)],
                               "id long, season string, date string, venue string, team1 string, "
                               "team2 string, src_file string, src_line long")
    with pytest.raises(Exception):
        read_matches(df).collect()


def test_data_dir_points_at_test_tables():
    assert os.path.exists(os.path.join(data_dir("sf0.001"), "matches_raw.parquet"))


def test_load_sorts_a_bounded_number_of_balls_per_task(spark, monkeypatch):
    monkeypatch.setattr(loading, "BALLS_WRITTEN_AT_ONCE", 20, raising=False)
    path = _fresh()
    loading.load_batch(spark, *made_up(spark, [(i, 2011, "m") for i in range(100)],
                                       [(i, b, "b") for i in range(100) for b in range(4)]), path)
    files = Store(spark, path).read("fact_deliveries").groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 400
    assert max(f["count"] for f in files) <= 60

"""The live feed over restarts, resends, corrections and matches that land late, on made-up events."""

from __future__ import annotations

import datetime as dt

from crease import loading, settling
from crease.operators import learning
from crease.sources.store import Store
from crease.streaming import chances, live, milestones
from tests.test_loading import made_up

FEED = ("event_id long, match_id long, inning short, over short, ball short, revision short, batting_team string, "
        "bowling_team string, batter string, bowler string, non_striker string, batsman_runs short, extra_runs short, "
        "total_runs short, extras_type string, is_wicket boolean, player_dismissed string, dismissal_kind string, "
        "fielder string, event_ts timestamp, received_ts timestamp")


def event(i, match, ball, runs, revision=1, batter="New", minute=0):
    at = dt.datetime(2026, 3, 1, 12, minute)
    return (i, match, 1, 0, ball, revision, "A", "B", batter, "Q", "R", runs, 0, runs, None, False, None, None, None, at, at)


def test_feed_and_warehouse_follow_corrections(spark, tmp_path):
    feed, tables, checkpoint, path = (str(tmp_path / n) for n in ("feed", "tables", "checkpoint", "warehouse"))
    matches, balls = made_up(spark, [(1, 2026, "a/1/m"), (2, 2026, "a/1/m")], [(2, 1, "a/1/b")])
    loading.load_batch(spark, matches, balls, path)

    def arrive(*events):
        spark.createDataFrame(events, FEED).coalesce(1).write.mode("append").parquet(feed)

    def run(known):
        live.run_ball_upsert(spark, feed, spark.createDataFrame([(i,) for i in known], "match_id long"), tables, checkpoint)
        got = {(r.match_id, r.ball): r.batsman_runs for r in live.current_balls(spark, tables).collect()}
        return got, {r.event_id: r.reason for r in live.quarantined_events(spark, tables).collect()}

    arrive(event(1, 1, 1, 4), event(2, 1, 2, 1), event(2, 1, 2, 1), event(3, 9, 1, 6), event(4, 1, 3, -1), event(5, 1, 3, 0, batter=None),
           event(6, 2, 1, 3))
    assert run([1, 2]) == ({(1, 1): 4, (1, 2): 1, (2, 1): 3}, {3: "unknown_match", 4: "negative_runs", 5: "missing_player"})
    version = Store(spark, tables).version
    run([1, 2])
    assert Store(spark, tables).version == version

    # Match 2 has landed balls, so only match 1 is settled.
    settled = settling.settle_live_matches(spark, path, live.current_balls(spark, tables))
    assert sorted((r.match_id, r.ball_num, r.batsman_runs, r.is_boundary_four, r.season) for r in settled.collect()) == [
        (1, 1, 4, True, 2026), (1, 2, 1, False, 2026)]
    version = Store(spark, path).version
    settling.settle_live_matches(spark, path, live.current_balls(spark, tables))
    assert Store(spark, path).version == version

    # A correction, a resend and a match that has landed since.
    arrive(event(7, 1, 1, 2, revision=2, minute=9), event(2, 1, 2, 1, minute=9))
    assert run([1, 2, 9]) == ({(1, 1): 2, (1, 2): 1, (2, 1): 3, (9, 1): 6}, {4: "negative_runs", 5: "missing_player"})
    settling.settle_live_matches(spark, path, live.current_balls(spark, tables))
    wh = loading.open_warehouse(spark, path)
    assert sorted((r.match_id, r.ball_num, r.batsman_runs) for r in wh.fact_deliveries.collect()) == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]
    assert {r.match_id: r.total_runs for r in wh.fact_match_innings.collect()} == {1: 3, 2: 1}
    assert sorted(r.player_name for r in wh.dim_player.collect()) == ["New", "P1", "Q", "R"]


def ball(i, inning, number, runs, revision=1, extras=None, out=None, minute=0):
    """A made-up event of match 1; six balls make an over."""
    row = list(event(i, 1, number % 6 + 1, runs, revision, batter="X", minute=minute))
    row[2:4], row[14:18] = [inning, number // 6], [extras, out is not None, "X" if out else None, out]
    return tuple(row)


def test_chances_and_milestones_follow_corrections(spark, tmp_path):
    feed, tables, checkpoint = (str(tmp_path / n) for n in ("feed", "tables", "checkpoint"))
    weights = {"runs_needed": -0.5, "balls_left": 0.0, "wickets_left": 0.1, "pressure": 0.0, "reached": 2.0, "intercept": 0.0}
    derived = {"chances": lambda balls: chances.live_win_probability(balls, weights), "milestones": milestones.live_milestones}
    ids = spark.createDataFrame([(1,)], "match_id long")

    def run(*events):
        spark.createDataFrame(events, FEED).coalesce(1).write.mode("append").parquet(feed)
        live.run_ball_upsert(spark, feed, ids, tables, checkpoint, derived=derived)
        store = Store(spark, tables)
        states = store.read("chances").orderBy("over", "ball").collect()
        return ([(r.runs_needed, r.balls_left, r.wickets_left) for r in states], [r.win_probability for r in states],
                {(r.inning, r.player_name, r.milestone): (r.over, r.ball) for r in store.read("milestones").collect()})

    # X makes 54 in nine sixes; Q takes three wickets in a row, the last off a wide, and a run-out says nothing.
    first = [ball(i, 1, i, 6) for i in range(9)]
    second = [ball(20, 2, 0, 4), ball(21, 2, 1, 0, out="bowled"), ball(22, 2, 2, 0, out="caught"), ball(23, 2, 3, 1, extras="wides", out="stumped"),
              ball(24, 2, 4, 0, out="run out")]
    states, odds, reached = run(*first, *second)
    assert states == [(51, 119, 10), (51, 118, 9), (51, 117, 8), (50, 117, 7), (50, 116, 6)]
    assert reached == {(1, "X", "fifty"): (1, 3), (2, "Q", "hat_trick"): (0, 4)}
    assert all(0 < p < 1 for p in odds) and odds[0] > odds[2]

    # The first six was a four, and so was the last; the second wicket was none.
    states, new_odds, reached = run(ball(30, 1, 0, 3, revision=2, minute=9), ball(31, 1, 8, 4, revision=2, minute=9), ball(32, 2, 2, 0, revision=2, minute=9))
    assert states == [(46, 119, 10), (46, 118, 9), (46, 117, 9), (45, 117, 8), (45, 116, 7)]
    assert reached == {} and new_odds[0] > odds[0]


def test_the_chance_is_learned_from_outcomes(spark):
    """Made-up chases: few runs needed are won, many are lost."""
    rows = [(float(n), float(b), 5.0, float(n < b)) for n in range(5, 100, 5) for b in range(10, 100, 10)]
    states = spark.createDataFrame(rows, "runs_needed double, balls_left double, wickets_left double, label double")
    weights = learning.fit_chase_chance(states)
    scored = states.withColumn("chance", learning.chase_chance(weights)).collect()
    assert sum((r.chance - r.label) ** 2 for r in scored) / len(scored) < 0.05
    even = learning.fit_chase_chance(states.limit(0))
    assert {r.chance for r in states.withColumn("chance", learning.chase_chance(even)).collect()} == {0.5}

"""Graph, sketch and model jobs against brute force and held-out checks.

Graph jobs are compared with plain Python computations on the same edges
(small enough to collect in a test); sketches with exact DuckDB counts
within their stated error; models with held-out accuracy.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from crease import jobs
from crease.operators import graph
from tests.conftest import data_dir


def python_pagerank(edges, damping=0.85, rounds=2000):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    n = len(nodes)
    out = {v: 0.0 for v in nodes}
    for s, _, w in edges:
        out[s] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for s, d, w in edges:
            new[d] += damping * rank[s] * w / out[s]
        if max(abs(new[v] - rank[v]) for v in nodes) < 1e-15:
            rank = new
            break
        rank = new
    return rank


def test_pagerank_matches_power_iteration_on_small_graph(spark):
    # A made-up weighted graph with a dangling node (d) and a cycle.
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("e", "d", 1), ("c", "d", 4)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in graph.pagerank(spark, df).collect()}
    want = python_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-8)


def test_pagerank_rounds_do_not_move_the_edges(spark, monkeypatch):
    """With Spark's own broadcasts off, a round joins by moving rows only to bring nodes' old and new ranks together."""
    plans, keep = [], graph._Rounds.keep

    def recorded(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)

    monkeypatch.setattr(graph._Rounds, "keep", recorded)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        graph.pagerank(spark, spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("c", "a", 2)], "src string, dst string, weight long"))
    finally:
        spark.conf.set(key, before)
    assert plans
    assert max(plan.count("SortMergeJoin") for plan in plans) == 1


def test_dismissal_pagerank_on_landed_data(spark):
    landing = data_dir("sf0.001")
    got = {r["player_name"]: r for r in jobs.dismissal_pagerank_job(spark, landing).collect()}
    wh = jobs._wh(spark, landing)
    edges = [(r["src"], r["dst"], r["weight"])
             for r in graph.dismissal_edges(wh.distinct_balls("player_dismissed")).collect()]
    want = python_pagerank(edges)
    assert set(got) == set(want)
    for v in want:
        assert got[v]["rank"] == pytest.approx(want[v], abs=1e-8)
    assert sum(r["wickets_taken"] for r in got.values()) == sum(w for _, _, w in edges)


def python_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_on_a_chain_and_islands(spark):
    # Made-up names: a long chain (needs several rounds) and two islands.
    chain = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(20)]
    pairs = chain + [("x", "y"), ("z", "z")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: r["component"] for r in graph.connected_components(spark, df).collect()}
    want = python_components(pairs)
    assert got == {v: c for v, (c, _) in want.items()}


def test_teammate_components_on_landed_data(spark):
    landing = data_dir("sf0.001")
    got = {r["player_name"]: (r["component"], r["component_size"])
           for r in jobs.teammate_components_job(spark, landing).collect()}
    wh = jobs._wh(spark, landing)
    pairs = [(r["batter"], r["non_striker"]) for r in wh.fact_deliveries
             .where("batter IS NOT NULL AND non_striker IS NOT NULL")
             .select("batter", "non_striker").distinct().collect()]
    assert got == python_components(pairs)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("matches_raw", "deliveries_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    from crease.sqlspec import PRELUDES
    return con.execute(PRELUDES["-- uses: warehouse"].read_text() + sql).fetchall()


def test_approx_distinct_batters_within_five_percent(spark):
    landing = data_dir("sf0.01")
    got = {r["season"]: r for r in jobs.approx_distinct_batters_job(spark, landing).collect()}
    exact = dict(((s, (d, n)) for s, d, n in _duck(
        landing, "SELECT season, count(DISTINCT batter), count(*) FROM fact GROUP BY season")))
    assert set(got) == set(exact)
    for s, (d, n) in exact.items():
        assert got[s]["balls"] == n
        assert abs(got[s]["distinct_batters"] - d) <= 0.05 * d


def test_approx_quantiles_bracket_the_rank(spark):
    landing = data_dir("sf0.01")
    totals = {}
    for venue, city, runs in _duck(landing, """
            SELECT dm.venue_name, dm.venue_city, i.total_runs FROM innings i JOIN dim_match dm
            USING (match_id) WHERE i.inning = 1"""):
        totals.setdefault((venue, city), []).append(runs)
    for r in jobs.approx_innings_score_quantiles_job(spark, landing).collect():
        values = totals[(r["venue_name"], r["city"])]
        assert r["innings"] == len(values)
        slack = max(1, 0.01 * len(values))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            at_or_below = sum(1 for x in values if x is not None and x <= v)
            below = sum(1 for x in values if x is not None and x < v)
            assert below - slack <= q * len(values) <= at_or_below + slack


def test_frequent_batters_threshold(spark):
    landing = data_dir("sf0.01")
    got = {r["batter"]: r["est_balls"] for r in jobs.approx_frequent_batters_job(spark, landing).collect()}
    rows = _duck(landing, "SELECT batter, count(*) FROM fact WHERE batter IS NOT NULL GROUP BY batter")
    total = _duck(landing, "SELECT count(*) FROM fact")[0][0]
    for batter, n in rows:
        if n >= 0.001 * total:
            assert abs(got[batter] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert batter not in got


def test_win_probability_beats_base_rate_on_held_out_matches(spark):
    out = jobs.win_probability_model_job(spark, data_dir("sf0.01"))
    test = out.where("split = 'test'").select("win_probability", "chaser_won").collect()
    assert test
    correct = sum(1 for r in test if (r["win_probability"] >= 0.5) == r["chaser_won"])
    base = max(sum(r["chaser_won"] for r in test), sum(not r["chaser_won"] for r in test))
    assert correct / len(test) > base / len(test)
    assert all(0.0 <= r["win_probability"] <= 1.0 for r in test)


def test_first_innings_projection_beats_run_rate_extrapolation(spark):
    out = jobs.first_innings_projection_job(spark, data_dir("sf0.01"))
    test = out.where("split = 'test' AND over_num BETWEEN 5 AND 15").collect()
    assert test
    model_err = sum(abs(r["projected_total"] - r["final_total"]) for r in test) / len(test)
    naive_err = sum(abs(r["score"] / (r["over_num"] + 1) * 20 - r["final_total"]) for r in test) / len(test)
    assert model_err < naive_err


def test_batter_styles_cover_every_qualified_batter(spark):
    out = jobs.batter_style_clusters_job(spark, data_dir("sf0.01")).collect()
    assert out
    assert {r["style"] for r in out} <= set(range(4))
    assert len({r["batter"] for r in out}) == len(out)
    balls = jobs.read_deliveries_job(spark, data_dir("sf0.01"))
    known = jobs.build_fact_deliveries_job(spark, data_dir("sf0.01")).select("batter").distinct().count()
    assert len(out) == known <= balls.select("batter").distinct().count()

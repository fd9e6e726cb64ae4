"""Match corrections reach the stored match, its balls and its innings, on made-up matches."""

from __future__ import annotations

from crease import corrections, loading, settling
from crease.sources.landing import read_matches
from crease.sources.store import Store
from crease.streaming import live
from tests.test_live import FEED, event
from tests.test_loading import everything, made_up


def test_a_corrected_match_moves_with_its_balls(spark, tmp_path):
    path = str(tmp_path / "warehouse")
    first = [(1, 2010, "a/1/m"), (2, 2010, "a/1/m"), (3, 2012, "a/1/m"), (4, 2010, "a/1/m")]
    matches, balls = made_up(spark, first, [(1, 1, "a/1/b"), (1, 2, "a/1/b"), (2, 1, "a/1/b"), (3, 1, "a/1/b")])
    loading.load_batch(spark, matches, balls, path)
    feed = spark.createDataFrame([event(1, 4, 1, 6)], FEED)
    settling.settle_live_matches(spark, path, live.best_versions(feed))
    untouched = [f for f in Store(spark, path).folders("fact_deliveries") if f.endswith("2012")]

    # Matches 1 and 4 move to 2012; a row in between, a repeated row and an unchanged copy of match 3 say nothing.
    later = [(1, 2011, "a/2/m"), (1, 2012, "a/3/m"), (1, 2012, "a/3/m"), (3, 2012, "a/3/m"), (4, 2012, "a/3/m")]
    landed = read_matches(matches.union(made_up(spark, later, [(1, 1, "x")])[0]))
    log = corrections.apply_match_corrections(spark, path, landed)
    assert sorted(tuple(r) for r in log.collect()) == [
        (i, c, old, new, "a/3/m") for i in (1, 4)
        for c, old, new in (("match_date", "2010-04-01", "2012-04-01"), ("season", "2010", "2012"))]

    wh, store = loading.open_warehouse(spark, path), Store(spark, path)
    seasons = {1: 2012, 2: 2010, 3: 2012, 4: 2012}
    assert {r.match_id: r.season for r in wh.dim_match.collect()} == seasons and wh.dim_match.count() == 4
    assert sorted((r.match_id, r.ball_num, r.season, r.match_date.year) for r in wh.fact_deliveries.collect()) == [
        (1, 1, 2012, 2012), (1, 2, 2012, 2012), (2, 1, 2010, 2010), (3, 1, 2012, 2012), (4, 1, 2012, 2012)]
    assert {r.match_id: r.match_date.year for r in wh.fact_match_innings.collect()} == seasons
    assert set(untouched) <= set(store.folders("fact_deliveries"))

    # Neither the same corrections nor the same live balls change anything again.
    before, version = everything(spark, path), store.version
    corrections.apply_match_corrections(spark, path, landed.orderBy("src_file", ascending=False))
    settling.settle_live_matches(spark, path, live.best_versions(feed))
    assert Store(spark, path).version == version and everything(spark, path) == before


def test_a_correction_counts_whole(spark, tmp_path):
    """Missing values replace others, and only the match itself is written when nothing it carries changes."""
    path, columns = str(tmp_path / "warehouse"), ("id long, season string, date string, venue string, city string, team1 string, "
                                                  "team2 string, winner string, win_by_runs int, src_file string, src_line long")
    rows = [(1, "2010", "2010-04-01", "V", "C", "A", "B", "A", 5, "m", 2), (1, "2010", "2010-04-01", "V", "C", "A", "B", None, None, "m", 10)]
    matches, (_, balls) = spark.createDataFrame(rows, columns), made_up(spark, [(1, 2010, "m")], [(1, 1, "b")])
    loading.load_batch(spark, matches, balls, path)
    folders = Store(spark, path).folders("fact_deliveries")
    log = corrections.apply_match_corrections(spark, path, read_matches(matches))
    assert sorted((r.column_name, r.old_value, r.new_value) for r in log.collect()) == [("win_by_runs", "5", "0"), ("winner", "A", None)]
    match = loading.open_warehouse(spark, path).dim_match.first()
    assert (match.winner, match.win_by_runs, match.venue_city) == (None, 0, "C")
    assert Store(spark, path).folders("fact_deliveries") == folders

    # A still later row gives the first values back.
    again = spark.createDataFrame(rows + [(*rows[0][:-1], 11)], columns)
    assert corrections.apply_match_corrections(spark, path, read_matches(again)).isEmpty()
    match = loading.open_warehouse(spark, path).dim_match.first()
    assert (match.winner, match.win_by_runs) == ("A", 5)

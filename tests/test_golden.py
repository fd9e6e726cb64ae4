"""A hand-checked landing pair: CSV in, warehouse and reports out.

The CSV rows are invented for this test (teams Ants and Bees, players Ada,
Bo, Cy, Di, Eli, Fay, Zed and Sub).  They carry the dirty cases the loader
must handle: missing-value tokens, a quoted comma, a split-season label, a
match landed twice with a changed winner, a ball of an unknown match, a run
out of the non-striker, wides, no-balls, byes and leg-byes.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crease.operators.facts import innings_output
from crease.warehouse import warehouse_from_landing
from crease.plans import batting, bowling, cards, teams, venues
from tests.conftest import rows_of

MATCHES = """id,season,date,city,venue,team1,team2,toss_winner,toss_decision,winner,win_by_runs,win_by_wickets,player_of_match
1,2007/08,2008-04-19,Northport,Harbour Oval,Ants,Bees,Ants,bat,Ants,9,,Ada
2,2007/08,2008-04-21,NA,Harbour Oval,Bees,Ants,Bees,field,Ants,7,,Zed
3,2009,2009-05-02,Southby,"Hill Park, East",Ants,Bees,Bees,field,NA,,,NA
3,2009,2009-05-02,Southby,"Hill Park, East",Ants,Bees,Bees,field,Bees,,4,Cy
"""

DELIVERIES = """match_id,inning,over,ball,batting_team,bowling_team,batter,bowler,non_striker,batsman_runs,extra_runs,total_runs,wides,noballs,byes,legbyes,is_wicket,player_dismissed,dismissal_kind,fielder
1,1,0,1,Ants,Bees,Ada,Cy,Bo,4,0,4,,,,,0,NA,NA,NA
1,1,5,1,Ants,Bees,Ada,Cy,Bo,0,1,1,1,,,,0,NA,NA,NA
1,1,6,1,Ants,Bees,Ada,Cy,Bo,6,0,6,,,,,0,NA,NA,NA
1,1,14,1,Ants,Bees,Ada,Di,Bo,1,0,1,,,,,1,Bo,run out,Sub
1,1,15,1,Ants,Bees,Ada,Di,Eli,0,1,1,,,,1,0,NA,NA,NA
1,2,0,1,Bees,Ants,Cy,Bo,Di,4,0,4,,,,,0,NA,NA,NA
1,2,0,2,Bees,Ants,Cy,Bo,Di,0,0,0,,,,,1,Cy,bowled,NA
2,1,0,1,Ants,Bees,Bo,Cy,Ada,6,1,7,,1,,,0,NA,NA,NA
2,1,0,2,Ants,Bees,Bo,Cy,Ada,0,2,2,,,2,,0,NA,NA,NA
2,2,0,1,Bees,Ants,Di,Bo,Cy,2,0,2,,,,,0,NA,NA,NA
3,1,0,1,Ants,Bees,Ada,Cy,Bo,1,0,1,,,,,0,NA,NA,NA
99,1,0,1,Ants,Bees,Fay,Cy,Bo,6,0,6,,,,,0,NA,NA,NA
"""


@pytest.fixture(scope="module")
def landing():
    folder = tempfile.mkdtemp(prefix="crease-golden-")
    with open(os.path.join(folder, "matches_raw.csv"), "w") as f:
        f.write(MATCHES)
    with open(os.path.join(folder, "deliveries_raw.csv"), "w") as f:
        f.write(DELIVERIES)
    return folder


@pytest.fixture(scope="module")
def wh(spark, landing):
    return warehouse_from_landing(spark, landing)


def test_table_sizes(wh):
    assert wh.dim_date.count() == 3
    assert wh.dim_team.count() == 2
    assert wh.dim_venue.count() == 3
    assert sorted(r[0] for r in wh.dim_player.select("player_name").collect()) == \
        ["Ada", "Bo", "Cy", "Di", "Eli", "Fay"]
    assert wh.dim_match.count() == 3
    assert wh.fact_deliveries.count() == 11
    assert wh.fact_deliveries.where("is_wicket").count() == 2
    assert wh.fact_match_innings.count() == 5


def test_first_landed_match_row_wins_and_names_resolve(wh):
    m = {r["match_id"]: r for r in wh.dim_match.collect()}
    assert m[3]["winner"] is None and m[3]["player_of_match"] is None
    assert m[2]["player_of_match"] is None
    assert m[2]["venue_city"] == "Northport"
    assert m[3]["venue_name"] == "Hill Park, East"
    assert m[1]["season"] == 2007 and m[3]["season"] == 2009
    fielders = [r["fielder"] for r in wh.fact_deliveries.where("is_wicket").collect()]
    assert fielders == [None, None]


def test_innings_aggregate(spark, landing):
    got = rows_of(innings_output(warehouse_from_landing(spark, landing).fact_match_innings)
                  .select("match_id", "inning", "total_runs", "total_wickets", "total_overs",
                          "powerplay_runs", "middle_runs", "death_runs", "extras", "run_rate").collect())
    assert got == rows_of([
        (1, 1, 13, 1, 0.8, 5, 7, 1, 2, 15.6),
        (1, 2, 4, 1, 0.3, 4, None, None, 0, 12.0),
        (2, 1, 9, 0, 0.3, 9, None, None, 3, 27.0),
        (2, 2, 2, 0, 0.2, 2, None, None, 0, 12.0),
        (3, 1, 1, 0, 0.2, 1, None, None, 0, 6.0),
    ])


def test_batting_leaderboard(wh):
    assert rows_of(batting.batting_leaderboard(wh).collect()) == rows_of([
        ("Ada", 2007, 1, 11, 11.0, 220.0, 1, 1, 1),
        ("Bo", 2007, 1, 6, None, 300.0, 1, 0, 2),
        ("Cy", 2007, 1, 4, 4.0, 200.0, 0, 1, 3),
        ("Di", 2007, 1, 2, None, 200.0, 0, 0, 4),
        ("Ada", 2009, 1, 1, None, 100.0, 0, 0, 1),
    ])


def test_bowling_leaderboard_ties_share_a_rank(wh):
    assert rows_of(bowling.bowling_leaderboard(wh).collect()) == rows_of([
        ("Bo", 2007, 2, 1, 12.0, 3.0, 1),
        ("Di", 2007, 1, 1, 6.0, 2.0, 1),
        ("Cy", 2007, 2, 0, 24.0, None, 3),
        ("Cy", 2009, 1, 0, 6.0, None, 1),
    ])


def test_team_reports(wh):
    assert rows_of(teams.team_performance(wh).collect()) == rows_of([
        ("Ants", 2007, 2, 2, 0, 100.0), ("Bees", 2007, 2, 0, 2, 0.0)])
    assert rows_of(teams.head_to_head(wh).collect()) == rows_of([
        ("Ants", "Bees", 2, 1, 0, 1), ("Bees", "Ants", 1, 0, 1, 0)])


def test_venue_scoring(wh):
    assert rows_of(venues.venue_scoring(wh).collect()) == rows_of([
        ("Harbour Oval", "Northport", 2, 7.0, 16.65, 5.0)])


def test_match_cards(wh):
    assert cards.match_header(wh, 3).count() == 0
    assert cards.match_innings(wh, 3).count() == 1
    header = cards.match_header(wh, 1).collect()
    assert [(r["team_1"], r["winner"], r["player_of_match"]) for r in header] == [("Ants", "Ants", "Ada")]


def test_player_lookup_ignores_case_and_needs_whole_name(wh):
    assert [r[0] for r in cards.find_player(wh, "ADA").collect()] == ["Ada"]
    assert [r[0] for r in cards.find_player(wh, "d_").collect()] == ["Di"]
    assert cards.find_player(wh, "Ad").count() == 0
    assert cards.player_batting_card(wh, "nobody%").count() == 0

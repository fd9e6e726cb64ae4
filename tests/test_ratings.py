"""Corrected player ratings against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from crease.jobs import adjusted_player_ratings_job
from crease.warehouse import warehouse_from_landing
from tests.conftest import data_dir

BALLS = "batter string, bowler string, venue_name string, batsman_runs short, is_wide boolean"


def dense(balls: list[tuple]) -> dict:
    """(player, role) to (balls, raw rate, rating), from one matrix over all balls."""
    balls = [b for b in balls if b[0] is not None and b[1] is not None and not b[4]]
    keys = sorted({k for b in balls for k in (("batter", b[0]), ("bowler", b[1]), ("venue", b[2]))}, key=str)
    place = {k: i for i, k in enumerate(keys)}
    square, right = np.diag([100.0] * len(keys) + [0.0]), np.zeros(len(keys) + 1)
    for b in balls:
        own = [place["batter", b[0]], place["bowler", b[1]], place["venue", b[2]], len(keys)]
        square[np.ix_(own, own)] += 1
        right[own] += b[3]
    found = np.linalg.solve(square, right)
    out = {}
    for (role, name), i in place.items():
        if role != "venue":
            runs = [b[3] for b in balls if b[role == "bowler"] == name]
            out[name, role] = (len(runs), sum(runs) / len(runs), found[i] + found[-1])
    return out


def same(rows, want):
    assert {(r.player_name, r.role) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert (r.balls, r.raw_rate, r.rating) == pytest.approx(want[r.player_name, r.role], abs=1e-7)


def test_ratings_of_landed_balls(spark):
    folder = data_dir("sf0.001")
    balls = warehouse_from_landing(spark, folder).distinct_balls("venue_name").select("batter", "bowler", "venue_name", "batsman_runs", "is_wide")
    same(adjusted_player_ratings_job(spark, folder).collect(), dense([tuple(r) for r in balls.collect()]))

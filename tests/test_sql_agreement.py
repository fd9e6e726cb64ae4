"""Every query with a SQL statement agrees with DuckDB running that statement.

The statements recompute each query from the landed tables with DuckDB, an
independent engine, so agreement checks the Spark jobs end to end.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from crease import jobs
from crease.sqlspec import statements
from tests.conftest import data_dir, rows_of

TABLES = ["matches_raw", "deliveries_raw", "ball_feed", "player_register", "team_register",
          "venue_register"]
STATEMENTS = statements()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, folder):
    landing = data_dir(folder)
    job = getattr(jobs, f"{name}_job")
    got = rows_of(job(spark, landing).collect())
    want = rows_of(duckdb_rows(landing, STATEMENTS[name]))
    assert len(got) == len(want)
    assert got == want

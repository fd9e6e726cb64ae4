"""The warehouse: seven tables built from landed match and ball rows.

``Warehouse`` holds lazy DataFrames.  Built from landed rows it is a set of
plans over the landing scans; opened from a written warehouse it reads the
stored Parquet tables (facts partitioned by season).  Reports take a
``Warehouse`` and never care which.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession

from crease.operators.dimensions import (
    MATCH_LOOKUPS, build_dim_date, build_dim_match, build_dim_player, build_dim_team, build_dim_venue,
)
from crease.operators.facts import BALL_LOOKUPS, BALL_POSITION, build_fact_deliveries, innings_of_landed, tasks_for
from crease.sources.landing import read_deliveries, read_landed, read_matches

TABLES = ["dim_date", "dim_team", "dim_venue", "dim_player", "dim_match",
          "fact_deliveries", "fact_match_innings"]


_BUILDERS = {
    "dim_date": lambda w: build_dim_date(w.matches),
    "dim_team": lambda w: build_dim_team(w.matches),
    "dim_venue": lambda w: build_dim_venue(w.matches),
    "dim_player": lambda w: build_dim_player(w.deliveries),
    "dim_match": lambda w: build_dim_match(w.matches, w.dim_venue, w.dim_team, w.dim_player),
    "fact_deliveries": lambda w: w.balls_by_match(*BALL_LOOKUPS),
    "fact_match_innings": lambda w: innings_of_landed(w.deliveries, w.match_rows(), w.dim_team),
}


class Warehouse:
    """The seven warehouse tables, each planned on first use.

    Built over landed rows, a report that needs only the match dimension
    never plans the ball fact.  Tables given to the constructor (as when a
    written warehouse is opened) are used as they are.
    """

    def __init__(self, dim_date: DataFrame | None = None, dim_team: DataFrame | None = None,
                 dim_venue: DataFrame | None = None, dim_player: DataFrame | None = None,
                 dim_match: DataFrame | None = None, fact_deliveries: DataFrame | None = None,
                 fact_match_innings: DataFrame | None = None, matches: DataFrame | None = None,
                 deliveries: DataFrame | None = None):
        given = dict(dim_date=dim_date, dim_team=dim_team, dim_venue=dim_venue,
                     dim_player=dim_player, dim_match=dim_match, fact_deliveries=fact_deliveries,
                     fact_match_innings=fact_match_innings)
        self._tables = {k: v for k, v in given.items() if v is not None}
        self.matches = matches
        self.deliveries = deliveries

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in _BUILDERS:
            raise AttributeError(name)
        tables = self.__dict__["_tables"]
        if name not in tables:
            if self.__dict__.get("matches") is None:
                raise AttributeError(f"{name} was neither given nor can be built")
            tables[name] = _BUILDERS[name](self)
        return tables[name]

    @classmethod
    def from_landed(cls, matches_raw: DataFrame, deliveries_raw: DataFrame) -> "Warehouse":
        """Plan the warehouse over landed (raw) match and ball rows."""
        return cls.from_read(read_matches(matches_raw), read_deliveries(deliveries_raw))

    @classmethod
    def from_read(cls, matches: DataFrame, deliveries: DataFrame) -> "Warehouse":
        """Plan the warehouse over rows already typed by the readers."""
        return cls(matches=matches, deliveries=deliveries)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Read a warehouse written by the loader (see ``crease.loading``)."""
        from crease.loading import open_warehouse
        return open_warehouse(spark, path)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLES}

    def match_rows(self, *lookups: str) -> DataFrame:
        """The match dimension with only these of its looked-up names.

        Over landed rows this leaves out the joins of all other names; the
        player of the match alone would cost a scan of every ball.
        """
        if self.matches is None:
            return self.dim_match.drop(*[c for c in MATCH_LOOKUPS if c not in lookups])
        venue = self.dim_venue if {"venue_name", "venue_city"} & set(lookups) else None
        player = self.dim_player if "player_of_match" in lookups else None
        return build_dim_match(self.matches, venue, self.dim_team, player, list(lookups))

    def balls(self, *lookups: str) -> DataFrame:
        """The ball fact with only these of its looked-up names (``BALL_LOOKUPS``)."""
        if self.matches is None:
            return self.fact_deliveries.drop(*[c for c in BALL_LOOKUPS if c not in lookups])
        return self._planned_balls(self.deliveries, lookups)

    def balls_by_match(self, *lookups: str) -> DataFrame:
        """``balls`` for reports that sort or sum them within matches.

        Landed balls have to meet their match; they are dealt out for it in
        tasks of bounded size.
        """
        if self.matches is None:
            return self.balls(*lookups)
        tasks = tasks_for(self.deliveries)
        return self._planned_balls(self.deliveries.repartition(tasks, "match_id"), lookups, tasks)

    def distinct_balls(self, *lookups: str) -> DataFrame:
        """``balls`` with repeated rows counted once.

        Rows of one position are copies, so they are told by position alone,
        before any name is looked up: only the columns that a report uses are
        read and shuffled.  Balls are dealt out by match, which the match
        join and every later aggregate or window per innings reuse.
        """
        if self.matches is None:
            balls = self.balls(*lookups)
            return balls.repartition(tasks_for(balls), "match_id").dropDuplicates(BALL_POSITION)
        tasks = tasks_for(self.deliveries)
        return self._planned_balls(self.deliveries.repartition(tasks, "match_id").dropDuplicates(BALL_POSITION), lookups, tasks)

    def _planned_balls(self, deliveries: DataFrame, lookups: tuple[str, ...], tasks: int | None = None) -> DataFrame:
        matches = self.match_rows(*[c for c in lookups if c in MATCH_LOOKUPS])
        if tasks:
            matches = matches.repartition(tasks, "match_id")
        return build_fact_deliveries(deliveries, matches, self.dim_team, self.dim_player, list(lookups))


def landed_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table of a landing folder, ``<name>.parquet`` or ``<name>.csv``."""
    for ext in (".parquet", ".csv"):
        path = os.path.join(landing_dir, name + ext)
        if os.path.exists(path) or "://" in landing_dir:
            return read_landed(spark, path)
    return read_landed(spark, os.path.join(landing_dir, name))


def warehouse_from_landing(spark: SparkSession, landing_dir: str) -> Warehouse:
    """Plan the warehouse over the match and ball tables of a landing folder."""
    return Warehouse.from_landed(landed_table(spark, landing_dir, "matches_raw"),
                                 landed_table(spark, landing_dir, "deliveries_raw"))

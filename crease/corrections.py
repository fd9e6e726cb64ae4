"""Corrected match rows that landed later, applied to the stored warehouse.

A match keeps its first landed row when it is loaded.  Here its last one takes
the place of the first.  Every value that differs goes to a stored log, the
match moves to its new season, and its balls and innings follow when season,
date or venue change.  Only the seasons that such matches leave are written
again, and all tables change together (see ``crease.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.loading import NATURAL_KEYS, stored_tables
from crease.operators.corrections import last_landed_matches, match_changes
from crease.operators.dimensions import DIM_MATCH_COLUMNS, build_dim_match
from crease.operators.facts import BALL_POSITION, FACT_COLUMNS
from crease.settling import SETTLED
from crease.sources.store import Store, partition_of

CHANGE_LOG = "match_changes"
CARRIED = ["season", "match_date", "venue_name", "venue_city"]


def _differs(columns: list[str]):
    """Whether a row's columns differ from those of the same names after ``old_``; nulls are equal."""
    return F.struct(*columns) != F.struct(*[F.col(f"old_{c}").alias(c) for c in columns])


def _seasons(rows: DataFrame, column: str) -> set[str]:
    return {partition_of("season", r[0]) for r in rows.select(column).distinct().collect()}  # one value a year


def _in(folders: list[str], seasons: set[str]) -> list[str]:
    return [f for f in folders if f.rsplit("/", 1)[-1] in seasons]


def _carried(rows: DataFrame, moved: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with these columns taken from their match, if it moved."""
    new = moved.select("match_id", F.lit(True).alias("_moved"), *[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(new, "match_id", "left").select(
        *[F.when(F.col("_moved"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in columns else c for c in rows.columns])


def apply_match_corrections(spark: SparkSession, path: str, matches: DataFrame) -> DataFrame:
    """Put the last landed row of every match in its stored place; returns the log of changed values.

    ``matches`` are all landed rows as ``read_matches`` gives them.  Matches
    that are not stored are logged, but not added.  Corrections applied before
    write nothing.
    """
    store = Store(spark, path)
    tables, logged = stored_tables(store), store.read(CHANGE_LOG)
    try:
        log = store.write(CHANGE_LOG, match_changes(matches), sort_by=("match_id", "column_name"))
        changes = store.staged(CHANGE_LOG, log)
        ids = changes.select("match_id")
        if logged is not None:  # a match corrected before may have got its first values back
            ids = ids.union(logged.select("match_id"))
        corrected = last_landed_matches(matches).join(ids, "match_id", "left_semi")
        new = build_dim_match(corrected, tables["dim_venue"], tables["dim_team"], tables["dim_player"])
        old = tables["dim_match"].select("match_id", *[F.col(c).alias(f"old_{c}") for c in DIM_MATCH_COLUMNS[1:]])
        # Written once, as every table below looks changed matches up in it.
        changed = store.staged("corrected_matches", store.write(
            "corrected_matches", new.join(old, "match_id").where(_differs(DIM_MATCH_COLUMNS[1:]))))
        left = _seasons(changed, "old_season")
        if not left and logged is not None and changes.exceptAll(logged).isEmpty() and logged.exceptAll(changes).isEmpty():
            store.discard()
            return logged
        published = store.publish(*_corrected_tables(store, tables, changed, left, {CHANGE_LOG: log}))
    except BaseException:
        store.discard()
        raise
    return published.read(CHANGE_LOG)


def _corrected_tables(store: Store, tables: dict, changed: DataFrame, left: set[str], out: dict) -> tuple[dict, dict]:
    """The tables that changed matches alter, written aside, and the notes that go with them."""
    notes: dict = {}
    if not left:
        return out, notes
    stay = store.read_folders("dim_match", _in(store.folders("dim_match"), left)).select(*DIM_MATCH_COLUMNS)
    rows = stay.join(changed, "match_id", "left_anti").unionByName(changed.select(*DIM_MATCH_COLUMNS))
    out["dim_match"] = store.replaced(
        "dim_match", store.write("dim_match", rows.repartition("season"), "season", tuple(NATURAL_KEYS["dim_match"])), left)

    moved = changed.where(_differs(CARRIED))
    left = _seasons(moved, "old_season")
    if not left:
        return out, notes
    # Live balls stay in folders of their own, which the next settling replaces.
    all_folders, settled = store.folders("fact_deliveries"), store.note(SETTLED) or []
    folders: dict[bool, list[str]] = {}
    for live in (False, True):
        own = [f for f in all_folders if (f in settled) == live]
        touched = _in(own, left)
        folders[live] = own
        if touched:
            balls = _carried(store.read_folders("fact_deliveries", touched).select(*FACT_COLUMNS), moved, CARRIED)
            written = store.write("fact_deliveries", balls, "season", tuple(BALL_POSITION))
            out["fact_deliveries"] = written
            folders[live] = [f for f in own if f not in touched] + written["folders"]
    if "fact_deliveries" in out:
        out["fact_deliveries"] = out["fact_deliveries"] | {"folders": folders[False] + folders[True]}
        notes[SETTLED] = folders[True]
    out["fact_match_innings"] = store.write("fact_match_innings", _carried(tables["fact_match_innings"], moved, ["match_date"]))
    return out, notes

"""Loading the warehouse: full and incremental loads, innings refresh.

A load is a batch of landed files.  Dimensions gain only new natural keys,
matches only new ids, and the ball fact only the balls of matches that have
none yet.  All of it is written aside, validated there and then published as
one version of all tables (see ``crease.sources.store``), together with the
names of the batch's files.  A run stopped anywhere before that changes
nothing, and running it again completes it without duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.dimensions import (
    DIM_MATCH_COLUMNS, build_dim_date, build_dim_player, build_dim_team, build_dim_venue, first_landed_matches,
    resolve, resolve_many, venue_by_name,
)
from crease.operators.facts import BALL_POSITION, FACT_COLUMNS, build_fact_deliveries, build_fact_innings, tasks_for
from crease.operators.quality import check_constraints
from crease.sources.landing import read_deliveries, read_matches
from crease.sources.store import Store, row_counts
from crease.warehouse import TABLES, Warehouse

LOADED_FILES = "loaded_files"
BALLS_WRITTEN_AT_ONCE = 1_000_000  # each task writes a file per season, so more than a report takes
NATURAL_KEYS = {"dim_date": ["full_date"], "dim_team": ["team_name"],
                "dim_venue": ["venue_name", "city"], "dim_player": ["player_name"],
                "dim_match": ["match_id"]}
PARTITIONED = {"dim_match": "season", "fact_deliveries": "season"}


class ConstraintViolation(RuntimeError):
    """The batch breaks warehouse rules; nothing was written."""


@dataclass
class LoadResult:
    rows_read: dict[str, int] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)
    rows_dropped: dict[str, int] = field(default_factory=dict)


def stored_tables(store: Store) -> dict[str, DataFrame | None]:
    """The warehouse tables of a store's version; None for tables not yet written."""
    out = {t: store.read(t) for t in TABLES}
    for table, columns in (("dim_match", DIM_MATCH_COLUMNS), ("fact_deliveries", FACT_COLUMNS)):
        if out[table] is not None:
            out[table] = out[table].select(*columns)
    return out


def open_tables(spark: SparkSession, path: str) -> dict[str, DataFrame | None]:
    """The written tables of a warehouse folder; None for tables not yet written."""
    return stored_tables(Store(spark, path))


def open_warehouse(spark: SparkSession, path: str, version: int | None = None) -> Warehouse:
    """A written warehouse, as of its latest version or an earlier one."""
    tables = stored_tables(Store(spark, path, version))
    missing = [t for t, df in tables.items() if df is None]
    if missing:
        raise FileNotFoundError(f"warehouse at {path} lacks tables {missing}")
    return Warehouse(**tables)


def _new_rows(built: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    if existing is None:
        return built
    old = existing.select(*[F.col(k).alias(f"_o_{k}") for k in keys])
    cond = [built[k].eqNullSafe(old[f"_o_{k}"]) for k in keys]
    return built.join(old, cond, "left_anti")


def _union(a: DataFrame | None, b: DataFrame) -> DataFrame:
    return b if a is None else a.unionByName(b)


def _write_dimensions(store: Store, matches: DataFrame, deliveries: DataFrame,
                      existing: dict[str, DataFrame | None]) -> tuple[dict[str, dict], dict[str, DataFrame]]:
    """Write aside the batch's new dimension rows; returns them and the dimensions they complete.

    Existing dimension rows and match rows win over the batch's; a venue name
    known before keeps resolving to its old row.
    """
    written: dict[str, dict] = {}
    dims: dict[str, DataFrame] = {}

    def write(table: str, rows: DataFrame) -> DataFrame:
        new = _new_rows(rows, existing[table], NATURAL_KEYS[table])
        written[table] = store.write(table, new, PARTITIONED.get(table), tuple(NATURAL_KEYS[table]))
        staged = store.staged(table, written[table])
        dims[table] = _union(existing[table], staged)
        return staged

    write("dim_date", build_dim_date(matches))
    write("dim_team", build_dim_team(matches))
    venues = venue_by_name(write("dim_venue", build_dim_venue(matches)))
    write("dim_player", build_dim_player(deliveries))
    if existing["dim_venue"] is not None:
        known = venue_by_name(existing["dim_venue"])
        venues = known.union(venues.join(known.select("_venue"), "_venue", "left_anti"))

    first = first_landed_matches(matches)
    m = first.join(venues, first["venue"] == venues["_venue"], "left").drop("_venue", "venue")
    m = resolve_many(m, ["toss_winner", "winner"], dims["dim_team"], "team_name")
    m = resolve(m, "player_of_match", dims["dim_player"], "player_name")
    write("dim_match", m.select(*DIM_MATCH_COLUMNS))
    return written, dims


def validate(wh: Warehouse) -> DataFrame:
    """Rules with violations; raises ``ConstraintViolation`` when there are any.

    The rule table is one row per rule, so collecting it is bounded.
    """
    bad = [r for r in check_constraints(wh).collect() if r["violations"]]
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"load refused, nothing written: {detail}")
    return bad


def _landed_files(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (matches.select("src_file").unionByName(deliveries.select("src_file"))
            .where(F.col("src_file").isNotNull()).distinct())


def load_batch(spark: SparkSession, matches_raw: DataFrame, deliveries_raw: DataFrame,
               path: str, files: Column | None = None) -> LoadResult:
    """Load landed rows into the warehouse at ``path``.

    With ``files``, a condition on ``src_file``, only rows of those landed
    files form the batch; files loaded by an earlier run are skipped either
    way, and a batch with no new file writes nothing.  Balls count only for
    matches that have none yet, which the small innings table tells.
    """
    matches, deliveries = read_matches(matches_raw), read_deliveries(deliveries_raw)
    if files is not None:
        matches, deliveries = matches.where(files), deliveries.where(files)
    store = Store(spark, path)
    done = store.read(LOADED_FILES)
    if done is not None:
        matches = matches.join(done, "src_file", "left_anti")
        deliveries = deliveries.join(done, "src_file", "left_anti")
    batch_files = _landed_files(matches, deliveries)
    if batch_files.isEmpty():
        return LoadResult()

    existing = stored_tables(store)
    try:
        written, dims = _write_dimensions(store, matches, deliveries, existing)
        innings = existing["fact_match_innings"]
        balls = deliveries if innings is None else deliveries.join(
            innings.select("match_id").distinct(), "match_id", "left_anti")
        # A task's few thousand matches are hashed, so its balls are sorted once only, for the files.
        tasks = tasks_for(balls, BALLS_WRITTEN_AT_ONCE)
        fact_rows = build_fact_deliveries(
            balls.repartition(tasks, "match_id"), dims["dim_match"].repartition(tasks, "match_id").hint("shuffle_hash"),
            dims["dim_team"], dims["dim_player"])
        written["fact_deliveries"] = store.write("fact_deliveries", fact_rows, "season", tuple(BALL_POSITION))
        fact = store.staged("fact_deliveries", written["fact_deliveries"])
        new_innings = build_fact_innings(fact)
        validate(Warehouse(**dims, fact_deliveries=fact, fact_match_innings=new_innings))

        result = LoadResult(
            rows_read={"deliveries": deliveries.count(), "matches": matches.count()},
            rows_written={t: store.staged(t, w).count() for t, w in written.items()})
        result.rows_dropped = {"deliveries": result.rows_read["deliveries"] - result.rows_written["fact_deliveries"]}
        tables = {t: store.added(t, w) for t, w in written.items()}
        # Written whole; no stored ball is read, as no match with balls gains any.
        tables["fact_match_innings"] = store.write("fact_match_innings", _union(innings, new_innings))
        tables[LOADED_FILES] = store.added(LOADED_FILES, store.write(LOADED_FILES, batch_files))
    except BaseException:
        store.discard()
        raise
    published = store.publish(tables, {"load": result.__dict__})
    result.rows_written["fact_match_innings"] = published.read("fact_match_innings").count()
    return result


def landing_folder() -> Column:
    """The last folder of a row's landed file, empty where there is none or no file."""
    return F.coalesce(F.regexp_extract("src_file", "/([^/]*)/[^/]*$", 1), F.lit(""))


def load_by_folder(spark: SparkSession, matches_raw: DataFrame, deliveries_raw: DataFrame, path: str) -> None:
    """Load landed rows folder by folder, in the order of the folders' names; each makes one version.

    Folders whose files are all loaded make none, so a stopped run goes on
    where it stopped.
    """
    folders = matches_raw.select(landing_folder()).union(deliveries_raw.select(landing_folder())).distinct()
    for folder in sorted(r[0] for r in folders.collect()):  # a folder per season or delivery
        load_batch(spark, matches_raw, deliveries_raw, path, landing_folder() == folder)


def version_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per version and warehouse table, each version read back."""
    return reduce(DataFrame.unionByName, [
        row_counts(Store(spark, path, v), TABLES).select(F.lit(v).alias("version"), "table_name", "rows")
        for v in Store(spark, path).versions()])


def refresh_innings(spark: SparkSession, path: str) -> int:
    """Rebuild the innings aggregate from the written fact and replace it whole."""
    store = Store(spark, path)
    fact = stored_tables(store)["fact_deliveries"]
    if fact is None:
        return 0
    return store.publish({"fact_match_innings": store.write("fact_match_innings", build_fact_innings(fact))}
                         ).read("fact_match_innings").count()


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per warehouse table as written (one row per table).

    A dimension that keeps history (the player dimension after a register
    merge) is counted by its current rows, one per natural key.
    """
    store = Store(spark, path)
    return row_counts(store, TABLES)

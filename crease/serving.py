"""Reports for SQL users, served from the stored warehouse.

The four report views are stored as tables of the warehouse's own store, so
they change together with it or not at all.  Those with a season are kept by
season: a refresh compares the folders that the balls and matches of each
season are made of with those it last worked from, and rewrites only seasons
where they differ.  Player cards and match reports are SQL table functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.loading import stored_tables
from crease.plans import batting, bowling, cards, teams
from crease.sources.store import Store, partition_of
from crease.warehouse import Warehouse

BY_SEASON = {"batting_leaderboard": batting.batting_leaderboard, "bowling_leaderboard": bowling.bowling_leaderboard,
             "team_performance": teams.team_performance}
WHOLE = {"head_to_head": teams.head_to_head}
SOURCES = ["dim_match", "fact_deliveries"]
BUILT_FROM = "reports_built_from"


def refresh_reports(spark: SparkSession, path: str) -> list[str]:
    """Bring the stored reports up to date; returns the seasons rewritten, as partition names."""
    store = Store(spark, path)
    now = sorted(f"{t}/{f}" for t in SOURCES for f in store.folders(t))
    before = store.note(BUILT_FROM)
    touched = sorted({f.rsplit("/", 1)[-1] for f in set(now) ^ set(before or [])})
    if before is not None and not touched:
        return []
    tables = stored_tables(store)
    name = F.concat(F.lit("season="), F.coalesce(F.col("season").cast("string"), F.lit(partition_of("season", None)[7:])))
    recent = Warehouse(**tables | {t: tables[t].where(name.isin(touched)) for t in SOURCES})
    written = {}
    try:
        for report, build in BY_SEASON.items():
            rows = store.write(report, build(recent).repartition("season"), "season")
            written[report] = store.replaced(report, rows, set(touched))
        for report, build in WHOLE.items():
            written[report] = store.write(report, build(Warehouse(**tables)))
    except BaseException:
        store.discard()
        raise
    store.publish(written, {BUILT_FROM: now})
    return touched


def report_rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows per report and season; a report without seasons has one row with a null season."""
    store = Store(spark, path)
    by_season = [store.read(r).groupBy("season").agg(F.count("*").alias("rows")).select(F.lit(r).alias("report"), "season", "rows")
                 for r in BY_SEASON]
    whole = [store.read(r).agg(F.count("*").alias("rows")).select(F.lit(r).alias("report"), F.lit(None).cast("smallint").alias("season"), "rows")
             for r in WHOLE]
    return reduce(DataFrame.unionByName, by_season + whole)


def register_tables(spark: SparkSession, path: str) -> list[str]:
    """Make all tables of the latest version queryable by name in this session; returns the names."""
    store = Store(spark, path)
    tables = {t: df for t, df in stored_tables(store).items() if df is not None}
    tables |= {r: store.read(r) for r in [*BY_SEASON, *WHOLE] if r in store.tables()}
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    return list(tables)


# A name pattern as a regular expression: % is any run of characters, _ any one, all else itself in any case.
PATTERN = r"""concat(r'(?isu)^\Q', replace(replace(replace({0}, r'\E', r'\E\\E\Q'), '%', r'\E.*\Q'), '_', r'\E.\Q'), r'\E\z')"""
# The name found is what is broadcast; Spark might take the scan of all balls, stored in few bytes, for smaller.
FIND = """CREATE OR REPLACE TEMPORARY FUNCTION find_player(pattern STRING) RETURNS STRING RETURN (
    SELECT /*+ BROADCAST(dim_player) */ min(player_name) FROM dim_player WHERE is_current AND player_name RLIKE {pattern})"""
PLAYER = """SELECT {columns} FROM {view} AS v WHERE v.player_name = find_player({name}.pattern)
    AND ({name}.season IS NULL OR v.season = {name}.season)"""
MATCH = "SELECT {columns} FROM {view} AS v WHERE v.match_id = {name}.match_id"


def register_functions(spark: SparkSession, path: str) -> None:
    """Make the player cards and match reports callable in SQL, over the latest version's tables.

    The functions read views of the cards of all players and matches; Spark
    applies a call's arguments before it adds up balls.
    """
    register_tables(spark, path)
    wh = Warehouse(**stored_tables(Store(spark, path)))
    spark.sql(FIND.format(pattern=PATTERN.format("find_player.pattern")))
    player = "pattern STRING, season SMALLINT DEFAULT NULL"
    for name, arguments, body, key, rows in (
            ("player_batting_card", player, PLAYER, "player_name", cards.batting_cards(wh.balls().withColumn("_player", F.col("batter")))),
            ("player_bowling_card", player, PLAYER, "player_name", cards.bowling_cards(wh.balls().withColumn("_player", F.col("bowler")))),
            ("match_header", "match_id BIGINT", MATCH, "match_id", cards.match_headers(wh)),
            ("match_innings", "match_id BIGINT", MATCH, "match_id", cards.innings_lines(wh))):
        view = f"{name}_rows"
        rows.createOrReplaceTempView(view)
        given = [f for f in rows.schema if f.name != key]
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments})"
                  f" RETURNS TABLE({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in given)}) RETURN "
                  + body.format(columns=", ".join(f"v.{f.name}" for f in given), view=view, name=name))

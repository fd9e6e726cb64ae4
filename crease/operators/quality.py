"""Data-quality jobs: schema rules, dropped balls, duplicates, name variants, orphans.

The schema rules are the warehouse DDL's NOT NULL, UNIQUE, foreign-key and
text-length constraints, checked as a job instead of at insert time.  Each
table is scanned once for all its rules but the foreign keys to matches, which
are an anti-join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.dimensions import first_landed_matches

# NOT NULL columns of each warehouse table.
NOT_NULL = {
    "dim_date": ["full_date"],
    "dim_team": ["team_name", "is_current"],
    "dim_venue": ["venue_name"],
    "dim_player": ["player_name", "is_current"],
    "dim_match": ["match_id"],
    "fact_deliveries": ["match_id", "match_date", "batter", "bowler", "inning", "over_num",
                        "ball_num", "batsman_runs", "extra_runs", "total_runs", "is_wide",
                        "is_no_ball", "is_bye", "is_leg_bye", "is_boundary_four",
                        "is_boundary_six", "is_wicket"],
    "fact_match_innings": ["match_id", "match_date", "inning"],
}
# Natural keys declared unique.
UNIQUE = {"dim_date": ["full_date"], "dim_team": ["team_name"], "dim_match": ["match_id"]}
# Columns naming a dimension row: (table, column) -> (dimension, its key column).
FOREIGN_KEYS = {
    "dim_match": {"match_date": ("dim_date", "full_date"), "venue_name": ("dim_venue", "venue_name"),
                  "team1": ("dim_team", "team_name"), "team2": ("dim_team", "team_name"),
                  "toss_winner": ("dim_team", "team_name"), "winner": ("dim_team", "team_name"),
                  "player_of_match": ("dim_player", "player_name")},
    "fact_deliveries": {"match_id": ("dim_match", "match_id"), "match_date": ("dim_date", "full_date"),
                        "venue_name": ("dim_venue", "venue_name"),
                        "batter": ("dim_player", "player_name"), "bowler": ("dim_player", "player_name"),
                        "non_striker": ("dim_player", "player_name"),
                        "player_dismissed": ("dim_player", "player_name"),
                        "fielder": ("dim_player", "player_name"),
                        "batting_team": ("dim_team", "team_name"),
                        "bowling_team": ("dim_team", "team_name")},
    "fact_match_innings": {"match_id": ("dim_match", "match_id"),
                           "match_date": ("dim_date", "full_date"),
                           "batting_team": ("dim_team", "team_name"),
                           "bowling_team": ("dim_team", "team_name")},
}
# Longest text allowed, in characters.
MAX_LENGTH = {
    "dim_team": {"team_name": 100},
    "dim_venue": {"venue_name": 150, "city": 80},
    "dim_player": {"player_name": 100},
    "dim_match": {"toss_decision": 10},
    "fact_deliveries": {"dismissal_kind": 40},
}


def check_constraints(wh) -> DataFrame:
    """One row per (table, rule) with the number of violating rows, zeros included.

    Per table, all rules but one are one aggregate over one scan: names and
    dates are looked up in a broadcast of their dimension, so no reference is
    moved.  Match ids grow with the balls; they are counted per match before
    they meet the match dimension.
    """
    tables = wh.tables()
    parts = []
    for table, df in tables.items():
        measures = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}")
                    for c in NOT_NULL.get(table, [])]
        measures += [F.count_if(F.length(c) > n).alias(f"length:{c}")
                     for c, n in MAX_LENGTH.get(table, {}).items()]
        measures += [(F.count(c) - F.count_distinct(c)).alias(f"unique:{c}")
                     for c in UNIQUE.get(table, [])]
        for c, (dim, key) in FOREIGN_KEYS.get(table, {}).items():
            if dim == "dim_match":
                parts.append(_unknown_matches(df, c, tables[dim]).select(
                    F.lit(table).alias("table_name"), F.lit(f"fk:{c}").alias("rule"), "violations"))
                continue
            known = F.broadcast(tables[dim].select(F.col(key).alias("_key")).distinct())
            df = df.join(known, F.col(c) == F.col("_key"), "left").withColumnRenamed("_key", f"_known_{c}")
            measures.append(F.count_if(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()).alias(f"fk:{c}"))
        row = df.agg(*measures)
        stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"),
                                               F.col(f"`{n}`").cast("bigint").alias("violations"))
                                      for n in row.columns]))
        parts.append(row.select(F.lit(table).alias("table_name"), stacked.alias("r"))
                     .select("table_name", "r.rule", "r.violations"))
    return reduce(DataFrame.unionByName, parts)


def _unknown_matches(rows: DataFrame, column: str, dim_match: DataFrame) -> DataFrame:
    """How many rows name a match that the dimension lacks (violations)."""
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("match_id")).agg(F.count("*").alias("n"))
    return (counted.join(dim_match.select("match_id"), "match_id", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))


def quarantine_deliveries(deliveries: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Landed balls the load drops, each with the first rule it fails.

    'missing_field' when a position field, batter or bowler is null;
    'unknown_match' when the match id is not in the match dimension.
    Repeated rows give repeated output rows.
    """
    ids = dim_match.select(F.col("match_id").alias("_id"), F.lit(True).alias("_known"))
    rows = deliveries.join(ids, deliveries["match_id"] == ids["_id"], "left")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in
                                          ("match_id", "inning", "over_num", "ball_num", "batter", "bowler")])
    reason = (F.when(missing, "missing_field")
              .when(F.col("_known").isNull(), "unknown_match"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("match_id", "inning", "over_num", "ball_num", "src_file", "reason"))


def duplicate_match_ids(matches: DataFrame) -> DataFrame:
    """Match ids landed more than once, their distinct versions and the row kept.

    Versions compare every column but the landing position; the kept row is
    the one with the smallest (src_file, src_line).
    """
    content = [c for c in matches.columns if c not in ("src_file", "src_line")]
    per_version = (matches.groupBy("match_id", F.struct(*content).alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.min(F.struct("src_file", "src_line")).alias("_first")))
    g = (per_version.groupBy("match_id")
         .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
              F.min("_first").alias("_kept"))
         .where(F.col("rows") > 1))
    return g.select("match_id", "rows", "versions", F.col("_kept.src_file").alias("kept_src_file"),
                    F.col("_kept.src_line").alias("kept_src_line"))


def duplicate_balls(deliveries: DataFrame) -> DataFrame:
    """Ball positions landed more than once, with copies and distinct versions.

    Balls are dealt out by match once, for both counts; those of a match stay
    side by side, so what is moved compresses well.
    """
    pos = ["match_id", "inning", "over_num", "ball_num"]
    content = [c for c in deliveries.columns if c not in pos]
    per_version = (deliveries.repartition("match_id").groupBy(*pos, F.struct(*content).alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy(*pos)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def normal_name(c):
    """Trimmed, inner white space made one space, lower-cased (full Unicode)."""
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def player_name_variants(deliveries: DataFrame, register: DataFrame) -> DataFrame:
    """Stored player names that differ from another only in case or white space."""
    ball_names = (deliveries.select(F.explode(F.array_distinct(
        F.array("batter", "bowler", "non_striker"))).alias("stored_name"))
        .where(F.col("stored_name").isNotNull())
        .groupBy("stored_name").agg(F.count(F.lit(1)).alias("ball_rows")))
    reg_names = (register.where(F.col("player_name").isNotNull())
                 .groupBy(F.col("player_name").alias("stored_name"))
                 .agg(F.count(F.lit(1)).alias("register_rows")))
    names = (ball_names.join(reg_names, "stored_name", "full")
             .withColumn("normal_name", normal_name(F.col("stored_name"))))
    shared = (names.groupBy("normal_name").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") >= 2).select("normal_name"))
    return (names.join(shared, "normal_name", "left_semi")
            .select("normal_name", "stored_name",
                    F.coalesce("ball_rows", F.lit(0)).alias("ball_rows"),
                    F.coalesce("register_rows", F.lit(0)).alias("register_rows")))


def orphan_references(deliveries: DataFrame, wh) -> DataFrame:
    """Names the warehouse cannot resolve, by role, with the rows naming them.

    Ball roles come from landed balls of known matches, match roles from the
    kept match rows, both as landed (before resolution).  Names are counted
    per (role, name) before the anti-join against the dimensions, so the
    join sees one row per name, not one per ball.
    """
    known = wh.dim_match.select("match_id")
    balls = deliveries.join(known, "match_id", "left_semi")

    def role(name, kind):
        return F.struct(F.lit(name).alias("role"), F.lit(kind).alias("kind"), F.col(name).alias("name"))

    ball_refs = balls.select(F.explode(F.array(
        role("player_dismissed", "player"), role("fielder", "player"),
        role("batting_team", "team"), role("bowling_team", "team"))).alias("r"))
    kept = first_landed_matches(wh.matches)
    match_refs = kept.select(F.explode(F.array(
        role("player_of_match", "player"), role("toss_winner", "team"),
        role("winner", "team"))).alias("r"))
    refs = (ball_refs.unionByName(match_refs).select("r.*").where(F.col("name").isNotNull())
            .groupBy("role", "kind", "name").agg(F.count(F.lit(1)).alias("rows")))
    dims = (wh.dim_player.select(F.lit("player").alias("kind"), F.col("player_name").alias("name"))
            .unionByName(wh.dim_team.select(F.lit("team").alias("kind"),
                                            F.col("team_name").alias("name"))))
    return refs.join(dims, ["kind", "name"], "left_anti").select("role", "name", "rows")

"""Readers for landed match and ball files.

Landed files arrive as CSV (every column text) or as Parquet (typed).  Both
go through the same normalisation: columns are found by name or alias,
missing-value tokens in text columns become null, and values are cast to the
warehouse types.  Nothing is trimmed or re-cased: names are kept exactly as
landed, so dirty variants stay visible to the quality jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import match_phase, missing_to_null, nonzero, parse_season

# Column aliases accepted in landed files, preferred name first.
MATCH_ALIASES = {"match_id": ["id", "match_id"]}
BALL_ALIASES = {
    "match_id": ["match_id", "id"],
    "batter": ["batter", "batsman"],
    "batsman_runs": ["batsman_runs", "batter_runs"],
    "extra_runs": ["extra_runs", "extras"],
    "wides": ["wides", "wide_runs"],
    "noballs": ["noballs", "noball_runs"],
    "byes": ["byes", "bye_runs"],
    "legbyes": ["legbyes", "legbye_runs"],
}

MATCH_TEXT = ["city", "venue", "team1", "team2", "toss_winner", "toss_decision",
              "winner", "player_of_match"]
BALL_TEXT = ["batting_team", "bowling_team", "batter", "bowler", "non_striker",
             "player_dismissed", "dismissal_kind", "fielder"]


def read_landed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read one landed table: Parquet, or CSV with a header, all text.

    CSV rows get ``src_file`` from the file path and ``src_line`` from their
    position in the scan when the file has no such columns, so the first
    landed row of a repeated match can still be chosen.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "parquet":
        return spark.read.parquet(path)
    df = (spark.read.option("header", True).option("escape", '"')
          .option("multiLine", True).csv(path))
    if "src_file" not in df.columns:
        df = df.withColumn("src_file", F.col("_metadata.file_path"))
    if "src_line" not in df.columns:
        df = df.withColumn("src_line", F.monotonically_increasing_id() + 2)
    return df


def _find(df, names: list[str]) -> str | None:
    """The first of ``names`` that is a column (``df`` or its type map)."""
    columns = df if isinstance(df, dict) else df.columns
    for name in names:
        if name in columns:
            return name
    return None


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def _text(df, name: str | None) -> Column:
    """A text column with tokens as null, or null when absent.

    ``df`` is the landed DataFrame or its column-type map.
    """
    if name is None:
        return F.lit(None).cast("string")
    types = df if isinstance(df, dict) else _types(df)
    if isinstance(types[name], T.StringType):
        return missing_to_null(name)
    return F.col(f"`{name}`").cast("string")


def _typed(df, name: str | None, to: str, default=None) -> Column:
    """A typed column; text is token-mapped first.  Absent gives ``default``."""
    if name is None:
        return F.lit(default).cast(to)
    types = df if isinstance(df, dict) else _types(df)
    c = F.col(f"`{name}`")
    if isinstance(types[name], T.StringType):
        c = F.trim(missing_to_null(name))
    return c.cast(to)


def read_matches(raw: DataFrame) -> DataFrame:
    """Typed match rows, one per landed row (repeated rows stay).

    ``season`` is the year before any '/', ``match_date`` is parsed as
    yyyy-MM-dd (a bad value raises), missing margins become 0.
    """
    types = _types(raw)
    id_col = _find(raw, MATCH_ALIASES["match_id"])
    if id_col is None:
        raise ValueError("match rows need an 'id' or 'match_id' column")
    if "date" not in raw.columns:
        raise ValueError("match rows need a 'date' column")
    date_type = types["date"]
    if isinstance(date_type, T.DateType):
        match_date = F.col("date")
    else:
        match_date = F.to_date(_text(types, "date"), "yyyy-MM-dd")
    season = (parse_season(_text(types, "season")) if "season" in types
              else F.lit(None).cast("smallint"))
    src_line = (F.col("src_line").cast("bigint") if "src_line" in types
                else F.monotonically_increasing_id())
    cols = [
        _typed(types, id_col, "bigint").alias("match_id"),
        season.alias("season"),
        match_date.alias("match_date"),
    ]
    cols += [_text(types, _find(types, [c])).alias(c) for c in MATCH_TEXT[:7]]
    cols += [
        F.coalesce(_typed(types, _find(types, ["win_by_runs"]), "int"), F.lit(0)).alias("win_by_runs"),
        F.coalesce(_typed(types, _find(types, ["win_by_wickets"]), "int"), F.lit(0)).alias("win_by_wickets"),
        _text(types, _find(types, ["player_of_match"])).alias("player_of_match"),
        _text(types, _find(types, ["src_file"])).alias("src_file"),
        src_line.alias("src_line"),
    ]
    return raw.select(*cols)


def read_deliveries(raw: DataFrame) -> DataFrame:
    """Typed ball rows with boolean extras and wicket flags and the phase.

    Run counts are copied as landed (``total_runs`` is never recomputed).
    A flag is true when its run count is present and non-zero; a ball is a
    wicket when ``is_wicket`` is 1 or a dismissed player is named.  Position
    defaults (inning 1, over 0, ball 1) apply only to absent columns.
    """
    types = _types(raw)

    def find(name):
        return _find(types, BALL_ALIASES.get(name, [name]))

    if find("match_id") is None:
        raise ValueError("ball rows need a 'match_id' or 'id' column")
    for required in ("batter", "bowler", "non_striker"):
        if find(required) is None:
            raise ValueError(f"ball rows need a '{required}' column")
    texts = {c: _text(types, find(c)) for c in BALL_TEXT}
    flag_src = {c: _typed(types, find(c), "smallint") for c in ("wides", "noballs", "byes", "legbyes")}
    batsman_runs = _typed(types, find("batsman_runs"), "smallint", 0)
    over_num = _typed(types, find("over"), "smallint", 0)
    wicket_flag = _typed(types, find("is_wicket"), "smallint")
    cols = [
        _typed(types, find("match_id"), "bigint").alias("match_id"),
        _typed(types, find("inning"), "smallint", 1).alias("inning"),
        over_num.alias("over_num"),
        _typed(types, find("ball"), "smallint", 1).alias("ball_num"),
        texts["batting_team"].alias("batting_team"),
        texts["bowling_team"].alias("bowling_team"),
        texts["batter"].alias("batter"),
        texts["bowler"].alias("bowler"),
        texts["non_striker"].alias("non_striker"),
        batsman_runs.alias("batsman_runs"),
        _typed(types, find("extra_runs"), "smallint", 0).alias("extra_runs"),
        _typed(types, find("total_runs"), "smallint", 0).alias("total_runs"),
        nonzero(flag_src["wides"]).alias("is_wide"),
        nonzero(flag_src["noballs"]).alias("is_no_ball"),
        nonzero(flag_src["byes"]).alias("is_bye"),
        nonzero(flag_src["legbyes"]).alias("is_leg_bye"),
        F.coalesce(batsman_runs == 4, F.lit(False)).alias("is_boundary_four"),
        F.coalesce(batsman_runs == 6, F.lit(False)).alias("is_boundary_six"),
        (F.coalesce(wicket_flag == 1, F.lit(False))
         | texts["player_dismissed"].isNotNull()).alias("is_wicket"),
        texts["player_dismissed"].alias("player_dismissed"),
        texts["dismissal_kind"].alias("dismissal_kind"),
        texts["fielder"].alias("fielder"),
        match_phase(over_num).alias("phase"),
        _text(types, find("src_file")).alias("src_file"),
    ]
    return raw.select(*cols)


def read_matches_at(spark: SparkSession, path: str) -> DataFrame:
    """``read_matches`` over a landed file or folder."""
    return read_matches(read_landed(spark, path))


def read_deliveries_at(spark: SparkSession, path: str) -> DataFrame:
    """``read_deliveries`` over a landed file or folder."""
    return read_deliveries(read_landed(spark, path))

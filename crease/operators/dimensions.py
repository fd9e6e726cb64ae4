"""Dimension builders and name resolution.

Dimensions are keyed by their natural key (a name, a date, a match id) and
joined by it; no surrogate key is needed in a columnar warehouse.  Names are
looked up in a broadcast of the dimension's names; joins by match id are left
to Spark, as matches grow with the balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM_DATE_COLUMNS = ["full_date", "date_key", "day_of_week", "day_name",
                    "day_of_month", "month_num", "month_name", "quarter", "year",
                    "season_year", "is_weekend"]
# Profile columns the dimensions carry for the registers to fill; a fresh
# dimension has them null.
TEAM_PROFILE = {"short_name": "string", "home_city": "string", "home_ground": "string",
                "founded_year": "smallint", "updated_at": "timestamp"}
VENUE_PROFILE = {"country": "string", "capacity": "int", "pitch_type": "string",
                 "updated_at": "timestamp"}
PLAYER_HISTORY = {"valid_from": "timestamp", "valid_to": "timestamp", "country": "string",
                  "batting_style": "string", "bowling_style": "string", "player_role": "string",
                  "dob": "date"}
DIM_MATCH_COLUMNS = ["match_id", "season", "match_date", "venue_name", "venue_city",
                     "team1", "team2", "toss_winner", "toss_decision", "winner",
                     "win_by_runs", "win_by_wickets", "player_of_match"]


def build_dim_date(matches: DataFrame) -> DataFrame:
    """One row per distinct non-null match date, with calendar attributes.

    ``day_of_week`` counts Monday as 0; names are full English names;
    ``season_year`` is the calendar year.
    """
    d = F.col("full_date")
    return (matches.select(F.col("match_date").alias("full_date"))
            .where(d.isNotNull()).distinct()
            .select(
                d,
                (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
                F.weekday(d).cast("smallint").alias("day_of_week"),
                F.date_format(d, "EEEE").alias("day_name"),
                F.dayofmonth(d).cast("smallint").alias("day_of_month"),
                F.month(d).cast("smallint").alias("month_num"),
                F.date_format(d, "MMMM").alias("month_name"),
                F.quarter(d).cast("smallint").alias("quarter"),
                F.year(d).cast("smallint").alias("year"),
                F.year(d).cast("smallint").alias("season_year"),
                (F.weekday(d) >= 5).alias("is_weekend"),
            ))


def distinct_names(df: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Distinct non-null values found in any of ``columns``, in one scan."""
    return (df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(out))
            .where(F.col(out).isNotNull()).distinct())


def with_empty(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add typed null columns."""
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()])


def build_dim_team(matches: DataFrame) -> DataFrame:
    """One row per distinct team name seen as team1 or team2, exact text.

    The profile columns stay null until the team register fills them.
    """
    return with_empty(distinct_names(matches, ["team1", "team2"], "team_name")
                      .withColumn("is_current", F.lit(True)), TEAM_PROFILE)


def build_dim_player(deliveries: DataFrame) -> DataFrame:
    """One row per distinct name seen as batter, bowler or non-striker.

    Every landed ball counts, also balls of unknown matches.  Fielders and
    players of the match are not added, so names seen only there stay
    unresolved.
    """
    return with_empty(distinct_names(deliveries, ["batter", "bowler", "non_striker"], "player_name")
                      .withColumn("is_current", F.lit(True)), PLAYER_HISTORY)


def build_dim_venue(matches: DataFrame) -> DataFrame:
    """One row per (venue, city) pair with the smallest match id seen there."""
    return with_empty(matches.groupBy(F.col("venue").alias("venue_name"), "city")
                      .agg(F.min("match_id").alias("first_match_id")), VENUE_PROFILE)


def venue_by_name(dim_venue: DataFrame) -> DataFrame:
    """One row per venue name: the pair with the smallest ``first_match_id``.

    Matches look venues up by name alone, so a name used in two cities
    resolves to the city where it was seen first.
    """
    best = F.min(F.struct(F.col("first_match_id"), F.col("city")))
    return (dim_venue.groupBy("venue_name").agg(best.alias("_b"))
            .select(F.col("venue_name").alias("_venue"),
                    F.col("venue_name"), F.col("_b.city").alias("venue_city")))


def first_landed_matches(matches: DataFrame) -> DataFrame:
    """The row with the smallest (src_file, src_line) of every match id.

    An aggregate rather than a window: it combines map-side, so an id landed
    many times never gathers its copies in one task.
    """
    payload = [c for c in matches.columns if c != "match_id"]
    first = F.min_by(F.struct(*payload), F.struct("src_file", "src_line"))
    return (matches.groupBy("match_id").agg(first.alias("_r"))
            .select("match_id", *[F.col(f"_r.{c}").alias(c) for c in payload]))


def resolve(df: DataFrame, column: str, names: DataFrame, name_col: str) -> DataFrame:
    """Keep ``column`` where it is a name of the dimension, else null.

    A left join against the dimension's current rows (one per name);
    unknown and null names come out null.  The column keeps its place.

    Only the names are looked up, some tens of bytes each, so they are
    broadcast: rows stay where they are, however many there are and however
    often one name (or none) occurs.  The estimate that Spark would go by is
    that of the landed balls the names were found in, which is far too high.
    """
    if "is_current" in names.columns:
        names = names.where(F.col("is_current"))
    # The same lookup plan for every role, so a dimension joined under several
    # roles is computed and broadcast once (exchange reuse).
    lookup = F.broadcast(names.select(F.col(name_col).alias("_name_key")))
    joined = df.join(lookup, F.col(column) == F.col("_name_key"), "left")
    return joined.select(*[F.col("_name_key").alias(c) if c == column else c for c in df.columns])


def resolve_many(df: DataFrame, roles: list[str], names: DataFrame, name_col: str) -> DataFrame:
    for role in roles:
        df = resolve(df, role, names, name_col)
    return df


MATCH_LOOKUPS = ["venue_name", "venue_city", "toss_winner", "winner", "player_of_match"]


def build_dim_match(matches: DataFrame, dim_venue: DataFrame, dim_team: DataFrame,
                    dim_player: DataFrame, lookups: list[str] = MATCH_LOOKUPS) -> DataFrame:
    """One row per match id, first landed row winning, names resolved.

    The venue resolves by name to its first-seen (venue, city) row; toss
    winner and winner keep their name only when it is a team of the team
    dimension, the player of the match only when a player of the player
    dimension.  team1 and team2 always are, as the team dimension is built
    from them.  Names outside ``lookups`` are left out along with their join.
    """
    m = first_landed_matches(matches)
    if "venue_name" in lookups or "venue_city" in lookups:
        m = m.join(venue_by_name(dim_venue), F.col("venue") == F.col("_venue"), "left").drop("_venue", "venue")
    m = resolve_many(m, [c for c in ("toss_winner", "winner") if c in lookups], dim_team, "team_name")
    if "player_of_match" in lookups:
        m = resolve(m, "player_of_match", dim_player, "player_name")
    return m.select(*[c for c in DIM_MATCH_COLUMNS if c in lookups or c not in MATCH_LOOKUPS])

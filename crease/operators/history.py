"""Register merges: player profile history and latest team and venue profiles.

Registers arrive unordered, with repeated rows.  Players keep every
version (a slowly changing dimension with validity ranges); teams and
venues keep only the latest.  Register names are matched exactly against
the dimensions, so dirty spellings stay unmatched.  Each function returns
the whole dimension in its stored shape, ready to replace the written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYER_PROFILE = ["country", "batting_style", "bowling_style", "player_role", "dob"]
TEAM_PROFILE = ["short_name", "home_city", "home_ground", "founded_year"]
VENUE_PROFILE = ["country", "capacity", "pitch_type"]


def player_profile_history(dim_player: DataFrame, register: DataFrame) -> DataFrame:
    """Player dimension as a history: one row per player and profile version.

    ``valid_from`` is the version's ``updated_at`` and ``valid_to`` the next
    version's, null for the latest, which is current.  Repeated register rows
    collapse; rows at the same instant resolve to the smallest profile.  A
    player without a register row keeps one current row with an empty
    profile.  Versions that the dimension already holds are kept, so register
    deliveries may come in any order.
    """
    names = dim_player.select("player_name").distinct()
    if "valid_from" in dim_player.columns:  # a history already: its versions stay
        stored = dim_player.where(F.col("valid_from").isNotNull())
        register = (register.select("player_name", "updated_at", *PLAYER_PROFILE)
                    .union(stored.select("player_name", "valid_from", *PLAYER_PROFILE)))
    versions = (register.join(names, "player_name", "left_semi")
                .groupBy("player_name", "updated_at")
                .agg(F.min(F.struct(*PLAYER_PROFILE)).alias("_p")))
    nxt = Window.partitionBy("player_name").orderBy("updated_at")
    versions = versions.select("player_name", F.col("updated_at").alias("valid_from"),
                               F.lead("updated_at").over(nxt).alias("valid_to"), "_p")
    history = names.join(versions, "player_name", "left")
    return history.select("player_name", F.col("valid_to").isNull().alias("is_current"),
                          "valid_from", "valid_to",
                          *[F.col(f"_p.{a}").alias(a) for a in PLAYER_PROFILE])


def latest_profile(dim: DataFrame, keys: list[str], register: DataFrame,
                   attrs: list[str]) -> DataFrame:
    """Dimension rows with the attributes of their latest register version.

    The latest version per key is a ``max_by`` aggregate (combined
    map-side), joined to the dimension null-safely on its natural key; rows
    without a version get nulls.  Other dimension columns are kept.
    """
    version = [*keys, *attrs, "updated_at"]
    register = register.select(*version)
    if set(version) <= set(dim.columns):  # what is stored competes with what arrives
        register = register.union(dim.where(F.col("updated_at").isNotNull()).select(*version))
    latest = (register.groupBy(*keys)
              .agg(F.max_by(F.struct(*attrs, "updated_at"),
                            F.struct("updated_at", *attrs)).alias("_p")))
    latest = latest.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_p")
    cond = [dim[k].eqNullSafe(latest[f"_r_{k}"]) for k in keys]
    kept = [c for c in dim.columns if c not in attrs + ["updated_at"]]
    return (dim.join(latest, cond, "left")
            .select(*[dim[c] for c in kept],
                    *[F.col(f"_p.{a}").alias(a) for a in attrs + ["updated_at"]]))


def team_profile_upsert(dim_team: DataFrame, register: DataFrame) -> DataFrame:
    """Team dimension with the latest team-register attributes of each team."""
    return latest_profile(dim_team, ["team_name"], register, TEAM_PROFILE)


def venue_profile_upsert(dim_venue: DataFrame, register: DataFrame) -> DataFrame:
    """Venue dimension with the latest register attributes of the same (name, city)."""
    return latest_profile(dim_venue, ["venue_name", "city"], register, VENUE_PROFILE)

"""The live ball feed: a Structured Streaming upsert and the scores built on it.

Feed events arrive in any order, some twice, some late, some corrected by a
second revision, some malformed.  Each micro-batch is merged into three stored
tables: the events, each as it first arrived; the ball table, with the best
well-formed version (highest revision, then larger event id) per position; and
the malformed events, with the rule they fail.  All are kept by parts of the
matches, and a batch rewrites only the parts of its matches.  They are
published together with the number of the batch (see ``crease.sources.store``),
so a batch replayed after a failure changes nothing that was published before.

An event of an unknown match is malformed until the match lands.  Scores are
plain aggregates over the ball table: a correction can lower a total, which an
append-only streaming aggregate could not undo.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.store import Store, partition_of

EVENTS, BALLS, QUARANTINE = "feed_events", "live_balls", "feed_quarantine"
PARTS = 64
POSITION = ["match_id", "inning", "over", "ball"]
BALL_COLUMNS = ["match_id", "inning", "over", "ball", "revision", "event_id", "batting_team",
                "bowling_team", "batter", "bowler", "non_striker", "batsman_runs", "extra_runs",
                "total_runs", "extras_type", "is_wicket", "player_dismissed", "dismissal_kind",
                "fielder", "event_ts"]
MISSING_PLAYER, NEGATIVE_RUNS, UNKNOWN_MATCH = "missing_player", "negative_runs", "unknown_match"
LATE_AFTER_SECONDS = 600
Derived = dict[str, Callable[[DataFrame], DataFrame]]


def malformed_reason(known_match: str = "_known") -> F.Column:
    """The first rule an event fails, or null for a well-formed event."""
    players = F.col("batter").isNull() | F.col("bowler").isNull() | F.col("non_striker").isNull()
    negative = (F.col("batsman_runs") < 0) | (F.col("extra_runs") < 0) | (F.col("total_runs") < 0)
    return (F.when(players, MISSING_PLAYER)
            .when(F.coalesce(negative, F.lit(False)), NEGATIVE_RUNS)
            .when(F.col(known_match).isNull(), UNKNOWN_MATCH))


def classify(events: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Events with a ``reason`` column, null when well formed."""
    ids = match_ids.select(F.col("match_id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    joined = events.join(ids, events["match_id"] == ids["_mid"], "left")
    return joined.withColumn("reason", malformed_reason()).drop("_mid", "_known")


def best_versions(events: DataFrame) -> DataFrame:
    """The best version of each ball position: highest revision, then event id.

    ``max`` over a struct that leads with (revision, event_id) combines
    map-side and is idempotent, so resent events change nothing.
    """
    payload = [c for c in BALL_COLUMNS if c not in POSITION + ["revision", "event_id"]]
    best = F.max(F.struct("revision", "event_id", *payload))
    return (events.groupBy(*POSITION).agg(best.alias("_b"))
            .select(*POSITION, *[F.col(f"_b.{c}").alias(c) for c in ["revision", "event_id"] + payload])
            .select(*BALL_COLUMNS))


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: its earliest-arriving row.

    A resent event counts once, with the content it first arrived with.
    """
    cols = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.struct("received_ts", *[c for c in cols if c != "received_ts"]))
    return (events.groupBy("event_id").agg(first.alias("_e"))
            .select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols]))


def part_of(match_id: Column) -> Column:
    """The part of the stored tables that holds a match."""
    return F.pmod(F.hash(match_id), F.lit(PARTS))


def merge_events(spark: SparkSession, path: str, events: DataFrame, match_ids: DataFrame, notes: dict | None = None,
                 derived: Derived | None = None) -> None:
    """Merge feed events into the stored tables; parts of matches that landed since are looked at again.

    ``derived`` names further tables, each built from the current balls of
    whole matches; they are kept by the same parts and published together.
    """
    store = Store(spark, path)
    old, set_aside = store.read(EVENTS), store.read(QUARANTINE)
    events = events.withColumn("part", part_of(F.col("match_id")))
    touched = events.select("part")
    if set_aside is not None:
        touched = touched.union(set_aside.where(F.col("reason") == UNKNOWN_MATCH).join(match_ids, "match_id", "left_semi").select("part"))
    parts = sorted(r.part for r in touched.distinct().collect())  # at most PARTS
    if not parts:
        return
    names = {partition_of("part", p) for p in parts}
    if old is not None:
        events = events.unionByName(old.where(F.col("part").isin(parts)))
    try:
        merged = store.write(EVENTS, first_arrivals(events).repartition("part"), "part")
        judged = classify(store.staged(EVENTS, merged), match_ids)
        balls = best_versions(judged.where(F.col("reason").isNull())).withColumn("part", part_of(F.col("match_id")))
        malformed = judged.where(F.col("reason").isNotNull()).select(
            "event_id", "match_id", "inning", "over", "ball", "reason", F.col("received_ts").alias("first_received_ts"), "part")
        written = {EVENTS: merged, BALLS: store.write(BALLS, balls.repartition("part"), "part"),
                   QUARANTINE: store.write(QUARANTINE, malformed.repartition("part"), "part")}
        current = store.staged(BALLS, written[BALLS]).select(*BALL_COLUMNS)
        for table, build in (derived or {}).items():
            rows = build(current).withColumn("part", part_of(F.col("match_id")))
            written[table] = store.write(table, rows.repartition("part"), "part")
    except BaseException:
        store.discard()
        raise
    store.publish({t: store.replaced(t, w, names) for t, w in written.items()}, notes)


def run_ball_upsert(spark: SparkSession, feed_path: str, match_ids: DataFrame, path: str,
                    checkpoint_path: str, max_files_per_trigger: int | None = None,
                    derived: Derived | None = None) -> None:
    """Merge every feed file not yet processed into the tables at ``path``, then stop.

    Restarting with the same ``checkpoint_path`` continues where the last run
    stopped; a batch that was running when it failed is merged again.
    ``derived`` tables (see ``merge_events``) must be the same in every run.
    """
    def merge(batch: DataFrame, number: int) -> None:
        last = Store(spark, path).note("batch")
        if last is None or number > last:
            merge_events(spark, path, batch, match_ids, {"batch": number}, derived)

    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = feed_path
    if os.path.isfile(feed_path):
        # A single landed file: watch its folder for that file name only.
        source = os.path.dirname(feed_path)
        reader = reader.option("pathGlobFilter", os.path.basename(feed_path))
    query = (reader.parquet(source).writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if (landed := Store(spark, path).read(EVENTS)) is not None:
        merge_events(spark, path, landed.drop("part").limit(0), match_ids, derived=derived)


def current_balls(spark: SparkSession, path: str) -> DataFrame:
    """The ball table: the best well-formed version of every ball."""
    balls = Store(spark, path).read(BALLS)
    return spark.createDataFrame([], BALL_SCHEMA) if balls is None else balls.select(*BALL_COLUMNS)


BALL_SCHEMA = ("match_id bigint, inning smallint, over smallint, ball smallint, revision smallint, "
               "event_id bigint, batting_team string, bowling_team string, batter string, bowler string, "
               "non_striker string, batsman_runs smallint, extra_runs smallint, total_runs smallint, "
               "extras_type string, is_wicket boolean, player_dismissed string, dismissal_kind string, "
               "fielder string, event_ts timestamp")


def quarantined_events(spark: SparkSession, path: str) -> DataFrame:
    """Malformed events, one row per event id, as first arrived, with the reason."""
    events = Store(spark, path).read(QUARANTINE)
    if events is None:
        return spark.createDataFrame([], "event_id bigint, match_id bigint, inning smallint, over smallint, "
                                         "ball smallint, reason string, first_received_ts timestamp")
    return events.drop("part")


def legal_ball() -> Column:
    """Whether a live ball is neither a wide nor a no-ball."""
    return ~F.coalesce(F.col("extras_type").isin("wides", "noballs"), F.lit(False))


def live_innings_score(balls: DataFrame) -> DataFrame:
    """Running score of every innings: runs, wickets, legal balls and overs."""
    g = (balls.groupBy("match_id", "inning")
         .agg(F.min("batting_team").alias("batting_team"),
              F.sum("total_runs").alias("runs"), F.count_if("is_wicket").alias("wickets"),
              F.count_if(legal_ball()).alias("legal_balls"), F.max("event_ts").alias("last_event_ts")))
    overs = F.concat((F.col("legal_balls") / 6).cast("bigint").cast("string"), F.lit("."),
                     (F.col("legal_balls") % 6).cast("string"))
    return g.select("match_id", "inning", "batting_team", "runs", "wickets", "legal_balls",
                    overs.alias("overs"), "last_event_ts")


def live_over_runs(balls: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and boundaries of every over."""
    return (balls.groupBy("match_id", "inning", "over")
            .agg(F.sum("total_runs").alias("runs"), F.count_if("is_wicket").alias("wickets"),
                 F.count_if(legal_ball()).alias("legal_balls"),
                 F.count_if(F.col("batsman_runs").isin(4, 6)).alias("boundaries")))


def live_runs_by_window(balls: DataFrame, minutes: int = 10) -> DataFrame:
    """Runs, balls and wickets of all matches in fixed event-time windows."""
    w = F.window("event_ts", f"{minutes} minutes")
    return (balls.groupBy(w.alias("w"))
            .agg(F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("balls"),
                 F.sum("total_runs").alias("runs"), F.count_if("is_wicket").alias("wickets"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "matches", "balls", "runs", "wickets"))


def live_batter_runs(balls: DataFrame) -> DataFrame:
    """Each batter's runs, balls faced, boundaries and whether out, per match."""
    faced = ~F.coalesce(F.col("extras_type") == "wides", F.lit(False))
    bat = (balls.groupBy("match_id", "batter")
           .agg(F.sum("batsman_runs").alias("runs"), F.count_if(faced).alias("balls"),
                F.count_if(F.col("batsman_runs") == 4).alias("fours"),
                F.count_if(F.col("batsman_runs") == 6).alias("sixes")))
    outs = (balls.where(F.col("is_wicket") & F.col("player_dismissed").isNotNull())
            .select("match_id", F.col("player_dismissed").alias("batter")).distinct()
            .withColumn("out", F.lit(True)))
    return (bat.join(outs, ["match_id", "batter"], "left")
            .select("match_id", "batter", "runs", "balls", "fours", "sixes",
                    F.coalesce("out", F.lit(False)).alias("out")))


def feed_late_events(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per match: events, late events, resent events and the worst delay in seconds.

    An event is all rows with its id and arrives at its earliest row.
    """
    first = F.min_by(F.struct("match_id", "event_ts"), F.struct("received_ts", "match_id", "event_ts"))
    events = (feed.groupBy("event_id")
              .agg(first.alias("_e"), F.min("received_ts").alias("arrived"),
                   F.count(F.lit(1)).alias("copies"))
              .select("event_id", "_e.match_id", "_e.event_ts", "arrived", "copies"))
    delay = (F.unix_micros("arrived") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    events = events.withColumn("delay", delay)
    return (events.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("delay") > late_after_seconds).alias("late_events"),
                 F.count_if(F.col("copies") > 1).alias("resent_events"),
                 F.max("delay").alias("max_delay_seconds")))

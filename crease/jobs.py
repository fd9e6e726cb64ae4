"""Jobs: each takes a session and a landing folder and returns a DataFrame.

A landing folder holds the landed tables by name (``matches_raw``,
``deliveries_raw``, ``ball_feed``, ``player_register``, ``team_register``,
``venue_register``) as Parquet or CSV.  Report jobs plan the warehouse over
the landed rows and return the report lazily; jobs that write (loads,
refreshes, upserts, exports, the live feed) write below the session's
shared checkpoint folder, keyed by the landing folder, and return what they
wrote.  Parameters that a report takes (a season, a player pattern, a match
id) are keyword arguments with the defaults used for scheduled runs.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import corrections, loading, serving, settling
from crease.operators import facts, graph, history, learning, quality, ratings, sketches
from crease.plans import batting, bowling, cards, features, form, insights, matchups, rollups, scorecards, teams, values, venues
from crease.session import work_dir
from crease.sources import sinks
from crease.sources.landing import read_deliveries, read_matches
from crease.sources.store import Store
from crease.streaming import chances, live, milestones
from crease.warehouse import landed_table, warehouse_from_landing


def _wh(spark: SparkSession, landing_dir: str):
    return warehouse_from_landing(spark, landing_dir)


def landing_key(landing_dir: str) -> str:
    """A stable folder name for work derived from one landing folder."""
    return hashlib.sha1(os.path.abspath(landing_dir).encode()).hexdigest()[:16]


def warehouse_path(spark: SparkSession, landing_dir: str, name: str = "warehouse") -> str:
    return work_dir(spark, name, landing_key(landing_dir))


# ---- readers -------------------------------------------------------------

def read_matches_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed match rows, typed, tokens as null, season and date parsed."""
    return read_matches(landed_table(spark, landing_dir, "matches_raw"))


def read_deliveries_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed ball rows, typed, with boolean flags and the match phase."""
    return read_deliveries(landed_table(spark, landing_dir, "deliveries_raw"))


# ---- warehouse tables ----------------------------------------------------

def build_dim_date_job(spark, landing_dir):
    """The date dimension: one row per distinct match date."""
    return _wh(spark, landing_dir).dim_date


def build_dim_team_job(spark, landing_dir):
    """The team dimension: distinct team1 and team2 names."""
    return _wh(spark, landing_dir).dim_team.select("team_name", "is_current")


def build_dim_venue_job(spark, landing_dir):
    """The venue dimension: distinct (venue, city) pairs with the first match id."""
    return _wh(spark, landing_dir).dim_venue.select("venue_name", "city", "first_match_id")


def build_dim_player_job(spark, landing_dir):
    """The player dimension: distinct batter, bowler and non-striker names."""
    return _wh(spark, landing_dir).dim_player.select("player_name", "is_current")


def build_dim_match_job(spark, landing_dir):
    """The match dimension: first landed row per match id, names resolved."""
    return _wh(spark, landing_dir).dim_match


def build_fact_deliveries_job(spark, landing_dir):
    """The ball fact: every landed ball of a known match, names resolved."""
    return _wh(spark, landing_dir).fact_deliveries


def refresh_innings_aggregate_job(spark, landing_dir):
    """Rebuild the innings aggregate of the loaded warehouse and return it.

    Loads the landing folder first when it holds new files, which rebuilds
    the aggregate as its last step; otherwise the table is overwritten from
    the written ball fact.
    """
    path = warehouse_path(spark, landing_dir)
    if not _load(spark, landing_dir, path).rows_written:
        loading.refresh_innings(spark, path)
    return facts.innings_output(Store(spark, path).read("fact_match_innings"))


def _load(spark, landing_dir, path, files=None):
    return loading.load_batch(spark, landed_table(spark, landing_dir, "matches_raw"),
                              landed_table(spark, landing_dir, "deliveries_raw"), path, files)


def load_warehouse_job(spark, landing_dir):
    """Build, validate and write the warehouse; rows per table after the load.

    Loading the same landing folder again adds nothing.
    """
    path = warehouse_path(spark, landing_dir)
    _load(spark, landing_dir, path)
    return loading.table_counts(spark, path)


def warehouse_versions_job(spark, landing_dir):
    """Load the landed files folder by folder into a warehouse of its own; rows per version and table."""
    path = warehouse_path(spark, landing_dir, "versions")
    loading.load_by_folder(spark, landed_table(spark, landing_dir, "matches_raw"),
                           landed_table(spark, landing_dir, "deliveries_raw"), path)
    return loading.version_counts(spark, path)


def apply_match_corrections_job(spark, landing_dir):
    """Bring corrected match rows into a warehouse that keeps them; return the log of changed values."""
    path = warehouse_path(spark, landing_dir, "warehouse-corrected")
    _load(spark, landing_dir, path)
    return corrections.apply_match_corrections(spark, path, read_matches_job(spark, landing_dir))


def check_constraints_job(spark, landing_dir):
    """Violations per table and schema rule of the warehouse built from the folder."""
    return quality.check_constraints(_wh(spark, landing_dir))


# ---- reports --------------------------------------------------------------

def batting_leaderboard_job(spark, landing_dir):
    """Batting totals per player and season, ranked by runs."""
    return batting.batting_leaderboard(_wh(spark, landing_dir))


def bowling_leaderboard_job(spark, landing_dir):
    """Bowling totals per player and season over legal balls, ranked by wickets."""
    return bowling.bowling_leaderboard(_wh(spark, landing_dir))


def team_performance_job(spark, landing_dir):
    """Wins, losses and win percentage per team and season."""
    return teams.team_performance(_wh(spark, landing_dir))


def head_to_head_job(spark, landing_dir):
    """Record of every ordered pair of teams."""
    return teams.head_to_head(_wh(spark, landing_dir))


def batting_career_progress_job(spark, landing_dir):
    """Each season's top-10 run scorers with career runs to date."""
    return batting.batting_career_progress(_wh(spark, landing_dir))


def bowling_phase_economy_job(spark, landing_dir):
    """The twenty cheapest bowler-seasons with 120+ legal balls, by phase."""
    return bowling.bowling_phase_economy(_wh(spark, landing_dir))


def toss_impact_job(spark, landing_dir):
    """Toss-winner win rate per venue and decision, groups of 10+ matches."""
    return teams.toss_impact(_wh(spark, landing_dir))


def player_form_index_job(spark, landing_dir):
    """Last five matches against career, labelled; top twenty by improvement."""
    return form.player_form_index(_wh(spark, landing_dir))


def venue_pitch_report_job(spark, landing_dir):
    """First- against second-innings scoring per venue with a pitch label."""
    return venues.venue_pitch_report(_wh(spark, landing_dir))


def find_player_job(spark, landing_dir, pattern: str = "%a%"):
    """The current player whose name matches a case-insensitive pattern."""
    return cards.find_player(_wh(spark, landing_dir), pattern)


def player_batting_card_job(spark, landing_dir, pattern: str = "%a%", season=None):
    """One player's batting by season."""
    return cards.player_batting_card(_wh(spark, landing_dir), pattern, season)


def player_bowling_card_job(spark, landing_dir, pattern: str = "%a%", season=None):
    """One player's bowling by season."""
    return cards.player_bowling_card(_wh(spark, landing_dir), pattern, season)


def player_scorecard_job(spark, landing_dir, pattern: str = "%a%", season=None):
    """One player's batting and bowling cards in one result."""
    return cards.player_scorecard(_wh(spark, landing_dir), pattern, season)


def _first_match_id(wh) -> DataFrame:
    return wh.match_rows().agg(F.min("match_id").alias("match_id"))


def match_header_job(spark, landing_dir, match_id: int | None = None):
    """One decided match's header; the smallest match id when none is given."""
    wh = _wh(spark, landing_dir)
    if match_id is not None:
        return cards.match_header(wh, match_id)
    return _for_first_match(wh, cards.match_header)


def match_innings_job(spark, landing_dir, match_id: int | None = None):
    """One match's innings lines; the smallest match id when none is given."""
    wh = _wh(spark, landing_dir)
    if match_id is not None:
        return cards.match_innings(wh, match_id)
    return _for_first_match(wh, cards.match_innings)


def match_summary_job(spark, landing_dir, match_id: int | None = None):
    """One match's header and innings lines; the smallest match id when none is given."""
    wh = _wh(spark, landing_dir)
    if match_id is not None:
        return cards.match_summary(wh, match_id)
    return _for_first_match(wh, cards.match_summary)


def _for_first_match(wh, report):
    """Run a one-match report for the smallest match id.

    The id is one aggregate value, read once; the report itself stays lazy.
    """
    row = _first_match_id(wh).collect()[0]
    return report(wh, row["match_id"] if row["match_id"] is not None else -1)


def list_seasons_job(spark, landing_dir):
    """The seasons present in the match dimension."""
    return teams.list_seasons(_wh(spark, landing_dir))


def top_batters_job(spark, landing_dir, season=None):
    """Top fifteen batters of every season (or one)."""
    return batting.top_batters(_wh(spark, landing_dir), season)


def top_bowlers_job(spark, landing_dir, season=None):
    """Top fifteen bowlers of every season (or one)."""
    return bowling.top_bowlers(_wh(spark, landing_dir), season)


def team_standings_job(spark, landing_dir, season=None):
    """Team win-loss table for one season or all."""
    return teams.team_standings(_wh(spark, landing_dir), season)


def venue_scoring_job(spark, landing_dir, season=None):
    """The fifteen highest-scoring venues."""
    return venues.venue_scoring(_wh(spark, landing_dir), season)


def player_form_job(spark, landing_dir, season=None):
    """Recent form against the season or career mean; top twenty."""
    return form.player_form(_wh(spark, landing_dir), season)


def toss_analysis_job(spark, landing_dir, season=None):
    """Venue and toss-decision pairs where the toss matters most; top twenty."""
    return teams.toss_analysis(_wh(spark, landing_dir), season)


def _stored(spark, landing_dir) -> str:
    """Load what has landed since the last run; the path of the stored warehouse."""
    path = warehouse_path(spark, landing_dir)
    _load(spark, landing_dir, path)
    return path


def dashboard_refresh_export_job(spark, landing_dir, season=None):
    """Write the dashboard's season list and six reports, from the stored warehouse, as JSON records.

    Returns one row per report with the records written.
    """
    wh = loading.open_warehouse(spark, _stored(spark, landing_dir))
    base = work_dir(spark, "dashboard", landing_key(landing_dir),
                    "all" if season is None else str(season))
    reports = {
        "list_seasons": teams.list_seasons(wh),
        "top_batters": batting.top_batters(wh, season),
        "top_bowlers": bowling.top_bowlers(wh, season),
        "team_standings": teams.team_standings(wh, season),
        "venue_scoring": venues.venue_scoring(wh, season),
        "player_form": form.player_form(wh, season),
        "toss_analysis": teams.toss_analysis(wh, season),
    }
    rows = [(name, sinks.export_json(df, os.path.join(base, name))) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, rows bigint")


def refresh_report_tables_job(spark, landing_dir):
    """Bring the stored report tables up to date; rows per report and season."""
    path = _stored(spark, landing_dir)
    serving.refresh_reports(spark, path)
    serving.register_tables(spark, path)
    return serving.report_rows(spark, path)


def register_sql_views_job(spark, landing_dir):
    """Make the stored warehouse and report tables queryable by name; rows per name."""
    path = _stored(spark, landing_dir)
    serving.refresh_reports(spark, path)
    names = serving.register_tables(spark, path)
    return reduce(DataFrame.unionByName, [
        spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n in names])


def sql_report_functions_job(spark, landing_dir):
    """Make the player cards and match reports callable in SQL; rows that a call of each gives."""
    path = _stored(spark, landing_dir)
    serving.register_functions(spark, path)
    first = spark.sql("SELECT coalesce(min(match_id), -1) AS id FROM dim_match").first().id
    calls = {"player_batting_card": "'%a%'", "player_bowling_card": "'%a%'", "match_header": first, "match_innings": first}
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS function_name, count(*) AS rows FROM {name}({arguments})" for name, arguments in calls.items()))


# ---- registers --------------------------------------------------------------

def _merge_register(spark, landing_dir, table: str, register: str, merge) -> DataFrame:
    """Merge a landed register into a written dimension and publish it as the next version."""
    path = warehouse_path(spark, landing_dir)
    _load(spark, landing_dir, path)
    store = Store(spark, path)
    merged = merge(store.read(table), landed_table(spark, landing_dir, register))
    return store.publish({table: store.write(table, merged)}).read(table)


def player_profile_history_job(spark, landing_dir):
    """Merge player register versions into the written player dimension."""
    merged = _merge_register(spark, landing_dir, "dim_player", "player_register", history.player_profile_history)
    return merged.select("player_name", "valid_from", "valid_to", *history.PLAYER_PROFILE, "is_current")


def team_profile_upsert_job(spark, landing_dir):
    """Upsert the latest team-register attributes into the written team dimension."""
    merged = _merge_register(spark, landing_dir, "dim_team", "team_register", history.team_profile_upsert)
    return merged.select("team_name", *history.TEAM_PROFILE, "updated_at")


def venue_profile_upsert_job(spark, landing_dir):
    """Upsert the latest venue-register attributes into the written venue dimension."""
    merged = _merge_register(spark, landing_dir, "dim_venue", "venue_register", history.venue_profile_upsert)
    return merged.select("venue_name", "city", *history.VENUE_PROFILE, "updated_at")


def home_away_record_job(spark, landing_dir):
    """Team wins at the register's home ground and away."""
    wh = _wh(spark, landing_dir)
    profiles = history.team_profile_upsert(wh.dim_team,
                                           landed_table(spark, landing_dir, "team_register"))
    return teams.home_away_record(wh, profiles)


# ---- data quality -------------------------------------------------------------

def quarantine_deliveries_job(spark, landing_dir):
    """Write the landed balls the load drops, with a reason, and return them."""
    wh = _wh(spark, landing_dir)
    rows = quality.quarantine_deliveries(wh.deliveries, wh.dim_match)
    path = work_dir(spark, "quarantine", landing_key(landing_dir))
    sinks.replace_table(rows, path)
    return spark.read.parquet(path)


def duplicate_match_ids_job(spark, landing_dir):
    """Match ids landed more than once, with versions and the row kept."""
    return quality.duplicate_match_ids(read_matches_job(spark, landing_dir))


def duplicate_balls_job(spark, landing_dir):
    """Ball positions landed more than once."""
    return quality.duplicate_balls(read_deliveries_job(spark, landing_dir))


def player_name_variants_job(spark, landing_dir):
    """Player names differing only in case or white space."""
    return quality.player_name_variants(read_deliveries_job(spark, landing_dir),
                                        landed_table(spark, landing_dir, "player_register"))


def orphan_references_job(spark, landing_dir):
    """Names the warehouse cannot resolve, by role."""
    wh = _wh(spark, landing_dir)
    return quality.orphan_references(wh.deliveries, wh)


# ---- scorecards and rollups -------------------------------------------------------

def batting_scorecard_job(spark, landing_dir):
    """Per innings, each batter's runs, balls, boundaries and dismissal."""
    return scorecards.batting_scorecard(_wh(spark, landing_dir))


def bowling_figures_job(spark, landing_dir):
    """Per innings, each bowler's balls, runs conceded, wickets and economy."""
    return scorecards.bowling_figures_report(_wh(spark, landing_dir))


def fall_of_wickets_job(spark, landing_dir):
    """The team score at each wicket."""
    return scorecards.fall_of_wickets(_wh(spark, landing_dir))


def partnerships_job(spark, landing_dir):
    """Runs and balls of each partnership."""
    return scorecards.partnerships(_wh(spark, landing_dir))


def innings_progression_job(spark, landing_dir):
    """Over-by-over progression of every innings."""
    return scorecards.innings_progression(_wh(spark, landing_dir))


def batter_vs_bowler_job(spark, landing_dir):
    """Career head-to-head of every batter against every bowler."""
    return scorecards.batter_vs_bowler(_wh(spark, landing_dir))


def best_bowling_in_match_job(spark, landing_dir):
    """Best innings bowling figures of each season."""
    return scorecards.best_bowling_in_match(_wh(spark, landing_dir))


def highest_team_totals_job(spark, landing_dir):
    """The twenty highest team innings totals."""
    return scorecards.highest_team_totals(_wh(spark, landing_dir))


def dismissal_breakdown_job(spark, landing_dir):
    """Wickets by season and dismissal kind, with shares."""
    return rollups.dismissal_breakdown(_wh(spark, landing_dir))


def season_phase_rollup_job(spark, landing_dir):
    """Runs, balls, wickets and run rate by season and phase with subtotals."""
    return rollups.season_phase_rollup(_wh(spark, landing_dir))


def team_phase_rates_job(spark, landing_dir):
    """Batting team scoring per season and phase."""
    return rollups.team_phase_rates(_wh(spark, landing_dir))


def player_career_totals_job(spark, landing_dir):
    """All-time career totals of every player."""
    return rollups.player_career_totals(_wh(spark, landing_dir))


def venue_season_cube_job(spark, landing_dir):
    """First-innings scoring by venue, season, both and overall."""
    return venues.venue_season_cube(_wh(spark, landing_dir))


def extras_by_team_job(spark, landing_dir):
    """Extras conceded per fielding team and season."""
    return rollups.extras_by_team(_wh(spark, landing_dir))


def chase_outcomes_job(spark, landing_dir):
    """Per season, how often the chasing side wins and the mean target."""
    return teams.chase_outcomes(_wh(spark, landing_dir))


def player_of_match_awards_job(spark, landing_dir):
    """Player-of-the-match awards per player and season, against the team's wins."""
    return insights.player_of_match_awards(_wh(spark, landing_dir))


def death_over_specialists_job(spark, landing_dir):
    """Bowlers at the death against their overall figures."""
    return insights.death_over_specialists(_wh(spark, landing_dir))


def dot_ball_pressure_job(spark, landing_dir):
    """Dot-ball share per bowler and season, and wickets after runs of dots."""
    return insights.dot_ball_pressure(_wh(spark, landing_dir))


def venue_toss_trend_job(spark, landing_dir):
    """Fielding first per venue and season: how often, and how often it wins."""
    return insights.venue_toss_trend(_wh(spark, landing_dir))


def league_table_job(spark, landing_dir):
    """Points, net run rate and position per season."""
    return insights.league_table(_wh(spark, landing_dir))


def match_result_audit_job(spark, landing_dir):
    """Recorded results against those recomputed from the balls."""
    return insights.match_result_audit(_wh(spark, landing_dir))


def style_matchups_job(spark, landing_dir):
    """Batting styles against bowling styles per season, by profiles as of the match date."""
    wh = _wh(spark, landing_dir)
    profiles = history.player_profile_history(wh.dim_player, landed_table(spark, landing_dir, "player_register"))
    return matchups.style_matchups(wh, profiles)


def adjusted_player_ratings_job(spark, landing_dir):
    """Runs per ball of batters and bowlers, corrected for opponents and venues."""
    return ratings.adjusted_player_ratings(_wh(spark, landing_dir).distinct_balls("venue_name"))


def player_run_values_job(spark, landing_dir):
    """Batters and bowlers valued by what their balls did to the runs an innings could expect."""
    return values.player_run_values(_wh(spark, landing_dir))


def match_features_job(spark, landing_dir):
    """What was known about both sides before each match."""
    return features.match_features(_wh(spark, landing_dir))


# ---- live feed ------------------------------------------------------------------------

def _run_feed(spark, landing_dir, name="live", derived=None):
    """Run the feed stream over whatever arrived since the last run; the path of its tables."""
    base = work_dir(spark, name, landing_key(landing_dir))
    tables, ckpt = os.path.join(base, "tables"), os.path.join(base, "_checkpoint")
    feed_path = os.path.join(landing_dir, "ball_feed.parquet")
    match_ids = read_matches_job(spark, landing_dir).select("match_id")
    live.run_ball_upsert(spark, feed_path, match_ids, tables, ckpt, derived=derived)
    return tables


def live_ball_upsert_job(spark, landing_dir):
    """Process the live feed as a stream; return the current ball table."""
    return live.current_balls(spark, _run_feed(spark, landing_dir))


def feed_quarantine_job(spark, landing_dir):
    """Process the live feed as a stream; return the malformed events set aside."""
    return live.quarantined_events(spark, _run_feed(spark, landing_dir))


def settle_live_matches_job(spark, landing_dir):
    """Store the balls of matches known only from the live feed in a warehouse that has them too; return them."""
    path = warehouse_path(spark, landing_dir, "warehouse-with-live")
    _load(spark, landing_dir, path)
    return settling.settle_live_matches(spark, path, live_ball_upsert_job(spark, landing_dir))


def live_innings_score_job(spark, landing_dir):
    """Running innings scores from the live ball table."""
    return live.live_innings_score(live_ball_upsert_job(spark, landing_dir))


def live_over_runs_job(spark, landing_dir):
    """Runs, wickets and boundaries per over from the live ball table."""
    return live.live_over_runs(live_ball_upsert_job(spark, landing_dir))


def live_runs_by_window_job(spark, landing_dir):
    """Runs, balls and wickets in ten-minute event-time windows."""
    return live.live_runs_by_window(live_ball_upsert_job(spark, landing_dir))


def live_batter_runs_job(spark, landing_dir):
    """Each batter's runs and balls per live match."""
    return live.live_batter_runs(live_ball_upsert_job(spark, landing_dir))


def live_milestones_job(spark, landing_dir):
    """Process the live feed as a stream that keeps players' milestones current; return them."""
    tables = _run_feed(spark, landing_dir, "live-milestones", {"milestones": milestones.live_milestones})
    return Store(spark, tables).read("milestones").select(*milestones.MILESTONES)


def live_win_probability_job(spark, landing_dir):
    """Process the live feed as a stream that keeps the chasing sides' chances current; return them.

    The model is fitted to the landed matches at the first run and kept, so
    that chances of different days compare.
    """
    model = Store(spark, work_dir(spark, "chase-model", landing_key(landing_dir)))
    weights = model.note("weights")
    if weights is None:
        wh = _wh(spark, landing_dir)
        balls = wh.distinct_balls("batting_team", "bowling_team")
        weights = learning.fit_chase_chance(learning.chase_states(balls, wh.match_rows("winner"), facts.build_fact_innings(balls)))
        model.publish({}, {"weights": weights})
    tables = _run_feed(spark, landing_dir, "live-chances", {"chances": lambda live_balls: chances.live_win_probability(live_balls, weights)})
    return Store(spark, tables).read("chances").drop("part")


def feed_late_events_job(spark, landing_dir):
    """Feed lateness and resends per match, over every landed feed row."""
    return live.feed_late_events(landed_table(spark, landing_dir, "ball_feed"))




# ---- graphs, sketches and models ------------------------------------------------------

def dismissal_pagerank_job(spark, landing_dir):
    """PageRank of players on the who-dismissed-whom graph."""
    return graph.dismissal_pagerank(spark, _wh(spark, landing_dir).distinct_balls("player_dismissed"))


def teammate_components_job(spark, landing_dir):
    """Connected groups of batting partners."""
    return graph.teammate_components(spark, _wh(spark, landing_dir).balls())


def approx_distinct_batters_job(spark, landing_dir):
    """Approximate distinct batters and exact balls per season."""
    return sketches.approx_distinct_batters(_wh(spark, landing_dir).balls())


def approx_innings_score_quantiles_job(spark, landing_dir):
    """Approximate median and 90th percentile of first-innings totals per venue."""
    wh = _wh(spark, landing_dir)
    first = facts.with_match_venue(wh.fact_match_innings, wh.match_rows("venue_name", "venue_city")).where(F.col("inning") == 1)
    return sketches.approx_innings_score_quantiles(first)


def approx_frequent_batters_job(spark, landing_dir):
    """Batters facing at least 0.1% of all balls."""
    return sketches.approx_frequent_batters(_wh(spark, landing_dir).balls())


def win_probability_model_job(spark, landing_dir):
    """Chasing side's win probability after every second-innings ball."""
    wh = _wh(spark, landing_dir)
    balls = wh.distinct_balls("batting_team", "bowling_team")
    return learning.win_probability_model(balls, wh.match_rows("winner"), facts.build_fact_innings(balls))


def first_innings_projection_job(spark, landing_dir):
    """Projected first-innings total after every over."""
    wh = _wh(spark, landing_dir)
    balls = wh.distinct_balls("batting_team", "bowling_team")
    return learning.first_innings_projection(balls, facts.build_fact_innings(balls), wh.match_rows("venue_name"))


def batter_style_clusters_job(spark, landing_dir):
    """Batters clustered into scoring styles."""
    return learning.batter_style_clusters(_wh(spark, landing_dir).distinct_balls())


__all__ = [name for name in dir() if name.endswith("_job")] + ["landing_key", "warehouse_path"]

-- The live ball table in DuckDB SQL: feed events classified, malformed ones
-- set aside, and the best version of every ball position.
WITH ids AS (SELECT DISTINCT id AS match_id FROM matches_raw),
firsts AS (SELECT * FROM ball_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1),
classified AS (
  SELECT f.*, CASE WHEN batter IS NULL OR bowler IS NULL OR non_striker IS NULL THEN 'missing_player'
                   WHEN coalesce(batsman_runs < 0 OR extra_runs < 0 OR total_runs < 0, false) THEN 'negative_runs'
                   WHEN match_id NOT IN (SELECT match_id FROM ids WHERE match_id IS NOT NULL)
                        OR match_id IS NULL THEN 'unknown_match' END AS reason
  FROM firsts f),
live_balls AS (
  SELECT match_id, inning, "over", ball, revision, event_id, batting_team, bowling_team, batter, bowler, non_striker,
         batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, fielder, event_ts
  FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, inning, "over", ball ORDER BY revision DESC, event_id DESC) = 1)

-- uses: live
-- Running score of every live innings.
, g AS (
  SELECT match_id, inning, min(batting_team) AS batting_team, sum(total_runs) AS runs,
         count(*) FILTER (WHERE is_wicket) AS wickets,
         count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
         max(event_ts) AS last_event_ts
  FROM live_balls GROUP BY match_id, inning)
SELECT match_id, inning, batting_team, CAST(runs AS BIGINT) AS runs, CAST(wickets AS BIGINT) AS wickets,
       CAST(legal_balls AS BIGINT) AS legal_balls, (legal_balls // 6) || '.' || (legal_balls % 6) AS overs, last_event_ts
FROM g

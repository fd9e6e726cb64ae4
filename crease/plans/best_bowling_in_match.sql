-- uses: warehouse
-- Per season, the innings figures with most wickets, then fewest runs.
, g AS (
  SELECT match_id, inning, bowler, max(season) AS season, count(*) FILTER (WHERE NOT is_wide AND NOT is_no_ball) AS balls,
         sum(total_runs) - coalesce(sum(extra_runs) FILTER (WHERE is_bye OR is_leg_bye), 0) AS runs_conceded,
         count(*) FILTER (WHERE is_wicket AND dismissal_kind IS NOT NULL AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets
  FROM distinct_fact WHERE bowler IS NOT NULL GROUP BY match_id, inning, bowler)
SELECT season, match_id, inning, bowler, CAST(wickets AS BIGINT) AS wickets, CAST(runs_conceded AS BIGINT) AS runs_conceded,
       CAST(balls AS BIGINT) AS balls
FROM g QUALIFY rank() OVER (PARTITION BY season ORDER BY wickets DESC, runs_conceded) = 1

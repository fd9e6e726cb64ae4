-- uses: warehouse
-- Each bowler's legal balls, runs conceded, credited wickets and economy per innings.
, g AS (
  SELECT match_id, inning, bowler, count(*) FILTER (WHERE NOT is_wide AND NOT is_no_ball) AS balls,
         sum(total_runs) - coalesce(sum(extra_runs) FILTER (WHERE is_bye OR is_leg_bye), 0) AS runs_conceded,
         count(*) FILTER (WHERE is_wicket AND dismissal_kind IS NOT NULL AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets
  FROM distinct_fact WHERE bowler IS NOT NULL GROUP BY match_id, inning, bowler)
SELECT match_id, inning, bowler, CAST(balls AS BIGINT) AS balls, CAST(runs_conceded AS BIGINT) AS runs_conceded,
       CAST(wickets AS BIGINT) AS wickets, CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * runs_conceded) + (balls)) // (2 * (balls))) / 100.0 END AS economy
FROM g

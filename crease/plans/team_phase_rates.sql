-- uses: warehouse
-- Batting team scoring per season and phase.
, g AS (
  SELECT batting_team, season, phase, sum(total_runs) AS runs, count(*) AS balls,
         count(*) FILTER (WHERE is_wicket) AS wickets,
         count(*) FILTER (WHERE is_boundary_four OR is_boundary_six) AS bnd
  FROM distinct_fact WHERE batting_team IS NOT NULL GROUP BY batting_team, season, phase)
SELECT batting_team, season, phase, CAST(runs AS BIGINT) AS runs, CAST(balls AS BIGINT) AS balls,
       CAST(wickets AS BIGINT) AS wickets, CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS run_rate,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (100 * bnd) + (balls)) // (2 * (balls))) / 100.0 END AS boundary_pct
FROM g

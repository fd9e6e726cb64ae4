-- uses: warehouse
-- Runs, balls, wickets and run rate by season and phase with subtotals.
, g AS (
  SELECT season, phase, grouping(season) = 1 AS season_all, grouping(phase) = 1 AS phase_all,
         sum(total_runs) AS runs, count(*) AS balls, count(*) FILTER (WHERE is_wicket) AS wickets
  FROM distinct_fact GROUP BY ROLLUP (season, phase))
SELECT season, phase, season_all, phase_all, CAST(runs AS BIGINT) AS runs, CAST(balls AS BIGINT) AS balls,
       CAST(wickets AS BIGINT) AS wickets, CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS run_rate
FROM g

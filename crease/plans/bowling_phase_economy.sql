-- uses: warehouse
-- The twenty cheapest bowler-seasons with 120 or more legal balls, by phase.
, g AS (
  SELECT bowler AS player_name, season, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE is_wicket) AS wickets,
         count(*) AS balls, sum(total_runs) AS runs,
         count(*) FILTER (WHERE phase = 'Powerplay') AS ppb, sum(total_runs) FILTER (WHERE phase = 'Powerplay') AS ppr,
         count(*) FILTER (WHERE phase = 'Death') AS db, sum(total_runs) FILTER (WHERE phase = 'Death') AS dr
  FROM fact WHERE bowler IS NOT NULL AND NOT is_wide AND NOT is_no_ball GROUP BY bowler, season)
SELECT player_name, season, CAST(matches AS BIGINT) AS matches, CAST(wickets AS BIGINT) AS wickets,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS overall_economy, CASE WHEN (ppb) = 0 THEN NULL ELSE ((2 * 100 * (6 * ppr) + (ppb)) // (2 * (ppb))) / 100.0 END AS pp_economy,
       CASE WHEN (db) = 0 THEN NULL ELSE ((2 * 100 * (6 * dr) + (db)) // (2 * (db))) / 100.0 END AS death_economy, CASE WHEN (wickets) = 0 THEN NULL ELSE ((2 * 100 * (balls) + (wickets)) // (2 * (wickets))) / 100.0 END AS bowling_sr
FROM g WHERE balls >= 120
ORDER BY overall_economy, player_name, season LIMIT 20

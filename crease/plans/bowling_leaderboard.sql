-- uses: warehouse
-- Bowling totals per bowler and season over legal balls, ranked by wickets.
, g AS (
  SELECT bowler AS player_name, season, count(DISTINCT match_id) AS matches,
         count(*) FILTER (WHERE is_wicket) AS wickets, sum(total_runs) AS conceded, count(*) AS balls
  FROM fact WHERE bowler IS NOT NULL AND NOT is_wide AND NOT is_no_ball GROUP BY bowler, season)
SELECT player_name, season, CAST(matches AS BIGINT) AS matches, CAST(wickets AS BIGINT) AS wickets,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * conceded) + (balls)) // (2 * (balls))) / 100.0 END AS economy, CASE WHEN (wickets) = 0 THEN NULL ELSE ((2 * 100 * (balls) + (wickets)) // (2 * (wickets))) / 100.0 END AS bowling_average,
       CAST(rank() OVER (PARTITION BY season ORDER BY wickets DESC) AS INTEGER) AS season_rank
FROM g

-- uses: warehouse
-- Bowling by season over legal balls of the player found by '%a%'.
, g AS (
  SELECT season, count(DISTINCT match_id) AS matches, count(*) AS balls, sum(total_runs) AS runs,
         count(*) FILTER (WHERE is_wicket) AS wickets
  FROM fact WHERE bowler = (SELECT min(player_name) FROM dim_player WHERE player_name ILIKE '%a%') AND NOT is_wide AND NOT is_no_ball GROUP BY season)
SELECT season, CAST(matches AS BIGINT) AS matches, CAST(balls AS BIGINT) AS balls_bowled, CAST(runs AS BIGINT) AS runs_given,
       CAST(wickets AS BIGINT) AS wickets, CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (6 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS economy, CASE WHEN (wickets) = 0 THEN NULL ELSE ((2 * 100 * (balls) + (wickets)) // (2 * (wickets))) / 100.0 END AS strike_rate
FROM g

-- uses: warehouse
-- Batting by season of the player found by '%a%'.
, g AS (
  SELECT season, count(DISTINCT match_id) AS innings, sum(batsman_runs) AS runs, max(batsman_runs) AS hs,
         count(*) AS balls, count(*) FILTER (WHERE is_boundary_four) AS fours, count(*) FILTER (WHERE is_boundary_six) AS sixes
  FROM fact WHERE batter = (SELECT min(player_name) FROM dim_player WHERE player_name ILIKE '%a%') GROUP BY season)
SELECT season, CAST(innings AS BIGINT) AS innings, CAST(runs AS BIGINT) AS total_runs, CAST(hs AS INTEGER) AS high_score,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (runs) + (balls)) // (2 * (balls))) / 100.0 END AS avg_per_ball, CAST(fours AS BIGINT) AS fours, CAST(sixes AS BIGINT) AS sixes,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (100 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS strike_rate
FROM g

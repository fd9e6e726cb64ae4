-- uses: warehouse
-- Batting totals per batter and season, ranked by runs within the season.
, g AS (
  SELECT batter AS player_name, season, count(DISTINCT match_id) AS innings,
         sum(batsman_runs) AS runs, count(*) AS balls, count(*) FILTER (WHERE is_wicket) AS wkts,
         count(*) FILTER (WHERE is_boundary_six) AS sixes, count(*) FILTER (WHERE is_boundary_four) AS fours
  FROM fact WHERE batter IS NOT NULL GROUP BY batter, season)
SELECT player_name, season, CAST(innings AS BIGINT) AS innings, CAST(runs AS BIGINT) AS runs,
       CASE WHEN (wkts) = 0 THEN NULL ELSE ((2 * 100 * (runs) + (wkts)) // (2 * (wkts))) / 100.0 END AS average, CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (100 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS strike_rate,
       CAST(sixes AS BIGINT) AS sixes, CAST(fours AS BIGINT) AS fours,
       CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS season_rank
FROM g

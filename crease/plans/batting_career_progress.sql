-- uses: warehouse
-- Each season's top-10 run scorers with career runs to date.
, g AS (
  SELECT batter AS player_name, season, count(DISTINCT match_id) AS innings, sum(batsman_runs) AS runs,
         count(*) AS balls, count(*) FILTER (WHERE is_wicket) AS wkts, max(batsman_runs) AS high_score,
         count(*) FILTER (WHERE is_boundary_four) AS fours, count(*) FILTER (WHERE is_boundary_six) AS sixes
  FROM fact WHERE batter IS NOT NULL GROUP BY batter, season),
c AS (
  SELECT *, sum(runs) OVER (PARTITION BY player_name ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS career,
         rank() OVER (PARTITION BY season ORDER BY runs DESC) AS rk
  FROM g)
SELECT player_name, season, CAST(innings AS BIGINT) AS innings, CAST(runs AS BIGINT) AS runs,
       CAST(high_score AS INTEGER) AS high_score, CAST(fours AS BIGINT) AS fours, CAST(sixes AS BIGINT) AS sixes,
       CASE WHEN (balls) = 0 THEN NULL ELSE ((2 * 100 * (100 * runs) + (balls)) // (2 * (balls))) / 100.0 END AS strike_rate, CASE WHEN (wkts) = 0 THEN NULL ELSE ((2 * 100 * (runs) + (wkts)) // (2 * (wkts))) / 100.0 END AS avg_runs,
       CAST(rk AS INTEGER) AS season_rank, CAST(career AS BIGINT) AS career_runs_to_date
FROM c WHERE rk <= 10

-- uses: warehouse
-- Last five matches against all matches per batter; top twenty by improvement.
, pm AS (
  SELECT batter, match_id, match_date, sum(batsman_runs) AS runs, count(*) AS balls FROM fact
  WHERE batter IS NOT NULL GROUP BY batter, match_id, match_date),
r AS (
  SELECT *, CASE WHEN (balls) = 0 THEN NULL ELSE (200 * (100 * runs) + (balls)) // (2 * (balls)) END AS sr_h,
         row_number() OVER (PARTITION BY batter ORDER BY match_date DESC NULLS LAST, match_id DESC) AS recency
  FROM pm),
a AS (
  SELECT batter AS player_name,
         CASE WHEN (count(runs) FILTER (WHERE recency <= 5)) = 0 THEN NULL ELSE (200 * (sum(runs) FILTER (WHERE recency <= 5)) + (count(runs) FILTER (WHERE recency <= 5))) // (2 * (count(runs) FILTER (WHERE recency <= 5))) END AS a5,
         CASE WHEN (count(runs)) = 0 THEN NULL ELSE (200 * (sum(runs)) + (count(runs))) // (2 * (count(runs))) END AS ca,
         CASE WHEN (100 * count(sr_h) FILTER (WHERE recency <= 5)) = 0 THEN NULL ELSE (200 * (sum(sr_h) FILTER (WHERE recency <= 5)) + (100 * count(sr_h) FILTER (WHERE recency <= 5))) // (2 * (100 * count(sr_h) FILTER (WHERE recency <= 5))) END AS s5,
         CASE WHEN (100 * count(sr_h)) = 0 THEN NULL ELSE (200 * (sum(sr_h)) + (100 * count(sr_h))) // (2 * (100 * count(sr_h))) END AS cs
  FROM r GROUP BY batter)
SELECT player_name, a5 / 100.0 AS avg_last_5, ca / 100.0 AS career_avg, (a5 - ca) / 100.0 AS form_delta
FROM a WHERE ca > 500 ORDER BY a5 - ca DESC NULLS LAST, player_name LIMIT 20

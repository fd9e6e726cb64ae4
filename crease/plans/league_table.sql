-- uses: warehouse
-- Points, net run rate and position per season.
, i AS (
  SELECT match_id, inning, min(batting_team) AS side, sum(total_runs) AS r,
         CASE WHEN count(*) FILTER (WHERE is_wicket) >= 10 THEN 120
              ELSE count(*) FILTER (WHERE NOT is_wide AND NOT is_no_ball) END AS b
  FROM distinct_fact WHERE inning IN (1, 2) GROUP BY match_id, inning),
teams AS (
  SELECT DISTINCT match_id, season, winner, t FROM (
    SELECT *, team1 AS t FROM dim_match UNION ALL SELECT *, team2 AS t FROM dim_match) WHERE t IS NOT NULL),
points AS (
  SELECT season, t, CAST(sum(CASE WHEN winner IS NULL THEN 1 WHEN winner = t THEN 2 ELSE 0 END) AS BIGINT) AS p
  FROM teams GROUP BY season, t),
sums AS (
  SELECT season, t, sum(r) FILTER (WHERE own) AS r1, nullif(sum(b) FILTER (WHERE own), 0) AS b1,
         sum(r) FILTER (WHERE NOT own) AS r2, nullif(sum(b) FILTER (WHERE NOT own), 0) AS b2
  FROM (SELECT season, t, r, b, coalesce(side = t, false) AS own FROM teams JOIN i USING (match_id)
        WHERE winner IS NOT NULL AND match_id IN (SELECT match_id FROM i GROUP BY match_id HAVING count(*) = 2))
  GROUP BY season, t),
rates AS (  -- 6 r1 / b1 - 6 r2 / b2, rounded half away from zero in whole numbers
  SELECT season, t, sign(r1 * b2 - r2 * b1) * ((12000 * abs(r1 * b2 - r2 * b1) + b1 * b2) // (2 * b1 * b2)) / 1000.0 AS n
  FROM sums)
SELECT season, t, p, n,
       CAST(rank() OVER (PARTITION BY season ORDER BY p DESC, n DESC NULLS LAST) AS INTEGER)
FROM points LEFT JOIN rates USING (season, t)

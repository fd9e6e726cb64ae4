-- uses: warehouse
-- The fifteen highest-scoring venues by mean innings total.
, v AS (
  SELECT i.*, dm.venue_name, dm.venue_city AS city FROM innings i JOIN dim_match dm USING (match_id)),
g AS (
  SELECT venue_name, city, count(DISTINCT match_id) AS total_matches,
         sum(total_runs) AS s, count(total_runs) AS n, sum(run_rate_h) AS srr, count(run_rate_h) AS nrr,
         sum(powerplay_runs) AS spp, count(powerplay_runs) AS npp
  FROM v GROUP BY venue_name, city)
SELECT venue_name, city, CAST(total_matches AS BIGINT) AS total_matches, CASE WHEN (n) = 0 THEN NULL ELSE ((2 * 10 * (s) + (n)) // (2 * (n))) / 10.0 END AS avg_score,
       CASE WHEN (100 * nrr) = 0 THEN NULL ELSE ((2 * 100 * (srr) + (100 * nrr)) // (2 * (100 * nrr))) / 100.0 END AS avg_rr, CASE WHEN (npp) = 0 THEN NULL ELSE ((2 * 10 * (spp) + (npp)) // (2 * (npp))) / 10.0 END AS avg_pp
FROM g WHERE total_matches >= 2
ORDER BY avg_score DESC, venue_name, city NULLS LAST LIMIT 15

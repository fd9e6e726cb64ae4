-- uses: warehouse
-- First- against second-innings scoring per venue with five or more matches.
, v AS (
  SELECT i.*, dm.venue_name, dm.venue_city AS city FROM innings i JOIN dim_match dm USING (match_id)),
g AS (
  SELECT venue_name, city, count(DISTINCT match_id) AS total_matches,
         sum(total_runs) FILTER (WHERE inning = 1) AS s1, count(total_runs) FILTER (WHERE inning = 1) AS n1,
         sum(total_runs) FILTER (WHERE inning = 2) AS s2, count(total_runs) FILTER (WHERE inning = 2) AS n2,
         sum(powerplay_runs) AS spp, count(powerplay_runs) AS npp,
         sum(death_runs) AS sd, count(death_runs) AS nd,
         sum(run_rate_h) AS srr, count(run_rate_h) AS nrr
  FROM v GROUP BY venue_name, city),
r AS (
  SELECT venue_name, city, total_matches, CASE WHEN (n1) = 0 THEN NULL ELSE ((2 * 10 * (s1) + (n1)) // (2 * (n1))) / 10.0 END AS a1, CASE WHEN (n2) = 0 THEN NULL ELSE ((2 * 10 * (s2) + (n2)) // (2 * (n2))) / 10.0 END AS a2,
         CASE WHEN (npp) = 0 THEN NULL ELSE ((2 * 10 * (spp) + (npp)) // (2 * (npp))) / 10.0 END AS app, CASE WHEN (nd) = 0 THEN NULL ELSE ((2 * 10 * (sd) + (nd)) // (2 * (nd))) / 10.0 END AS ad, CASE WHEN (100 * nrr) = 0 THEN NULL ELSE ((2 * 100 * (srr) + (100 * nrr)) // (2 * (100 * nrr))) / 100.0 END AS arr
  FROM g WHERE total_matches >= 5)
SELECT venue_name, city, CAST(total_matches AS BIGINT) AS total_matches, a1 AS avg_1st_innings,
       a2 AS avg_2nd_innings, round(a1 - a2, 1) AS scoring_diff, app AS avg_pp_runs, ad AS avg_death_runs,
       arr AS avg_run_rate,
       CASE WHEN a1 > 175 THEN 'Batting Paradise' WHEN a1 < 145 THEN 'Bowling Friendly' ELSE 'Balanced' END
         AS pitch_type_label
FROM r

-- uses: warehouse
-- First-innings scoring by venue and season, each alone, and overall.
, v AS (
  SELECT i.match_id, i.total_runs, dm.venue_name, dm.venue_city AS city, dm.season
  FROM innings i JOIN dim_match dm USING (match_id) WHERE i.inning = 1),
g AS (
  SELECT venue_name, city, season, grouping(venue_name) = 1 AS venue_all, grouping(season) = 1 AS season_all,
         count(DISTINCT match_id) AS matches, sum(total_runs) AS s, count(total_runs) AS n, max(total_runs) AS mx
  FROM v GROUP BY GROUPING SETS ((venue_name, city, season), (venue_name, city), (season), ()))
SELECT venue_name, city, season, venue_all, season_all, CAST(matches AS BIGINT) AS matches,
       CASE WHEN (n) = 0 THEN NULL ELSE ((2 * 10 * (s) + (n)) // (2 * (n))) / 10.0 END AS avg_first_innings, CAST(mx AS BIGINT) AS max_first_innings
FROM g

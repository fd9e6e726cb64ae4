-- uses: warehouse
-- Each team's wins at its register home ground and away.
, home AS (
  SELECT team_name, arg_max(home_ground, (updated_at, short_name, home_city, home_ground, founded_year)) AS home_ground
  FROM team_register GROUP BY team_name),
t AS (
  SELECT DISTINCT match_id, venue_name, winner, team_name FROM (
    SELECT match_id, venue_name, winner, team1 AS team_name FROM dim_match WHERE winner IS NOT NULL
    UNION ALL SELECT match_id, venue_name, winner, team2 FROM dim_match WHERE winner IS NOT NULL)
  WHERE team_name IS NOT NULL),
g AS (
  SELECT t.team_name, CASE WHEN t.venue_name = h.home_ground THEN 'home' ELSE 'away' END AS venue_type,
         count(*) AS matches, count(*) FILTER (WHERE t.winner = t.team_name) AS wins
  FROM t LEFT JOIN home h ON t.team_name = h.team_name GROUP BY 1, 2)
SELECT team_name, venue_type, CAST(matches AS BIGINT) AS matches, CAST(wins AS BIGINT) AS wins,
       CASE WHEN (matches) = 0 THEN NULL ELSE ((2 * 10 * (100 * wins) + (matches)) // (2 * (matches))) / 10.0 END AS win_pct
FROM g

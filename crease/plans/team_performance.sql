-- uses: warehouse
-- Wins and losses per team and season over decided matches.
, t AS (
  SELECT DISTINCT match_id, season, winner, team_name FROM (
    SELECT match_id, season, winner, team1 AS team_name FROM dim_match WHERE winner IS NOT NULL
    UNION ALL SELECT match_id, season, winner, team2 FROM dim_match WHERE winner IS NOT NULL)
  WHERE team_name IS NOT NULL),
g AS (
  SELECT team_name, season, count(*) AS played, count(*) FILTER (WHERE winner = team_name) AS wins,
         count(*) FILTER (WHERE winner <> team_name) AS losses
  FROM t GROUP BY team_name, season)
SELECT team_name, season, CAST(played AS BIGINT) AS matches_played, CAST(wins AS BIGINT) AS wins,
       CAST(losses AS BIGINT) AS losses, CASE WHEN (played) = 0 THEN NULL ELSE ((2 * 10 * (100 * wins) + (played)) // (2 * (played))) / 10.0 END AS win_pct
FROM g

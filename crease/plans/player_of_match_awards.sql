-- uses: warehouse
-- Awards per player and season, and the share of the player's teams' wins that earned one.
, members AS (
  SELECT DISTINCT * FROM (
    SELECT season, batter AS p, batting_team AS t FROM fact UNION ALL
    SELECT season, non_striker, batting_team FROM fact UNION ALL SELECT season, bowler, bowling_team FROM fact)
  WHERE p IS NOT NULL AND t IS NOT NULL),
a AS (SELECT player_of_match AS p, season, count(*) AS awards FROM dim_match
      WHERE player_of_match IS NOT NULL GROUP BY ALL),
w AS (SELECT x.p, x.season, count(*) AS wins, count(*) FILTER (WHERE m.player_of_match = x.p) AS earned
      FROM members x JOIN dim_match m ON m.season = x.season AND m.winner = x.t GROUP BY ALL)
SELECT a.p, a.season, awards, coalesce(earned, 0), coalesce(wins, 0), ((2000 * earned + wins) // (2 * wins)) / 10.0
FROM a LEFT JOIN w ON a.p = w.p AND a.season = w.season

-- uses: warehouse
-- Every ordered (team1, team2) pair: matches, wins of each side, no-results.
SELECT team1 AS team_a, team2 AS team_b, CAST(count(*) AS BIGINT) AS total_matches,
       CAST(count(*) FILTER (WHERE winner = team1) AS BIGINT) AS team_a_wins,
       CAST(count(*) FILTER (WHERE winner = team2) AS BIGINT) AS team_b_wins,
       CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_result
FROM dim_match WHERE team1 IS NOT NULL AND team2 IS NOT NULL GROUP BY team1, team2

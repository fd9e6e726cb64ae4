-- uses: warehouse
-- Header of the decided match with the smallest id, if it has one.
SELECT match_date AS full_date, season, venue_name, venue_city AS city, team1 AS team_1, team2 AS team_2, toss_winner,
       toss_decision, winner, win_by_runs, win_by_wickets, player_of_match
FROM dim_match WHERE match_id = (SELECT min(match_id) FROM dim_match)
  AND match_date IS NOT NULL AND venue_name IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL
  AND toss_winner IS NOT NULL AND winner IS NOT NULL

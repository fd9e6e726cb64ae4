-- uses: warehouse
-- Names the warehouse cannot resolve, by role, with the rows naming them.
, balls AS (SELECT * FROM d_read WHERE match_id IN (SELECT match_id FROM dim_match)),
refs AS (
  SELECT 'player_dismissed' AS role, 'player' AS kind, player_dismissed AS name FROM balls
  UNION ALL SELECT 'fielder', 'player', fielder FROM balls
  UNION ALL SELECT 'batting_team', 'team', batting_team FROM balls
  UNION ALL SELECT 'bowling_team', 'team', bowling_team FROM balls
  UNION ALL SELECT 'player_of_match', 'player', player_of_match FROM m_first
  UNION ALL SELECT 'toss_winner', 'team', toss_winner FROM m_first
  UNION ALL SELECT 'winner', 'team', winner FROM m_first),
known AS (SELECT 'player' AS kind, player_name AS name FROM dim_player UNION ALL SELECT 'team', team_name FROM dim_team)
SELECT role, name, CAST(count(*) AS BIGINT) AS rows
FROM refs WHERE name IS NOT NULL AND (kind, name) NOT IN (SELECT (kind, name) FROM known)
GROUP BY role, name

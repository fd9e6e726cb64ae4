-- uses: warehouse
-- The current player with the smallest name matching '%a%', case ignored.
SELECT player_name FROM (SELECT min(player_name) AS player_name FROM dim_player WHERE player_name ILIKE '%a%')
WHERE player_name IS NOT NULL

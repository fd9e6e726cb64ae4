-- uses: warehouse
-- Distinct names seen as batter, bowler or non-striker.
SELECT player_name, true AS is_current FROM dim_player

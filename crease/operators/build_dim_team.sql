-- uses: warehouse
-- Distinct team names seen as team1 or team2.
SELECT team_name, true AS is_current FROM dim_team

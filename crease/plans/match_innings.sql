-- uses: warehouse
-- Innings lines of the match with the smallest id.
SELECT inning, batting_team, CAST(total_runs AS BIGINT) AS total_runs, CAST(total_wickets AS BIGINT) AS total_wickets,
       ((20 * balls + 6) // 12) / 10.0 AS total_overs, run_rate_h / 100.0 AS run_rate,
       CAST(powerplay_runs AS BIGINT) AS powerplay_runs, CAST(middle_runs AS BIGINT) AS middle_runs,
       CAST(death_runs AS BIGINT) AS death_runs
FROM innings WHERE match_id = (SELECT min(match_id) FROM dim_match) AND batting_team IS NOT NULL

-- uses: warehouse
-- The per-innings aggregate rebuilt from the ball fact.
SELECT match_id, match_date, inning, batting_team, bowling_team, CAST(total_runs AS BIGINT) AS total_runs,
       CAST(total_wickets AS BIGINT) AS total_wickets, ((20 * balls + 6) // 12) / 10.0 AS total_overs,
       CAST(powerplay_runs AS BIGINT) AS powerplay_runs, CAST(middle_runs AS BIGINT) AS middle_runs,
       CAST(death_runs AS BIGINT) AS death_runs, CAST(extras AS BIGINT) AS extras, run_rate_h / 100.0 AS run_rate
FROM innings

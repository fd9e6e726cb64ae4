-- uses: warehouse
-- The twenty highest team innings totals of innings 1 and 2.
SELECT match_id, match_date, inning, batting_team, bowling_team, CAST(total_runs AS BIGINT) AS total_runs,
       CAST(total_wickets AS BIGINT) AS total_wickets, ((20 * balls + 6) // 12) / 10.0 AS total_overs
FROM innings WHERE inning IN (1, 2) AND batting_team IS NOT NULL
ORDER BY total_runs DESC, match_id, inning, batting_team NULLS LAST, bowling_team NULLS LAST LIMIT 20

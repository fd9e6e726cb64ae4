-- uses: warehouse
-- All-time totals of every name seen as batter, bowler or non-striker.
, r AS (
  SELECT batter AS player_name, 'bat' AS role, * FROM distinct_fact WHERE batter IS NOT NULL
  UNION ALL SELECT bowler, 'bowl', * FROM distinct_fact WHERE bowler IS NOT NULL
  UNION ALL SELECT non_striker, 'ns', * FROM distinct_fact WHERE non_striker IS NOT NULL)
SELECT player_name, CAST(count(DISTINCT match_id) AS BIGINT) AS matches, CAST(count(DISTINCT season) AS BIGINT) AS seasons,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date,
       CAST(coalesce(sum(batsman_runs) FILTER (WHERE role = 'bat'), 0) AS BIGINT) AS bat_runs,
       CAST(count(*) FILTER (WHERE role = 'bat' AND NOT is_wide) AS BIGINT) AS bat_balls,
       CAST(count(*) FILTER (WHERE role = 'bowl' AND NOT is_wide AND NOT is_no_ball) AS BIGINT) AS bowl_balls,
       CAST(count(*) FILTER (WHERE role = 'bowl' AND is_wicket AND dismissal_kind IS NOT NULL
                             AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS BIGINT) AS bowl_wickets
FROM r GROUP BY player_name

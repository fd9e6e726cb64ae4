-- uses: warehouse
-- Career head-to-head of every batter against every bowler.
SELECT batter, bowler, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE NOT is_wide) AS BIGINT) AS balls, CAST(sum(batsman_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE is_boundary_four) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE is_boundary_six) AS BIGINT) AS sixes,
       CAST(count(*) FILTER (WHERE is_wicket AND player_dismissed = batter AND dismissal_kind IS NOT NULL
                             AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS BIGINT) AS dismissals
FROM distinct_fact WHERE batter IS NOT NULL AND bowler IS NOT NULL GROUP BY batter, bowler

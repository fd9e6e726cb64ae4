-- uses: warehouse
-- Runs and wickets per over with running totals.
, o AS (
  SELECT match_id, inning, over_num, sum(total_runs) AS over_runs, count(*) FILTER (WHERE is_wicket) AS over_wickets,
         count(*) FILTER (WHERE NOT is_wide AND NOT is_no_ball) AS legal_balls
  FROM distinct_fact GROUP BY match_id, inning, over_num)
SELECT match_id, inning, over_num, CAST(over_runs AS BIGINT) AS over_runs, CAST(over_wickets AS BIGINT) AS over_wickets,
       CAST(legal_balls AS BIGINT) AS legal_balls,
       CAST(sum(over_runs) OVER (PARTITION BY match_id, inning ORDER BY over_num) AS BIGINT) AS cum_runs,
       CAST(sum(over_wickets) OVER (PARTITION BY match_id, inning ORDER BY over_num) AS BIGINT) AS cum_wickets
FROM o

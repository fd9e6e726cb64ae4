-- uses: warehouse
-- Runs and balls of each stretch between two wickets.
, b AS (
  SELECT *, CAST(1 + coalesce(sum(CAST(is_wicket AS INTEGER)) OVER (PARTITION BY match_id, inning
               ORDER BY over_num, ball_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER)
               AS partnership_no
  FROM distinct_fact),
g AS (
  SELECT match_id, inning, partnership_no, arg_min(batter, (over_num, ball_num)) AS a,
         arg_min(non_striker, (over_num, ball_num)) AS ns, sum(total_runs) AS runs, count(*) AS balls,
         arg_max(is_wicket, (over_num, ball_num)) AS ended_by_wicket
  FROM b GROUP BY match_id, inning, partnership_no)
SELECT match_id, inning, partnership_no, CASE WHEN ns IS NULL OR a <= ns THEN a ELSE ns END AS batter_1,
       CASE WHEN ns IS NULL OR a <= ns THEN ns ELSE a END AS batter_2, CAST(runs AS BIGINT) AS runs,
       CAST(balls AS BIGINT) AS balls, ended_by_wicket
FROM g

-- uses: warehouse
-- Team score at each wicket, numbered in ball order.
, s AS (
  SELECT *, sum(total_runs) OVER (PARTITION BY match_id, inning ORDER BY over_num, ball_num
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
  FROM distinct_fact)
SELECT match_id, inning,
       CAST(row_number() OVER (PARTITION BY match_id, inning ORDER BY over_num, ball_num) AS INTEGER) AS wicket_no,
       CAST(score AS BIGINT) AS score, over_num, ball_num, player_dismissed
FROM s WHERE is_wicket

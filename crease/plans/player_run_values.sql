-- uses: warehouse
, b AS (
  SELECT f.* FROM distinct_fact f JOIN dim_match m USING (match_id) WHERE m.winner IS NOT NULL AND f.inning IN (1, 2)),
s AS (
  SELECT *, count(*) FILTER (WHERE NOT is_wide AND NOT is_no_ball) OVER earlier AS legal,
         count(*) FILTER (WHERE is_wicket) OVER earlier AS wkts,
         sum(total_runs) OVER (PARTITION BY match_id, inning ORDER BY over_num, ball_num
                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
  FROM b WINDOW earlier AS (PARTITION BY match_id, inning ORDER BY over_num, ball_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (
  SELECT inning, legal, wkts, avg(most) AS expected
  FROM (SELECT match_id, inning, legal, wkts, arg_min(to_come, (over_num, ball_num)) AS most FROM s GROUP BY ALL) GROUP BY ALL),
v AS (
  SELECT s.*, total_runs - expected
         + coalesce(lead(expected) OVER (PARTITION BY match_id, s.inning ORDER BY over_num, ball_num), 0) AS value
  FROM s JOIN e ON s.inning = e.inning AND s.legal = e.legal AND s.wkts = e.wkts),
r AS (
  SELECT batter AS player_name, 'batter' AS role, value FROM v UNION ALL SELECT bowler, 'bowler', -value FROM v)
SELECT player_name, role, count(*) AS balls, CASE WHEN abs(sum(value)) < 1e-9 THEN 0 ELSE sum(value) END AS run_value
FROM r WHERE player_name IS NOT NULL GROUP BY player_name, role

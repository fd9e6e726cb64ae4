-- uses: warehouse
-- Dot-ball share per bowler and season, and wickets just after three dots in a row.
, b AS (SELECT *, NOT is_wide AND NOT is_no_ball AS legal FROM distinct_fact),
d AS (SELECT *, legal AND total_runs = 0 AS dot FROM b),
p AS (
  SELECT *, lag(dot, 1) OVER w AND lag(dot, 2) OVER w AND lag(dot, 3) OVER w AS next,
         lag(dot, 2) OVER w AND lag(dot, 3) OVER w AND lag(dot, 4) OVER w AS second
  FROM d WINDOW w AS (PARTITION BY match_id, inning ORDER BY over_num, ball_num))
SELECT bowler, season, count(*) FILTER (WHERE legal), count(*) FILTER (WHERE dot),
       CASE WHEN count(*) FILTER (WHERE legal) > 0 THEN
         ((20000 * count(*) FILTER (WHERE dot) + count(*) FILTER (WHERE legal)) // (2 * count(*) FILTER (WHERE legal))) / 100.0 END,
       count(*) FILTER (WHERE is_wicket),
       count(*) FILTER (WHERE is_wicket AND (coalesce(next, false) OR coalesce(second, false)))
FROM p WHERE bowler IS NOT NULL GROUP BY bowler, season

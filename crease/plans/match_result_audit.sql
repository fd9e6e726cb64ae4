-- uses: warehouse
-- Recorded results against those recomputed from the balls.
, s AS (
  SELECT match_id,
         min(batting_team) FILTER (WHERE inning = 1) AS s1, min(batting_team) FILTER (WHERE inning = 2) AS s2,
         sum(total_runs) FILTER (WHERE inning = 1) AS r1, sum(total_runs) FILTER (WHERE inning = 2) AS r2,
         count(*) FILTER (WHERE inning = 2 AND is_wicket) AS w2
  FROM distinct_fact GROUP BY match_id),
t AS (
  SELECT m.match_id, m.winner, m.win_by_runs, m.win_by_wickets, r1, r2,
         CASE WHEN r1 > r2 THEN s1 WHEN r2 > r1 THEN s2 END AS bw,
         CASE WHEN r1 + r2 IS NOT NULL THEN greatest(r1 - r2, 0) END AS br,
         CASE WHEN r1 + r2 IS NOT NULL THEN CASE WHEN r2 > r1 THEN 10 - w2 ELSE 0 END END AS bk
  FROM dim_match m LEFT JOIN s USING (match_id) WHERE m.winner IS NOT NULL)
SELECT *, CASE WHEN br IS NULL THEN 'no_balls' WHEN bw <> winner THEN 'winner_differs'
               WHEN br <> win_by_runs OR bk <> win_by_wickets THEN 'margin_differs' ELSE 'agrees' END
FROM t

-- uses: warehouse
-- Bowlers at the death against their overall figures, legal balls only.
, g AS (
  SELECT bowler, count(*) AS n, count(*) FILTER (WHERE is_wicket) AS w, sum(total_runs) AS r,
         count(*) FILTER (WHERE phase = 'Death') AS dn, count(*) FILTER (WHERE phase = 'Death' AND is_wicket) AS dw,
         sum(total_runs) FILTER (WHERE phase = 'Death') AS dr
  FROM distinct_fact WHERE NOT is_wide AND NOT is_no_ball AND bowler IS NOT NULL GROUP BY bowler),
h AS (
  SELECT *, (1200 * r + n) // (2 * n) AS e, CASE WHEN w > 0 THEN (200 * n + w) // (2 * w) END AS s,
         (1200 * dr + dn) // (2 * dn) AS de, CASE WHEN dw > 0 THEN (200 * dn + dw) // (2 * dw) END AS ds
  FROM g WHERE dn >= 120)
SELECT bowler, n, w, e / 100.0, s / 100.0, dn, dw, de / 100.0, ds / 100.0, (de - e) / 100.0, (ds - s) / 100.0 FROM h

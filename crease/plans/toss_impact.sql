-- uses: warehouse
-- Toss-winner win rate per venue, city and decision; groups of ten or more.
, g AS (
  SELECT venue_name, venue_city AS city, toss_decision, count(*) AS total,
         count(*) FILTER (WHERE toss_winner = winner) AS toss_wins,
         sum(win_by_runs) FILTER (WHERE win_by_runs > 0) AS r_sum, count(*) FILTER (WHERE win_by_runs > 0) AS r_n,
         sum(win_by_wickets) FILTER (WHERE win_by_wickets > 0) AS w_sum, count(*) FILTER (WHERE win_by_wickets > 0) AS w_n
  FROM dim_match WHERE winner IS NOT NULL GROUP BY venue_name, venue_city, toss_decision)
SELECT venue_name, city, toss_decision, CAST(total AS BIGINT) AS total_matches, CAST(toss_wins AS BIGINT) AS toss_wins,
       CASE WHEN (total) = 0 THEN NULL ELSE ((2 * 10 * (100 * toss_wins) + (total)) // (2 * (total))) / 10.0 END AS win_pct_after_toss,
       CASE WHEN (r_n) = 0 THEN NULL ELSE ((2 * 10 * (r_sum) + (r_n)) // (2 * (r_n))) / 10.0 END AS avg_win_by_runs, CASE WHEN (w_n) = 0 THEN NULL ELSE ((2 * 10 * (w_sum) + (w_n)) // (2 * (w_n))) / 10.0 END AS avg_win_by_wickets
FROM g WHERE total >= 10

-- uses: warehouse
-- Venue and toss-decision pairs (city ignored) where the toss winner wins most; top 20.
, g AS (
  SELECT venue_name, toss_decision, count(*) AS total, count(*) FILTER (WHERE toss_winner = winner) AS toss_wins
  FROM dim_match WHERE winner IS NOT NULL GROUP BY venue_name, toss_decision)
SELECT venue_name, toss_decision, CAST(total AS BIGINT) AS total, CAST(toss_wins AS BIGINT) AS toss_wins,
       CASE WHEN (total) = 0 THEN NULL ELSE ((2 * 10 * (100 * toss_wins) + (total)) // (2 * (total))) / 10.0 END AS win_pct
FROM g WHERE total >= 3
ORDER BY win_pct DESC, venue_name, toss_decision LIMIT 20

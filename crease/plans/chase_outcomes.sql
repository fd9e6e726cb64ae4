-- uses: warehouse
-- Per season, how often the side batting second wins and the mean target.
, c AS (
  SELECT match_id, count(DISTINCT batting_team) FILTER (WHERE inning = 2) AS chasers,
         min(batting_team) FILTER (WHERE inning = 2) AS chaser,
         sum(total_runs) FILTER (WHERE inning = 1) AS first_runs
  FROM innings GROUP BY match_id),
m AS (
  SELECT dm.season, dm.winner, c.chaser, c.first_runs + 1 AS target
  FROM dim_match dm JOIN c USING (match_id) WHERE dm.winner IS NOT NULL AND c.chasers = 1),
g AS (
  SELECT season, count(*) AS chases, count(*) FILTER (WHERE winner = chaser) AS won,
         sum(target) AS ts, count(target) AS tn FROM m GROUP BY season)
SELECT season, CAST(chases AS BIGINT) AS chases, CAST(won AS BIGINT) AS chases_won,
       CASE WHEN (chases) = 0 THEN NULL ELSE ((2 * 10 * (100 * won) + (chases)) // (2 * (chases))) / 10.0 END AS chase_win_pct, CASE WHEN (tn) = 0 THEN NULL ELSE ((2 * 10 * (ts) + (tn)) // (2 * (tn))) / 10.0 END AS avg_target
FROM g

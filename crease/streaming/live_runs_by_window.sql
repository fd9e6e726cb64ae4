-- uses: live
-- Runs, balls and wickets of all live matches in ten-minute windows.
, w AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start FROM live_balls)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(count(*) AS BIGINT) AS balls, CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE is_wicket) AS BIGINT) AS wickets
FROM w GROUP BY window_start

-- Feed lateness and resends per match over every landed feed row.
WITH e AS (
  SELECT event_id, arg_min(match_id, received_ts) AS match_id, arg_min(event_ts, received_ts) AS event_ts,
         min(received_ts) AS arrived,
         count(*) AS copies
  FROM ball_feed GROUP BY event_id),
d AS (SELECT *, (epoch_us(arrived) - epoch_us(event_ts)) / 1000000.0 AS delay FROM e)
SELECT match_id, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE delay > 600) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS resent_events, max(delay) AS max_delay_seconds
FROM d GROUP BY match_id

-- uses: live
-- The first ball at which a batter's runs or a bowler's wickets reach a milestone.
, w AS (
  SELECT *, CASE WHEN is_wicket AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field') THEN 1 ELSE 0 END AS wicket
  FROM live_balls),
c AS (
  SELECT *, sum(batsman_runs) OVER (PARTITION BY match_id, inning, batter ORDER BY "over", ball) AS runs,
         sum(wicket) OVER (PARTITION BY match_id, inning, bowler ORDER BY "over", ball) AS wickets,
         lag(wicket) OVER (PARTITION BY match_id, inning, bowler ORDER BY "over", ball)
           + lag(wicket, 2) OVER (PARTITION BY match_id, inning, bowler ORDER BY "over", ball) AS two_before
  FROM w),
reached AS (
  SELECT match_id, inning, batter AS player_name, 'fifty' AS milestone, "over", ball, event_ts FROM c WHERE runs >= 50
  UNION ALL SELECT match_id, inning, batter, 'hundred', "over", ball, event_ts FROM c WHERE runs >= 100
  UNION ALL SELECT match_id, inning, bowler, 'five_wickets', "over", ball, event_ts FROM c WHERE wickets = 5 AND wicket = 1
  UNION ALL SELECT match_id, inning, bowler, 'hat_trick', "over", ball, event_ts FROM c WHERE wicket = 1 AND two_before = 2)
SELECT * FROM reached
QUALIFY row_number() OVER (PARTITION BY match_id, inning, player_name, milestone ORDER BY "over", ball) = 1

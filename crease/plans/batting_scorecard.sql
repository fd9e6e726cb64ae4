-- uses: warehouse
-- Each batter's runs, balls, boundaries and dismissal per innings.
, bat AS (
  SELECT match_id, inning, batter, sum(batsman_runs) AS runs, count(*) FILTER (WHERE NOT is_wide) AS balls,
         count(*) FILTER (WHERE is_boundary_four) AS fours, count(*) FILTER (WHERE is_boundary_six) AS sixes
  FROM distinct_fact WHERE batter IS NOT NULL GROUP BY match_id, inning, batter),
outs AS (
  SELECT match_id, inning, player_dismissed AS batter,
         arg_min(dismissal_kind, (over_num, ball_num, dismissal_kind)) AS dismissal_kind
  FROM distinct_fact WHERE is_wicket AND player_dismissed IS NOT NULL GROUP BY match_id, inning, player_dismissed)
SELECT b.match_id, b.inning, b.batter, CAST(b.runs AS BIGINT) AS runs, CAST(b.balls AS BIGINT) AS balls,
       CAST(b.fours AS BIGINT) AS fours, CAST(b.sixes AS BIGINT) AS sixes, o.batter IS NOT NULL AS out,
       o.dismissal_kind
FROM bat b LEFT JOIN outs o USING (match_id, inning, batter)

-- uses: warehouse
-- Extras given away per fielding team and season.
, g AS (
  SELECT bowling_team, season, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE is_wide) AS wides,
         count(*) FILTER (WHERE is_no_ball) AS noballs, count(*) FILTER (WHERE is_bye) AS byes,
         count(*) FILTER (WHERE is_leg_bye) AS legbyes, sum(extra_runs) AS extra_runs
  FROM distinct_fact WHERE bowling_team IS NOT NULL GROUP BY bowling_team, season)
SELECT bowling_team, season, CAST(matches AS BIGINT) AS matches, CAST(wides AS BIGINT) AS wides,
       CAST(noballs AS BIGINT) AS noballs, CAST(byes AS BIGINT) AS byes, CAST(legbyes AS BIGINT) AS legbyes,
       CAST(extra_runs AS BIGINT) AS extra_runs, CASE WHEN (matches) = 0 THEN NULL ELSE ((2 * 100 * (extra_runs) + (matches)) // (2 * (matches))) / 100.0 END AS extras_per_match
FROM g

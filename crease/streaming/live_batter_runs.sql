-- uses: live
-- Each batter's runs, balls faced, boundaries and dismissal per live match.
, outs AS (SELECT DISTINCT match_id, player_dismissed AS batter FROM live_balls WHERE is_wicket AND player_dismissed IS NOT NULL)
SELECT b.match_id, b.batter, CAST(sum(batsman_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type <> 'wides') AS BIGINT) AS balls,
       CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
       bool_or(o.batter IS NOT NULL) AS out
FROM live_balls b LEFT JOIN outs o ON b.match_id = o.match_id AND b.batter = o.batter
GROUP BY b.match_id, b.batter

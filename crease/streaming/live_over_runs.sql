-- uses: live
-- Runs, wickets, legal balls and boundaries of every live over.
SELECT match_id, inning, "over", CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE is_wicket) AS BIGINT) AS wickets,
       CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls,
       CAST(count(*) FILTER (WHERE batsman_runs IN (4, 6)) AS BIGINT) AS boundaries
FROM live_balls GROUP BY match_id, inning, "over"

-- uses: warehouse
-- Ball positions landed more than once: copies and distinct versions.
SELECT match_id, inning, over_num, ball_num, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT d_read) AS BIGINT) AS versions
FROM d_read GROUP BY match_id, inning, over_num, ball_num HAVING count(*) > 1

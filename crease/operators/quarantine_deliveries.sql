-- uses: warehouse
-- Landed balls the load drops, with the first rule they fail.
SELECT d.match_id, d.inning, d.over_num, d.ball_num, d.src_file,
       CASE WHEN d.match_id IS NULL OR d.inning IS NULL OR d.over_num IS NULL OR d.ball_num IS NULL
                 OR d.batter IS NULL OR d.bowler IS NULL THEN 'missing_field' ELSE 'unknown_match' END AS reason
FROM d_read d LEFT JOIN dim_match dm ON d.match_id = dm.match_id
WHERE d.match_id IS NULL OR d.inning IS NULL OR d.over_num IS NULL OR d.ball_num IS NULL
   OR d.batter IS NULL OR d.bowler IS NULL OR dm.match_id IS NULL

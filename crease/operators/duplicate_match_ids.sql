-- uses: warehouse
-- Match ids landed more than once: rows, distinct versions, the row kept.
SELECT match_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (season, match_date, city, venue, team1, team2, toss_winner, toss_decision, winner,
                            win_by_runs, win_by_wickets, player_of_match)) AS BIGINT) AS versions,
       arg_min(src_file, (src_file, src_line)) AS kept_src_file,
       arg_min(src_line, (src_file, src_line)) AS kept_src_line
FROM m_read GROUP BY match_id HAVING count(*) > 1

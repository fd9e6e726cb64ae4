-- uses: warehouse
, firsts AS (SELECT match_id, sum(total_runs) AS runs FROM distinct_fact WHERE inning = 1 GROUP BY match_id),
sides AS (
  SELECT *, team1 AS team_name, team2 AS opponent FROM dim_match WHERE team1 <> team2
  UNION ALL SELECT *, team2, team1 FROM dim_match WHERE team1 <> team2),
records AS (
  SELECT s.match_id, s.team_name,
         count(*) FILTER (WHERE o.winner IS NOT NULL) AS played, count(*) FILTER (WHERE o.winner = s.team_name) AS wins,
         count(*) FILTER (WHERE o.winner IS NOT NULL AND s.opponent IN (o.team1, o.team2)) AS met,
         count(*) FILTER (WHERE o.winner = s.team_name AND s.opponent IN (o.team1, o.team2)) AS beaten,
         max(o.match_date) AS latest,
         list_slice(list(CAST(o.winner = s.team_name AS INT) ORDER BY o.match_date DESC, o.match_id DESC) FILTER (WHERE o.winner IS NOT NULL), 1, 5) AS five
  FROM sides s JOIN dim_match o ON s.team_name IN (o.team1, o.team2) AND o.match_date < s.match_date
  GROUP BY s.match_id, s.team_name),
grounds AS (
  SELECT m.match_id, avg(f.runs) AS venue_mean
  FROM dim_match m JOIN dim_match o ON o.venue_name = m.venue_name AND o.match_date < m.match_date AND o.winner IS NOT NULL
  JOIN firsts f ON f.match_id = o.match_id GROUP BY m.match_id)
SELECT s.match_id, s.team_name, s.opponent, s.match_date, coalesce(played, 0) AS played, coalesce(wins, 0) AS wins,
       coalesce(list_sum(five), 0) AS last5_wins, coalesce(met, 0) AS met, coalesce(beaten, 0) AS beaten,
       s.match_date - latest AS days_rest, venue_mean, s.toss_winner = s.team_name AS won_toss, s.winner = s.team_name AS won
FROM sides s LEFT JOIN records USING (match_id, team_name) LEFT JOIN grounds USING (match_id)

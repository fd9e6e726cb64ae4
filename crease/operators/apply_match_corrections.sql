-- uses: warehouse
, ends AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY src_file, src_line) AS from_first,
         row_number() OVER (PARTITION BY match_id ORDER BY src_file DESC, src_line DESC) AS from_last
  FROM m_read),
texts AS (
  SELECT match_id, from_first, from_last, src_file, unnest([
    {'k': 'season', 'v': CAST(season AS VARCHAR)}, {'k': 'match_date', 'v': CAST(match_date AS VARCHAR)},
    {'k': 'city', 'v': city}, {'k': 'venue', 'v': venue}, {'k': 'team1', 'v': team1}, {'k': 'team2', 'v': team2},
    {'k': 'toss_winner', 'v': toss_winner}, {'k': 'toss_decision', 'v': toss_decision}, {'k': 'winner', 'v': winner},
    {'k': 'win_by_runs', 'v': CAST(win_by_runs AS VARCHAR)}, {'k': 'win_by_wickets', 'v': CAST(win_by_wickets AS VARCHAR)},
    {'k': 'player_of_match', 'v': player_of_match}]) AS c
  FROM ends)
SELECT a.match_id, a.c.k AS column_name, a.c.v AS old_value, b.c.v AS new_value, b.src_file
FROM texts a JOIN texts b ON a.match_id = b.match_id AND a.c.k = b.c.k
WHERE a.from_first = 1 AND b.from_last = 1 AND a.c.v IS DISTINCT FROM b.c.v

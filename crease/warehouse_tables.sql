-- The warehouse rebuilt in DuckDB SQL from the landed tables: typed match
-- and ball rows, the five dimensions, the ball fact and the innings
-- aggregate.  Names resolve only when a dimension holds them exactly.
WITH m_read AS (
  SELECT id AS match_id,
         CAST(trim(split_part(trim(season), '/', 1)) AS SMALLINT) AS season,
         CAST(strptime(date, '%Y-%m-%d') AS DATE) AS match_date,
         CASE WHEN city IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE city END AS city, CASE WHEN venue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE venue END AS venue, CASE WHEN team1 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE team1 END AS team1, CASE WHEN team2 IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE team2 END AS team2, CASE WHEN toss_winner IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE toss_winner END AS toss_winner, CASE WHEN toss_decision IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE toss_decision END AS toss_decision, CASE WHEN winner IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE winner END AS winner,
         coalesce(win_by_runs, 0) AS win_by_runs, coalesce(win_by_wickets, 0) AS win_by_wickets,
         CASE WHEN player_of_match IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE player_of_match END AS player_of_match, src_file, src_line
  FROM matches_raw),
d_read AS (
  SELECT match_id, inning, "over" AS over_num, ball AS ball_num,
         CASE WHEN batting_team IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE batting_team END AS batting_team, CASE WHEN bowling_team IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE bowling_team END AS bowling_team, CASE WHEN batter IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE batter END AS batter, CASE WHEN bowler IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE bowler END AS bowler, CASE WHEN non_striker IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE non_striker END AS non_striker,
         batsman_runs, extra_runs, total_runs,
         coalesce(wides <> 0, false) AS is_wide, coalesce(noballs <> 0, false) AS is_no_ball,
         coalesce(byes <> 0, false) AS is_bye, coalesce(legbyes <> 0, false) AS is_leg_bye,
         coalesce(batsman_runs = 4, false) AS is_boundary_four,
         coalesce(batsman_runs = 6, false) AS is_boundary_six,
         (coalesce(is_wicket = 1, false) OR coalesce(player_dismissed NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN'), false)) AS is_wicket,
         CASE WHEN player_dismissed IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE player_dismissed END AS player_dismissed, CASE WHEN dismissal_kind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE dismissal_kind END AS dismissal_kind, CASE WHEN fielder IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE fielder END AS fielder,
         CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 15 THEN 'Middle' ELSE 'Death' END AS phase,
         src_file
  FROM deliveries_raw),
dim_team AS (
  SELECT DISTINCT team_name FROM (SELECT team1 AS team_name FROM m_read UNION ALL SELECT team2 FROM m_read)
  WHERE team_name IS NOT NULL),
dim_player AS (
  SELECT DISTINCT player_name FROM (
    SELECT batter AS player_name FROM d_read UNION ALL SELECT bowler FROM d_read
    UNION ALL SELECT non_striker FROM d_read)
  WHERE player_name IS NOT NULL),
dim_venue AS (
  SELECT venue AS venue_name, city, min(match_id) AS first_match_id FROM m_read GROUP BY venue, city),
dim_date AS (
  SELECT DISTINCT match_date AS full_date FROM m_read WHERE match_date IS NOT NULL),
venue_pick AS (
  SELECT venue_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_name ORDER BY first_match_id, city NULLS FIRST) AS rn
    FROM dim_venue) WHERE rn = 1),
m_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY src_file, src_line) AS rn FROM m_read)
  WHERE rn = 1),
dim_match AS (
  SELECT m.match_id, m.season, m.match_date, v.venue_name, v.city AS venue_city, m.team1, m.team2,
         tw.team_name AS toss_winner, m.toss_decision, w.team_name AS winner,
         m.win_by_runs, m.win_by_wickets, p.player_name AS player_of_match
  FROM m_first m
  LEFT JOIN venue_pick v ON m.venue = v.venue_name
  LEFT JOIN dim_team tw ON m.toss_winner = tw.team_name
  LEFT JOIN dim_team w ON m.winner = w.team_name
  LEFT JOIN dim_player p ON m.player_of_match = p.player_name),
fact AS (
  SELECT d.match_id, dm.season, dm.match_date, dm.venue_name, dm.venue_city, d.inning, d.over_num,
         d.ball_num, bt.team_name AS batting_team, bw.team_name AS bowling_team, d.batter, d.bowler,
         d.non_striker, d.batsman_runs, d.extra_runs, d.total_runs, d.is_wide, d.is_no_ball, d.is_bye,
         d.is_leg_bye, d.is_boundary_four, d.is_boundary_six, d.is_wicket, d.dismissal_kind,
         pd.player_name AS player_dismissed, fl.player_name AS fielder, d.phase
  FROM d_read d
  JOIN dim_match dm ON d.match_id = dm.match_id
  LEFT JOIN dim_team bt ON d.batting_team = bt.team_name
  LEFT JOIN dim_team bw ON d.bowling_team = bw.team_name
  LEFT JOIN dim_player pd ON d.player_dismissed = pd.player_name
  LEFT JOIN dim_player fl ON d.fielder = fl.player_name),
distinct_fact AS (SELECT DISTINCT * FROM fact),
innings AS (
  SELECT match_id, match_date, inning, batting_team, bowling_team,
         sum(total_runs) AS total_runs, count(*) FILTER (WHERE is_wicket) AS total_wickets,
         count(*) AS balls,
         sum(total_runs) FILTER (WHERE phase = 'Powerplay') AS powerplay_runs,
         sum(total_runs) FILTER (WHERE phase = 'Middle') AS middle_runs,
         sum(total_runs) FILTER (WHERE phase = 'Death') AS death_runs,
         sum(extra_runs) AS extras,
         -- run rate in exact hundredths, rounded half up
         (1200 * sum(total_runs) + count(*)) // (2 * count(*)) AS run_rate_h
  FROM fact GROUP BY match_id, match_date, inning, batting_team, bowling_team)

-- uses: warehouse
-- Batting styles against bowling styles, by profiles as of the match date.
, v AS (
  SELECT player_name, updated_at, min({'bat': batting_style, 'country': country, 'bowl': bowling_style}) AS p
  FROM (SELECT player_name, updated_at, batting_style, bowling_style, country,
               row_number() OVER (PARTITION BY player_name, updated_at
                                  ORDER BY {'country': country, 'batting_style': batting_style, 'bowling_style': bowling_style,
                                            'player_role': player_role, 'dob': dob}) AS nth
        FROM player_register) WHERE nth = 1 GROUP BY player_name, updated_at),
b AS (SELECT * FROM distinct_fact WHERE NOT is_wide AND batter IS NOT NULL AND bowler IS NOT NULL),
d AS (SELECT batter AS player_name, match_date FROM b UNION SELECT bowler, match_date FROM b),
s AS (
  SELECT d.player_name, d.match_date, max(v.updated_at) AS updated_at
  FROM d LEFT JOIN v ON v.player_name = d.player_name AND v.updated_at <= CAST(d.match_date AS TIMESTAMP)
  GROUP BY d.player_name, d.match_date),
style AS (SELECT s.player_name, s.match_date, v.p.bat AS bat, v.p.bowl AS bowl
          FROM s LEFT JOIN v ON v.player_name = s.player_name AND v.updated_at = s.updated_at),
g AS (
  SELECT b.season, x.bat, y.bowl, count(*) AS balls, CAST(sum(b.batsman_runs) AS BIGINT) AS runs,
         count(*) FILTER (WHERE b.is_wicket AND b.player_dismissed = b.batter
                          AND b.dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS outs
  FROM b LEFT JOIN style x ON x.player_name = b.batter AND x.match_date = b.match_date
  LEFT JOIN style y ON y.player_name = b.bowler AND y.match_date = b.match_date GROUP BY b.season, x.bat, y.bowl)
SELECT season, bat, bowl, balls, runs, outs, ((20000 * runs + balls) // (2 * balls)) / 100.0,
       CASE WHEN outs > 0 THEN ((200 * balls + outs) // (2 * outs)) / 100.0 END
FROM g

-- uses: warehouse
-- Player register versions merged into the player dimension as a history.
, v AS (
  SELECT r.player_name, r.updated_at,
         min({'country': country, 'batting_style': batting_style, 'bowling_style': bowling_style,
              'player_role': player_role, 'dob': dob}) AS p
  FROM player_register r JOIN dim_player d ON r.player_name = d.player_name
  GROUP BY r.player_name, r.updated_at),
h AS (
  SELECT player_name, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY player_name ORDER BY updated_at) AS valid_to, p FROM v)
SELECT d.player_name, h.valid_from, h.valid_to, h.p.country AS country, h.p.batting_style AS batting_style,
       h.p.bowling_style AS bowling_style, h.p.player_role AS player_role, h.p.dob AS dob,
       h.valid_to IS NULL AS is_current
FROM dim_player d LEFT JOIN h ON d.player_name = h.player_name

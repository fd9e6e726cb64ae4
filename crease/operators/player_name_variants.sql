-- uses: warehouse
-- Stored player names differing from another only in case or white space.
, b AS (
  SELECT name AS stored_name, count(*) AS ball_rows FROM (
    SELECT DISTINCT rid, name FROM (
      SELECT row_number() OVER () AS rid, batter, bowler, non_striker FROM d_read)
    UNPIVOT (name FOR col IN (batter, bowler, non_striker)))
  WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT player_name AS stored_name, count(*) AS register_rows FROM player_register
      WHERE player_name IS NOT NULL GROUP BY player_name),
n AS (
  SELECT coalesce(b.stored_name, r.stored_name) AS stored_name, coalesce(ball_rows, 0) AS ball_rows,
         coalesce(register_rows, 0) AS register_rows
  FROM b FULL JOIN r ON b.stored_name = r.stored_name),
k AS (SELECT *, lower(trim(regexp_replace(stored_name, '\s+', ' ', 'g'))) AS normal_name FROM n)
SELECT normal_name, stored_name, CAST(ball_rows AS BIGINT) AS ball_rows, CAST(register_rows AS BIGINT) AS register_rows
FROM k WHERE normal_name IN (SELECT normal_name FROM k GROUP BY normal_name HAVING count(*) >= 2)

-- uses: warehouse
-- Fielding first per venue and season: how often, and how often it wins.
, t AS (SELECT *, lower(trim(toss_decision)) = 'field' AS f FROM dim_match
        WHERE toss_winner IS NOT NULL AND toss_decision IS NOT NULL),
g AS (SELECT venue_name, venue_city, season, count(*) AS n, count(*) FILTER (WHERE f) AS k,
             count(*) FILTER (WHERE f AND winner IS NOT NULL) AS d, count(*) FILTER (WHERE f AND winner = toss_winner) AS w
      FROM t GROUP BY ALL)
SELECT venue_name, venue_city, season, n, k, ((2000 * k + n) // (2 * n)) / 10.0, d, w,
       CASE WHEN d > 0 THEN ((2000 * w + d) // (2 * d)) / 10.0 END
FROM g

-- uses: warehouse
-- Wickets per season and dismissal kind with the kind's share.
, g AS (SELECT season, dismissal_kind, count(*) AS wickets FROM distinct_fact WHERE is_wicket GROUP BY season, dismissal_kind)
SELECT season, dismissal_kind, CAST(wickets AS BIGINT) AS wickets,
       CASE WHEN (sum(wickets) OVER (PARTITION BY season)) = 0 THEN NULL ELSE ((2 * 100 * (100 * wickets) + (sum(wickets) OVER (PARTITION BY season))) // (2 * (sum(wickets) OVER (PARTITION BY season)))) / 100.0 END AS share
FROM g

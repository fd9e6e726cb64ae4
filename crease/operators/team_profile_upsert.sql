-- uses: warehouse
-- Team dimension with the latest team-register attributes.
, latest AS (
  SELECT team_name, arg_max({'short_name': short_name, 'home_city': home_city, 'home_ground': home_ground,
                             'founded_year': founded_year, 'updated_at': updated_at},
                            (updated_at, short_name, home_city, home_ground, founded_year)) AS p
  FROM team_register GROUP BY team_name)
SELECT d.team_name, l.p.short_name AS short_name, l.p.home_city AS home_city, l.p.home_ground AS home_ground,
       l.p.founded_year AS founded_year, l.p.updated_at AS updated_at
FROM dim_team d LEFT JOIN latest l ON d.team_name = l.team_name
